"""DataFrame operators: quality checks, profiling, marts and sampling."""

"""Readers for landed files and lake zones, and the sinks that write them."""

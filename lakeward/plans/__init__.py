"""End-to-end jobs: cleaning, curation, serving, refresh and merges."""

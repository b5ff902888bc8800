"""End-to-end jobs: each reads the captured tables from a data folder and returns its result."""

"""Column expressions shared by the jobs: JSON text handling, strict numbers, time buckets, symbols."""

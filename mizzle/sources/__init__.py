"""Readers and writers for input tables, CSV files, buckets and job-managed tables."""

"""Parquet tables on any Hadoop-compatible file system, and scratch space for jobs."""

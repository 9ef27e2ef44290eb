"""Parquet tables and scratch space on any file system supported by Spark."""

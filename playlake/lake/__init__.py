"""Batch jobs that write, incrementally load, compact and validate the data lake."""

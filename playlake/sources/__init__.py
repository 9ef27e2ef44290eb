"""Readers for the raw JSON files, their archives and the parsed staging tables."""

"""Listening analytics: charts, audiences, sessions and approximate aggregates."""

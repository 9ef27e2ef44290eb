"""Logical plans for the star schema: transformations from staging data to dimension and fact tables."""

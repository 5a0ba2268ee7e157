"""Transformations from raw data to the star schema: staging models, marts, history tables and views."""

"""Ingest open map features into documented, spatially clustered tables for analysis on Spark."""

__version__ = "0.1.0"

"""Shared column expressions for datetime, text, parsing and geospatial operations."""

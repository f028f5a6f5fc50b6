"""Readers and writers for CSV dialects, stored tables and input datasets."""

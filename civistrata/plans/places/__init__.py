"""Geospatial analysis of requests: tax lots, community boards, grid cells and incidents."""

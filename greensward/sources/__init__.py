"""Readers and writers for raw tables, saved API responses, geospatial files and stored tables."""

"""Readers for the landing feeds and writers for the exported files."""

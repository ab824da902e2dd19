"""Readers for raw sources and writers for results."""

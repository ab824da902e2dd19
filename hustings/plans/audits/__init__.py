"""Data quality checks and profiling for the raw sources and curated tables."""

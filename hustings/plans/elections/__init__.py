"""Aggregate result sheets into votes by candidate and bloc, per station, commune and department."""

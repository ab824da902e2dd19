"""Structured Streaming jobs that update results incrementally.

Each ``track_*`` function takes a streaming DataFrame, processes all available input, and returns
the stored result. Rerunning it with the same output directory resumes from its checkpoint.
The ``stream_*`` jobs supply these functions with streams of the tables in a data directory.
"""

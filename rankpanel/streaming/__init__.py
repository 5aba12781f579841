"""Structured Streaming jobs over arriving snapshot files and page captures,
with batch-keyed sinks so a restart neither loses nor repeats rows."""

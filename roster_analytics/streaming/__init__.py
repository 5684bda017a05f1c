"""Structured Streaming jobs: incremental versions of club sizes, player state, hourly counts and
rating preparation. Progress lives in checkpoint folders, so a stopped job resumes where it left
off without losing or double-counting rows."""

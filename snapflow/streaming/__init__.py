"""Structured Streaming jobs: per-batch word counts over text line streams."""

"""Structured Streaming jobs: continuous loads and models updated incrementally from raw rows."""

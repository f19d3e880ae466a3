"""Structured Streaming jobs: prepared trips, the live daily summary, weather upserts."""

"""Structured Streaming jobs: notifications and raw rows processed as they arrive."""

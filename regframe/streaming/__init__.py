"""Structured Streaming jobs: extraction, batch progress and stall alerts."""

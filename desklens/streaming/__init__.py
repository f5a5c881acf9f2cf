"""Structured Streaming jobs that resume from their output folders without loss or duplicates."""

"""Structured Streaming jobs that incrementally update stored results while a crawl is running."""

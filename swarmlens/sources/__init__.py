"""Readers and writers for crawl tables, edge files and persisted results."""

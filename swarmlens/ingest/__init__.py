"""Ingestion of raw files and tables into cleaned tables, with every rejected row accounted for."""

"""Incremental batch jobs that keep stored results up to date and can be safely interrupted and rerun."""

"""Daily and hourly networks of torrents, countries and autonomous systems (ASes)."""

"""Lazy query plan fragments shared by all jobs: eligible sightings, swarms, torrent sizes and tracker totals."""

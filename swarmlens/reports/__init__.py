"""Reports on traffic, networks, torrents, peers and crawl data quality."""

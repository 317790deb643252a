SELECT year, month, day, infohash, peeruid FROM peer_torrents

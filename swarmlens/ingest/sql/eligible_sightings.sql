SELECT infohash, peeruid, asnumber, country, year, month, day, hour FROM eligible

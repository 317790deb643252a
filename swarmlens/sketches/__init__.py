"""Bounded-size sketches for queries whose exact computation would have to track every peer or pair."""

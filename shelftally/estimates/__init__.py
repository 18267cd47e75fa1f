"""Approximate distinct counts and distributions computed from compact summaries."""

"""Approximate aggregations using mergeable sketches whose size doesn't grow with the log."""

"""Approximate queries using mergeable sketches with bounded error."""

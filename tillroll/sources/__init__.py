"""Readers of the raw exports and catalogue, and the path-based warehouse."""

"""Typed table reads and the snapshot-series state tables."""

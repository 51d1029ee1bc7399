"""Whole jobs composed from the operators: one tick, a replayed tick range, reports."""

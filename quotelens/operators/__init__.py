"""Reusable operators: top-k with tie-breaks, skew-safe exact order statistics, graph components."""

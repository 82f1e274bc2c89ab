"""Reusable DataFrame operators: relational steps, keys, sketches, graphs, runs."""

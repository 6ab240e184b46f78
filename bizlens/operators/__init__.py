"""Reusable DataFrame operators.

Each takes and returns lazy DataFrames and is written so that a key holding a
large share of the rows does not land in a single task: per-key extremes are
found with partial aggregations and joined back on (key, value), and windows
run only over rows already reduced to a calendar-bounded size per key.
"""

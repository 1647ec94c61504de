"""Operators that clean, judge, deduplicate and pack text for model training."""

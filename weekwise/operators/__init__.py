"""Reusable DataFrame operators: keyed merges, window measures, data-quality checks and sketches."""

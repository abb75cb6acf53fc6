"""Distinct counts, percentiles and heavy hitters, computed from mergeable sketches."""

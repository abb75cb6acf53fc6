"""Data quality checks and repairs for the source and the stored tables."""

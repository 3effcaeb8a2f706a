"""Data quality checks for source and staging tables."""

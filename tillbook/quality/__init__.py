"""Data quality checks for deliveries, feeds and stored data."""

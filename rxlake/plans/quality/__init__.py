"""Data quality checks on the raw feeds and derived tables. They report issues without modifying the data."""

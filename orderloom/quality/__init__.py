"""Data quality checks that find rows violating database-style constraints."""

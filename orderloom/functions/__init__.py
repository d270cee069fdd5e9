"""Column expressions for text, money and timestamp handling, shared by all jobs."""

"""Read-only reports. Each takes `Tables` and returns a DataFrame."""

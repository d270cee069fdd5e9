"""Jobs that modify tables. Each takes a `Warehouse` and commits its changes atomically."""

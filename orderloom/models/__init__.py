"""Models trained on the order history. Each takes `Tables` and returns its predictions."""

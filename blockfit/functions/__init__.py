"""Column expressions for dense vectors and penalties."""

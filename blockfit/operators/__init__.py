"""Table operators: statistics, matrix products, metrics and state transforms."""

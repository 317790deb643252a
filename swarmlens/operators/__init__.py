"""Domain-independent distributed operators that handle skewed keys."""

"""Domain-independent graph and join algorithms."""

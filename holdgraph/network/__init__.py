"""Network analysis of the relation graph: cohesion, reachability, brokers and communities."""

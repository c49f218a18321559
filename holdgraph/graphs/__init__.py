"""Loading, validating, profiling and comparing the two registry graphs."""

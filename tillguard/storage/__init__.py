"""Storage for results: shared scratch space and atomically committed outputs."""

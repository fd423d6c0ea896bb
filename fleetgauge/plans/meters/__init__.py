"""Plans for CPU and other meters."""

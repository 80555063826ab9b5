"""Reading sources and writing stored tables."""

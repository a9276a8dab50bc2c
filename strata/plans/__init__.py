"""Jobs that modify a store: loads, merges, end-to-end weekly runs and maintenance."""

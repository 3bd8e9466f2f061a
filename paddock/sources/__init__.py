"""Reading, merging and writing the race archive tables."""

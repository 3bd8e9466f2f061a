"""Jobs: each function reads the archive tables from a folder and returns one result DataFrame."""

"""I/O for input tables, raw feeds, CSV files, scratch storage and the warehouse."""

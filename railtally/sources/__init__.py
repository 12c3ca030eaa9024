"""Reading and writing: the landing folder, the snapshot format, the raw store, lookups and published tables."""

"""Rail models, checks and metrics as DataFrame transformations, independent of storage paths."""

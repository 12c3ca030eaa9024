"""Batch jobs that write data. Each can run independently and is safe to rerun after an interruption."""

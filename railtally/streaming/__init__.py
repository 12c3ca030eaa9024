"""Structured Streaming jobs that incrementally maintain a stored table.

None uses a watermark, because snapshots repeat old rows indefinitely and a month can be revised years later. Each job
stores its checkpoint inside the target table's directory, so the two stay in sync and a restarted job resumes where
it stopped. Without an ``interval``, a job processes all available data and then terminates.
"""

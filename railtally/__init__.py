"""A PySpark warehouse for monthly rail punctuality data published as recurring CSV snapshots."""

__version__ = "0.1.0"

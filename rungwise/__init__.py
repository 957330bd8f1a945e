"""Spark jobs that ingest, repair, validate and analyse league standings and game records."""

__version__ = "0.1.0"

"""Ingestion of raw feeds into warehouse tables, and reports on those feeds."""

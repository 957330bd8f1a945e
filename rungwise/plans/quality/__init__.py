"""Declarative data quality tests and audits of the source tables."""

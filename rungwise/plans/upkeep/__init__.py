"""Maintenance jobs that repair and clean up the stored tables."""

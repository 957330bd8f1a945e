"""Reports on the log of finished games."""

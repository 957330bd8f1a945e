"""Models trained on standings and games."""

"""Column expressions for timestamps, text, JSON, HTML, PGN and user/opponent fields."""

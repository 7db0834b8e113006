"""Data sources: stored tables, broker exports and streams."""

"""Queries that run the streaming jobs to completion on recorded input."""

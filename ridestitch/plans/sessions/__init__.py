"""Batch sessionization and analysis of how session settings and late data affect the results."""

"""Maintenance, audits and reports for the session tables and their change log."""

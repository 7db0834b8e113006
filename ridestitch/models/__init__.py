"""Models trained on ride and session data."""

"""Reconstruct ride sessions with Spark from a stream of out-of-order, late and dirty messages."""

from ridestitch.config import SessionPolicy
from ridestitch.operators.parsing import parse_messages
from ridestitch.operators.sessions import recover_sessions

__all__ = ["SessionPolicy", "parse_messages", "recover_sessions"]

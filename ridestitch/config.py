"""Time units, status constants and sessionization settings."""

from dataclasses import dataclass

# Operators represent time as epoch microseconds, matching Spark's timestamp precision.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Values of ride_status.
PICKUP = "pickup"
ENROUTE = "enroute"
DROPOFF = "dropoff"

# Values of trigger_info: whether a version was emitted before, at or after the watermark.
EARLY = "EARLY"
ON_TIME = "ON_TIME"
LATE = "LATE"

RETENTION_DAYS = 365


@dataclass(frozen=True)
class SessionPolicy:
    """Inactivity gap and allowed lateness for session windows."""

    gap_seconds: int = 30
    late_seconds: int = 10

    def __post_init__(self) -> None:
        if self.gap_seconds <= 0:
            raise ValueError(
                f"the session gap must be positive, not {self.gap_seconds}"
            )
        if self.late_seconds < 0:
            raise ValueError(
                f"the late wait must be 0 or more, not {self.late_seconds}"
            )

    @property
    def gap(self) -> int:
        """The session gap in microseconds."""
        return self.gap_seconds * SECOND

    @property
    def late_wait(self) -> int:
        """The allowed lateness in microseconds."""
        return self.late_seconds * SECOND

    @property
    def lifetime(self) -> int:
        """Microseconds the watermark must advance past an event before its window expires."""
        return self.gap + self.late_wait


DEFAULT_POLICY = SessionPolicy()

"""Plain-Python, row-by-row reference implementations of parsing and sessionization."""

import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from ridestitch.schemas import PAYLOAD_SCHEMA
from tests.builders import arrival, iso

NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN")
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)", re.ASCII
)


class JsonNumber(str):
    """A JSON number preserved as its source text."""


def truncate_to_millis(ts: datetime | None) -> datetime | None:
    return ts and ts.replace(microsecond=ts.microsecond // 1000 * 1000)


def parse_timestamp(text: str) -> datetime | None:
    try:
        ts = datetime.fromisoformat(text) if TIMESTAMP_PATTERN.fullmatch(text) else None
    except ValueError:
        return None
    return ts and truncate_to_millis(ts.astimezone(timezone.utc).replace(tzinfo=None))


def parse_json_object(text: str | None) -> dict | None:
    def parse_nan(constant: str) -> JsonNumber:
        if constant != "NaN":
            raise ValueError(constant)
        return JsonNumber(constant)

    decoder = json.JSONDecoder(
        parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=parse_nan
    )
    try:
        value, _ = decoder.raw_decode((text or "").lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse(text: str | None, allow_quoted_numbers: bool = False) -> dict | str:
    """Return the parsed payload fields, or an error message if the payload is invalid."""
    if not (text or "").strip(" \t\r\n"):
        return "empty message"
    raw = parse_json_object(text)
    if raw is None:
        return "malformed JSON"
    fields = {}
    for name, data_type in (
        (f.name, f.dataType.simpleString()) for f in PAYLOAD_SCHEMA
    ):
        if raw.get(name) is None:
            return f"missing field: {name}"
        fields[name] = _convert(raw[name], data_type, allow_quoted_numbers)
        if fields[name] is None or (name, fields[name]) == ("ride_id", ""):
            return f"bad value: {name}"
    return fields


def _convert(value, data_type: str, allow_quoted_numbers: bool):
    if not isinstance(value, str):
        return None
    if data_type == "string":
        return str(value)
    if data_type == "timestamp":
        return parse_timestamp(value)
    if not (
        isinstance(value, JsonNumber)
        or (allow_quoted_numbers and NUMBER_PATTERN.fullmatch(value))
    ):
        return None
    if data_type == "double":
        return float(value)
    return (
        int(value)
        if value.lstrip("-").isdigit() and -(2**31) <= int(value) < 2**31
        else None
    )


def parse_events(messages: list[dict]) -> list[dict]:
    parsed = [(row, parse(row["value"])) for row in messages]
    valid = [row | fields for row, fields in parsed if isinstance(fields, dict)]
    return [
        row | {"ts": truncate_to_millis(row["ts"]) or row["timestamp"]} for row in valid
    ]


def decode_export(row: dict) -> dict:
    raw_ts = next(
        (attr["value"] for attr in row["attributes"] or [] if attr["name"] == "ts"),
        None,
    )
    if raw_ts is None:
        ts, ts_format = None, "missing"
    elif re.fullmatch("[0-9]{1,13}", raw_ts):
        ts = datetime(1970, 1, 1) + timedelta(milliseconds=int(raw_ts))
        ts_format = "epoch_ms"
    else:
        ts = parse_timestamp(raw_ts)
        ts_format = "iso" if ts else "unreadable"
    value = None if row["payload"] is None else row["payload"].decode(errors="replace")
    return {
        "message_id": row["message_id"],
        "value": value,
        "ts": ts,
        "ts_form": ts_format,
    }


def merge_sources(live: list[dict], exported: list[dict]) -> list[dict]:
    merged = {}
    sources = {
        "live_rows": sorted(live, key=arrival),
        "backlog_rows": map(decode_export, exported),
    }
    for source, rows in sources.items():
        for row in rows:
            record = {
                "message_id": row["message_id"],
                "value": row["value"],
                "ts": truncate_to_millis(row["ts"]),
            }
            merged.setdefault(row["message_id"], record | dict.fromkeys(sources, 0))[
                source
            ] += 1
    return list(merged.values())


@dataclass(eq=False)
class Session:
    events: list[dict]
    gap: timedelta
    trigger: str = "EARLY"
    timer: datetime | None = None

    def __post_init__(self) -> None:
        self.start = min(row["ts"] for row in self.events)
        self.end = max(row["ts"] for row in self.events) + self.gap

    def record(self, trigger: str) -> dict:
        points = [
            (row["timestamp"], row["point_idx"], row["ride_status"])
            for row in self.events
        ]
        return {
            "session_id": self.events[0]["ride_id"],
            "begin_timestamp": min(points)[0],
            "end_timestamp": max(points)[0],
            "count_events": len(points),
            "begin_status": min(points)[2],
            "end_status": max(points)[2],
            "window_id": f"[{iso(self.start)}..{iso(self.end)})",
            "trigger_info": trigger,
        }


@dataclass
class LiveRunResult:
    """Output of a simulated streaming run: all panes, delayed late firings and final sessions."""

    panes: list[dict] = field(default_factory=list)
    late_firings: list[dict] = field(default_factory=list)
    sessions: list[dict] = field(default_factory=list)

    def fire_timer(self, session: Session, now: datetime) -> None:
        if session.timer and session.timer <= now:
            self.late_firings.append(
                session.record("LATE") | {"fired_at": session.timer}
            )
            session.timer = None

    def fire_on_time(self, session: Session, watermark: datetime) -> None:
        if session.trigger == "EARLY" and session.end <= watermark:
            session.trigger = "ON_TIME"
            self.panes.append(session.record("ON_TIME"))


def simulate_live_job(
    events: list[dict], gap_seconds: int = 30, late_seconds: int = 10
) -> LiveRunResult:
    gap = timedelta(seconds=gap_seconds)
    allowed_lateness = timedelta(seconds=late_seconds)
    result = LiveRunResult()
    closed_sessions = []
    open_sessions = defaultdict(list)
    for row in sorted(events, key=arrival):
        sessions, watermark = open_sessions[row["ride_id"]], row["watermark"]
        for session in list(sessions):
            result.fire_timer(session, row["received_at"])
            result.fire_on_time(session, watermark)
            if session.end + allowed_lateness <= watermark:
                sessions.remove(session)
                closed_sessions.append(session)
        if row["ts"] + gap + allowed_lateness <= watermark:
            continue
        overlapping = [
            s for s in sessions if s.start < row["ts"] + gap and row["ts"] < s.end
        ]
        merged = Session(
            [row, *[event for s in overlapping for event in s.events]], gap
        )
        if merged.end <= watermark:
            merged.trigger = "LATE"
            merged.timer = min(
                [s.timer for s in overlapping if s.timer]
                or [row["received_at"] + allowed_lateness]
            )
        sessions[:] = [s for s in sessions if s not in overlapping] + [merged]
        result.panes.append(merged.record(merged.trigger))
    for session in closed_sessions + [
        s for sessions in open_sessions.values() for s in sessions
    ]:
        result.fire_timer(session, datetime.max)
        result.fire_on_time(session, datetime.max)
        result.sessions.append(session.record(session.trigger))
    return result


def batch_sessions(events: list[dict]) -> list[dict]:
    """Sessionize events as a batch, treating none of them as late."""
    time_overrides = {"received_at": datetime.min, "watermark": datetime.min}
    return simulate_live_job([row | time_overrides for row in events]).sessions


def apply_upserts(versions: list[dict]) -> list[dict]:
    """Return the contents of the session tables after upserting the given versions."""

    def rank(row: dict) -> tuple:
        trigger_priority = {"LATE": 2, "ON_TIME": 1}.get(row["trigger_info"], 0)
        return (
            row["count_events"],
            trigger_priority,
            row["end_timestamp"],
            row["window_id"],
        )

    top_versions = {row["session_id"]: row for row in sorted(versions, key=rank)}
    return [
        {"dest_table": f"sessions_{session_id[0]}"} | row
        for session_id, row in top_versions.items()
    ]

"""Builders for small input tables. All ids, positions and malformed messages are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ridestitch.schemas import ENVELOPE_SCHEMA, PAYLOAD_SCHEMA
from ridestitch.sources.tables import TABLE_SCHEMAS

# Shortly before midnight UTC, so that small inputs cross hour and day boundaries.
BASE_TIME = datetime(2025, 3, 31, 23, 50)

METRES_PER_DEGREE = 6_371_000 * math.pi / 180

EDGE_CASE_IDS = ["a1", "A1", "c", "C", " c", "ø-1", "🚕", "d/1", "7", "%=*", "e" * 310]
STATUSES = [
    "pickup",
    "dropoff",
    "enroute",
    "enroute",
    "enroute",
    "",
    "DROPOFF",
    "annulé",
]


def at(seconds: float) -> datetime:
    """Return the naive UTC datetime `seconds` after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def iso(ts: datetime) -> str:
    return ts.isoformat(timespec="milliseconds") + "Z"


def window(start: float, end: float) -> str:
    return f"[{iso(at(start))}..{iso(at(end))})"


def make_event(
    message_id: int, ride_id: str, ts: float, watermark: float = -3600, **overrides
) -> dict:
    """Build a typed event with its delivery envelope. Arrival order defaults to id order."""
    return {
        "message_id": message_id,
        "received_at": at(message_id),
        "watermark": at(watermark),
        "ts": at(ts),
        "ride_id": ride_id,
        "point_idx": 0,
        "latitude": 46.3,
        "longitude": -31.4,
        "timestamp": at(ts),
        "meter_reading": 3.0,
        "meter_increment": 0.25,
        "ride_status": "enroute",
        "passenger_count": 1,
    } | overrides


def payload(row: dict, **changed) -> str:
    """Serialize an event's payload as JSON."""
    fields = {name: row[name] for name in PAYLOAD_SCHEMA.names} | {
        "timestamp": iso(row["timestamp"])
    }
    return json.dumps(fields | changed)


def message(row: dict, **changed) -> dict:
    """Build the raw message for an event."""
    return (
        {name: row[name] for name in ENVELOPE_SCHEMA.names}
        | {"value": payload(row)}
        | changed
    )


def make_change(
    change_id: int, session_id: str, count_events: int, **overrides
) -> dict:
    """Build a change record for one session version."""
    return {
        "change_id": change_id,
        "session_id": session_id,
        "begin_timestamp": at(0),
        "end_timestamp": at(60),
        "count_events": count_events,
        "begin_status": "pickup",
        "end_status": "enroute",
        "window_id": window(0, 90),
        "trigger_info": "EARLY",
        "ingested_at": at(change_id),
    } | overrides


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the input table `name`."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table to `folder` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_metered_ride(
    ride_number: int, rate: float = 1.0, turns_back: bool = False
) -> list[dict]:
    """Build a 40-point northbound ride, charged at `rate` times (1.5 per km + 0.4 per minute)."""
    rng, rows = random.Random(ride_number), []
    seconds, latitude, reading = 600, 46.0, 3.0
    for index in range(40):
        interval = rng.randint(6, 20)
        metres = rng.uniform(0, 60 + 4 * ride_number)
        increment = rate * (1.5 * metres / 1000 + 0.4 * interval / 60)
        seconds = seconds + interval
        reading = reading + increment
        latitude += (
            metres / METRES_PER_DEGREE * (-1 if turns_back and index > 22 else 1)
        )
        fields = {
            "latitude": latitude,
            "meter_reading": reading,
            "meter_increment": increment,
        }
        rows.append(
            make_event(
                100 * ride_number + index,
                f"r{ride_number}",
                seconds,
                point_idx=index,
                **fields,
            )
        )
    return rows


def make_edge_case_events(seed: int, count: int = 900) -> list[dict]:
    """Generate events in arrival order, skewed so that a third share one ride id.

    Timestamps are coarse-grained, so ties and intervals of exactly one session gap are common.
    Some deliveries are exact duplicates, and some redeliveries differ from the original.
    """
    rng = random.Random(seed)
    rows = []
    now = 0
    watermark = -60
    stalled_until = 0
    ride_states = {}
    for message_id in range(count):
        now += rng.choices([0, 5, 10, 120, 3600], [130, 60, 10, 2, 1])[0]
        if rng.random() < 0.01:
            stalled_until = now + 70
        if now >= stalled_until:
            watermark = max(watermark, now - rng.choice([0, 5, 10]))
        short_lived_id = f"r{message_id // 12}"
        ride_id = rng.choice(
            [
                "0-shared",
                short_lived_id,
                rng.choice(EDGE_CASE_IDS + [short_lived_id] * 8),
            ]
        )
        ts = now - rng.choice([0, 0, 5, 10, 20, 30, 35, 35, 40, 40, 45, 50, 4000, -60])
        ts += rng.choices([0, 0.001, -0.001], [8, 1, 1])[0]
        state = _advance_ride(
            rng, ride_states.setdefault(ride_id, make_event(0, ride_id, 0))
        )
        payload_ts = rng.choices([at(ts), at(0), datetime(1970, 1, 1)], [18, 1, 1])[0]
        envelope = {"received_at": at(now), "watermark": at(watermark), "ts": at(ts)}
        rows.append(
            state | envelope | {"message_id": message_id, "timestamp": payload_ts}
        )
    redelivered = {}
    for original in rng.sample(rows, count // 10):
        later = rng.choice(rows[original["message_id"] :][:40])
        if later["received_at"] > original["received_at"]:
            redelivery = rng.choice([original, original, later]) | {
                "message_id": original["message_id"],
                "received_at": later["received_at"],
                "watermark": original["watermark"],
            }
            redelivered[redelivery["message_id"]] = redelivery
    rows = sorted([*rows, *redelivered.values()], key=arrival)
    for previous, row in zip(rows, rows[1:]):
        row["watermark"] = max(row["watermark"], previous["watermark"])
    return sorted(rows + rng.sample(rows, count // 20), key=arrival)


def arrival(row: dict) -> tuple:
    return row["received_at"], row["message_id"]


def _advance_ride(rng: random.Random, state: dict) -> dict:
    """Advance `state` by one point and return a copy, occasionally with an injected fault."""
    step = rng.choice([0, 0, 0, 0, 0.00003, 0.0005])
    state["point_idx"] += rng.choice([0, 1, 1, 1, 3])
    state["latitude"] += step * rng.uniform(-1, 1)
    state["longitude"] += step * rng.uniform(-1, 1)
    state["meter_increment"] = rng.choice([0.0, 0.25, 0.5])
    state["meter_reading"] += state["meter_increment"]
    state["ride_status"] = rng.choice(STATUSES)
    faults = [
        {"latitude": 0.0, "longitude": 0.0},
        {"latitude": math.nan},
        {"longitude": 181.0},
        {"latitude": state["latitude"] + 0.2},
        {"meter_reading": math.inf},
        {"meter_increment": math.nan},
        {"meter_reading": -1.0},
        {"passenger_count": 0},
        {"point_idx": 2**31 - 1},
        {"point_idx": -(2**31)},
    ]
    return state | (rng.choice(faults) if rng.random() < 0.1 else {})


def make_edge_case_messages(seed: int, count: int = 900) -> list[dict]:
    """Generate raw messages from `make_edge_case_events`, about a fifth deliberately invalid."""
    messages = []
    for row in make_edge_case_events(seed, count):
        rng = random.Random(str(arrival(row)))
        text = payload(row)
        offset_tz = timezone(timedelta(hours=5, minutes=30))
        local_ts = row["timestamp"].replace(tzinfo=timezone.utc).astimezone(offset_tz)
        valid = [
            f" {text} trailing",
            payload(row, note={"ride_id": None, "list": [1, "}"]}),
            payload(row, note=rng.choice([None, True, 1.5, "x", []])),
            payload(
                row, timestamp=(local_ts + timedelta(microseconds=999)).isoformat()
            ),
            '{"ride_status": null, ' + text[1:],
        ]
        invalid = [None, "", " \n", text[:40], f"[{text}]", text.replace('"', "'")] + [
            payload(row, **{name: value})
            for name, value in [("ride_id", ""), ("point_idx", "3"), ("latitude", None)]
        ]
        variants = [text, rng.choice(valid), rng.choice(invalid)]
        ts = rng.choices([row["ts"] + timedelta(microseconds=400), None], [19, 1])[0]
        messages.append(message(row, value=rng.choices(variants, [6, 2, 2])[0], ts=ts))
    return messages


def make_edge_case_exports(seed: int) -> list[dict]:
    """Generate exported messages, half of whose ids overlap with `make_edge_case_messages`."""
    rng = random.Random(seed)
    rows = []
    for message_id, source in enumerate(make_edge_case_messages(seed, 200), start=800):
        ts = source["ts"] or BASE_TIME
        millis = str((ts - datetime(1970, 1, 1)) // timedelta(milliseconds=1))
        unparseable = ["", "1" * 14, "2025-02-30T00:00:00Z", millis + "\n"]
        values = [iso(ts), millis, millis, None, *unparseable]
        names = rng.choice([["ts"], ["ts"], ["origin", "ts", "ts"], ["TS"], [], None])
        attributes = names and [
            {"name": name, "value": rng.choice(values)} for name in names
        ]
        body = source["value"] and source["value"].encode() + rng.choice(
            [b"", b"\xff\xe2\x82"]
        )
        rows.append(
            {
                "message_id": message_id,
                "published_at": source["received_at"],
                "attributes": attributes,
                "payload": body,
            }
        )
    return rows + rows[::9]


def make_edge_case_changes(seed: int, count: int = 500) -> list[dict]:
    """Generate change records with few distinct ranks to exercise every tie-breaker."""
    rng = random.Random(seed)
    rows = []
    for change_id in range(count):
        start = rng.choice([0, 30, 700, 4300])
        windows = [window(start, start + rng.choice([30, 90, 4000])), "[never..)"]
        rows.append(
            make_change(
                change_id,
                rng.choice(
                    ["0-shared", f"r{change_id // 9}", rng.choice([*EDGE_CASE_IDS, ""])]
                ),
                rng.choice([-1, 1, 10, 16, 16]),
                begin_timestamp=at(rng.choice([0, 0.001, 700, -90000, -2e9])),
                end_timestamp=at(rng.choice([800, 801.5])),
                begin_status=rng.choice(["pickup", "pickup", ""]),
                end_status=rng.choice(["dropoff", "dropoff", "DROPOFF"]),
                window_id=rng.choices(windows, [19, 1])[0],
                trigger_info=rng.choice(["EARLY", "ON_TIME", "LATE", "UNKNOWN"]),
                ingested_at=at(600 * rng.randrange(-8, 14)),
            )
        )
    return rows + rows[::7]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a small, randomly ordered edge-case dataset for every input table."""
    rng = random.Random(seed)
    ages_in_days = [0, 1, 362, 363, 364, 400]
    stored_sessions = {
        row["session_id"]: row | {"ingested_at": at(-86400 * rng.choice(ages_in_days))}
        for row in make_edge_case_changes(seed + 1, 300)
    }
    error_messages = [
        'bad "x1" at 12\nline two',
        'bad "y" at 7',
        'an open " quote 3',
        "",
    ]
    errors = [
        {
            "input_data": row["value"],
            "error_message": rng.choice(error_messages),
            "timestamp": row["ts"],
        }
        for row in make_edge_case_messages(seed + 2, 200)
    ]
    # One of these hours falls in the daylight saving time gap of the test session's time zone.
    click_times = [datetime(2024, 3, 31, hour, 30) for hour in (3, 3, 9, 14, 21)]
    clicks = [
        {
            "event_id": rng.randrange(40),
            "ts": rng.choice([None, *click_times]),
            "user_id": rng.choice([None, *range(12)]),
            "event_type": rng.choice([None, "click", "View"]),
        }
        for _ in range(90)
    ]
    events = make_edge_case_events(seed)
    last_arrival = {name: events[-1][name] for name in ("received_at", "watermark")}
    tables = {
        "ride_events": events + [row | last_arrival for row in make_metered_ride(20)],
        "ride_messages": make_edge_case_messages(seed + 3),
        "backlog_messages": make_edge_case_exports(seed + 4),
        "session_changes": make_edge_case_changes(seed),
        "stored_sessions": list(stored_sessions.values()),
        "stored_errors": errors,
        "events": clicks,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}

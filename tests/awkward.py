"""Generate small, randomized synthetic input tables that exercise edge cases.

Values are drawn from low-cardinality pools and coarse time intervals, so ties, boundary values,
skewed groups and duplicate keys are common. Some records and pages are deliberately malformed.
"""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

from aeromart.operators.skew import HOT_ROWS_SETTING
from tests.builders import (
    ABSENT,
    at,
    body,
    operated_by,
    page_row,
    raw_row,
    record,
    usage_row,
    write_tables,
)

# Disable automatic broadcast joins and lower the skew threshold so a four-row key can be hot.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_ROWS_SETTING: "3",
}

SOURCES = [
    "busy",
    "busy",
    "busy",
    "Busy",
    "busy ",
    "quiet",
    "ünï/co=de",
    "",
    "unlisted",
]
AIRPORTS = ["HUB"] * 6 + ["AAA", "AAA", "BBB", "BBB", "CCC", "hub", "AAA ", "", "É😀"]
STATUSES = ["landed"] * 4 + [
    "cancelled",
    "diverted",
    "incident",
    "active",
    "Landed",
    "",
    None,
]
ZONES = ["Europe/Berlin", "America/New_York", "Asia/Kathmandu"]
NON_REGION_ZONES = ["+8", "-3", "UTC", "Mars/Base", None]
DELAYS = [
    0,
    -5,
    14,
    15,
    15,
    59,
    60,
    120,
    14.5,
    -0.5,
    "16",
    "2.5",
    "n/a",
    "",
    True,
    None,
    None,
]
NAMES = ["Zed", "alpha", "Ålesund", "😀 Field", "Ａ Field", "empty", "", None]
MALFORMED_PAYLOADS = [
    "{}",
    "null",
    "[]",
    "7",
    '"text"',
    "",
    "<html>",
    '{"flight_date": "2026-12-15"} x',
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for the five input tables, keyed by table name."""
    rng = Random(seed)
    runs = [_random_run(rng, index) for index in range(70)]
    return {
        "flights_raw": _random_raw_rows(rng, runs[:40]),
        "run_ledger": runs[3:],
        "api_pages": _random_pages(rng, runs),
        "usage_ledger": [
            usage_row("busy", 94, "2026-12"),
            usage_row("Busy", None, "2026-12"),
            usage_row("busy ", 130, "2026-12"),
            usage_row("quiet", 100, "2027-01"),
            usage_row("ünï/co=de", 7, None),
            usage_row("", -2, "2026-12"),
            usage_row("idle", None, "December"),
        ],
        "provider_usage": _random_usage_reports(rng, runs),
    }


def write(output_dir: Path, seed: int = 7) -> str:
    """Write the generated tables to `output_dir` and return its path."""
    return write_tables(output_dir, **tables(seed))


def _random_run(rng: Random, index: int) -> dict:
    start = at("2026-12-13") + timedelta(hours=3 * rng.randrange(50))
    rows_loaded = rng.choice([0, 0, 3, 10])
    return {
        "pipeline_run_id": f"past-{rng.randrange(100)}-{index}",
        "source_name": rng.choice(SOURCES),
        "execution_start": start,
        "execution_end": start + timedelta(seconds=rng.choice([-1, 0, 0.25, 40])),
        "rows_extracted": 10,
        "rows_loaded": rows_loaded,
        "rows_rejected": 10 - rows_loaded,
        "execution_status": rng.choice(
            ["SUCCESS"] * 3 + ["FAILED", "SKIPPED", "success"]
        ),
        "failure_reason": rng.choice([None, "", "timed out\nafter 3 attempts"]),
    }


def _random_raw_rows(rng: Random, runs: list[dict]) -> list[dict]:
    payloads = [json.dumps(_random_listing(rng)) for _ in range(900)]
    payloads += MALFORMED_PAYLOADS + [payloads[0][:-40]] + payloads[:5] * 8
    rows = []
    for index, payload in enumerate(payloads):
        run = rng.choice(runs + runs[5:6] * 15)
        loaded_at = run["execution_start"] + timedelta(
            microseconds=rng.choice([0] * 20 + [1])
        )
        lineage = {name: run[name] for name in ("source_name", "pipeline_run_id")}
        rows.append(
            raw_row(f"{rng.choice('aZé')}{index}", payload, loaded_at, **lineage)
        )
    rng.shuffle(rows)
    return rows


def _random_listing(rng: Random) -> dict:
    """Generate a snapshot of one of 250 scheduled flights; one flight gets a third of snapshots."""
    flight_rng = Random(0 if rng.random() < 1 / 3 else rng.randrange(250))
    carrier = flight_rng.choice("AAAB")
    number = flight_rng.choice([1, 1, 1, 2, 3, 10])
    day = at("2026-12-14") + timedelta(
        days=flight_rng.choice([-28, -7, -1, 0, 0, 0, 1, 1, 4, 4, 30])
    )
    departure_time = day + timedelta(minutes=15 * flight_rng.randrange(70, 110))
    arrival_time = departure_time + timedelta(
        minutes=flight_rng.choice([0, 30, 45, 60, 60, 90, 1440, 1455, -1380])
    )
    overrides = {
        "flight_date": _maybe_edge_case(
            rng, f"{day:%Y-%m-%d}", None, "", "2026-02-30", "1969-12-31", 5
        ),
        "flight_status": rng.choice(STATUSES),
        "departure": _random_side(rng, flight_rng.choice(AIRPORTS), departure_time),
        "arrival": _random_side(rng, flight_rng.choice(AIRPORTS), arrival_time),
        "aircraft": _maybe_edge_case(
            rng, _random_aircraft(rng, flight_rng), None, "unknown", [1]
        ),
        "live": _maybe_edge_case(
            rng, ABSENT, {"latitude": 1.5, "deep": {"er": {"est": [{"x": 1}]}}}
        ),
    }
    marketing_carrier = carrier
    marketing_number = number
    if rng.random() < 0.3:
        marketing_carrier = rng.choice("ABCc")
        marketing_number = rng.choice([7, 8])
        codeshare = operated_by(rng.choice([carrier, carrier.lower()]), number)
        overrides["flight__codeshared"] = {
            k: _maybe_edge_case(rng, v, None) for k, v in codeshare.items()
        }
    else:
        overrides["flight__codeshared"] = rng.choice([ABSENT, ABSENT, None, {}])
    listing = record(marketing_carrier, marketing_number, **overrides)
    listing["airline"]["name"] = rng.choice(NAMES)
    for parent, key in [("airline", "iata"), ("airline", "icao"), ("flight", "number")]:
        listing[parent][key] = _maybe_edge_case(
            rng, listing[parent][key], None, None, ""
        )
    missing_codes = [{"icao": None}, {"icao": None, "iata": None}, {"icao": ""}]
    listing["flight"].update(_maybe_edge_case(rng, {}, *missing_codes))
    listing["airline"] = _maybe_edge_case(rng, listing["airline"], None)
    return listing


def _random_side(rng: Random, airport: str, scheduled: datetime) -> dict:
    def jitter_scheduled_time() -> datetime:
        return scheduled + timedelta(
            minutes=rng.choice([-15, 0, 0, 15, 15, 16, 45, 120, 14.25])
        )

    return {
        "airport": rng.choice(NAMES),
        "iata": _maybe_edge_case(rng, airport, None),
        "icao": rng.choice([f"X{airport}", None]),
        "timezone": rng.choice(
            NON_REGION_ZONES if airport == "CCC" else ZONES + NON_REGION_ZONES
        ),
        "gate": rng.choice(["A1", "A1", "a1", "", 7, None]),
        "delay": rng.choice(DELAYS),
        "scheduled": _random_time_text(rng, scheduled),
        "estimated": _random_time_text(rng, jitter_scheduled_time()),
        "actual": _random_time_text(rng, jitter_scheduled_time()),
    }


def _random_aircraft(rng: Random, flight_rng: Random) -> dict:
    icao24 = flight_rng.choice(["ABC001"] * 3 + ["ABC002", "ABC003"])
    return {
        "icao24": _maybe_edge_case(rng, icao24, icao24.lower(), None),
        "registration": rng.choice(["Q-ONE", "Q-ONE", "Q-TWO", "q-one", None]),
        "iata": rng.choice(["Q01", None]),
        "icao": rng.choice(["QX01", "QX02"]),
    }


def _random_time_text(rng: Random, timestamp: datetime) -> object:
    offset = timezone(timedelta(minutes=rng.choice([0, 60, -300, 345])))
    naive_iso = f"{timestamp:%Y-%m-%dT%H:%M:%S}"
    text = rng.choice(
        [timestamp.astimezone(offset).isoformat(), f"{naive_iso}Z", naive_iso]
    )
    return _maybe_edge_case(
        rng, text, None, "soon", "", f"{naive_iso}.000001Z", 1_800_000_000
    )


def _random_pages(rng: Random, runs: list[dict]) -> list[dict]:
    pages = []
    for page_id in rng.sample(range(1, 500), 70):
        records = [
            _maybe_edge_case(rng, _random_listing(rng), None, 5, "text")
            for _ in range(4)
        ]
        valid_body = body(records[: rng.randrange(5)], total=rng.choice([0, 9, "9"]))
        malformed_bodies = [None, "", valid_body[:-9], f"{valid_body} x", "[]"]
        malformed_bodies += ['{"data": [{}]}', '{"pagination": {"count": 0}}']
        non_int_count_bodies = [
            body([{}], count=None),
            body([{}], count="1"),
            body([{}], count=1.0),
        ]
        fetch_time = at("2026-12-30 22:00") + timedelta(
            hours=rng.choice([0, 0.5, 1, 2, 25.5, 26])
        )
        source = rng.choice(SOURCES)
        if rng.random() < 0.25:
            previous_run = rng.choice(runs)
            fetch_time = previous_run["execution_start"]
            source = previous_run["source_name"]
        response_body = rng.choice(
            [valid_body] * 25 + malformed_bodies + non_int_count_bodies
        )
        attempts = rng.choice([1, 3, None])
        pages.append(
            page_row(
                page_id,
                response_body,
                fetch_time,
                source_name=source,
                requests_made=attempts,
            )
        )
    return pages + pages[:4] * 3


def _random_usage_reports(rng: Random, runs: list[dict]) -> list[dict]:
    reports = [
        {
            "report_id": report_id,
            "source_name": rng.choice(SOURCES),
            "usage_month": rng.choice(["2026-12", "2026-12", "2027-01"]),
            "requests_counted": rng.choice([None, 5, 90]),
            "reported_at": rng.choice(runs[:4])["execution_start"],
        }
        for report_id in range(30)
    ]
    return reports + reports[:5]


def _maybe_edge_case(rng: Random, default: object, *edge_cases: object) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.06 else default

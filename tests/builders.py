"""Build test input rows and tables. All airlines, airports and sources are synthetic."""

import copy
import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from aeromart.sources.schemas import INPUT_TABLES

ABSENT = object()

# Synthetic corrupt suffixes that could parse as the rest of an enclosing JSON object or array.
MALFORMED_JSON_SUFFIXES = (
    ',"x":1',
    ',"value":{}',
    ',"complete":true}x',
    ",1",
    '},"x":{"y":1',
    "],[1",
    ",null}}",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_BASE_RECORD = {
    "flight_date": "2026-06-24",
    "flight_status": "scheduled",
    "departure": {
        "airport": "Northfield",
        "iata": "NBO",
        "icao": "XNBO",
        "timezone": "Africa/Nairobi",
        "terminal": "1",
        "gate": "7",
        "delay": 12,
        "scheduled": "2026-06-24T16:00:00+03:00",
        "estimated": "2026-06-24T16:12:00+03:00",
        "actual": None,
    },
    "arrival": {
        "airport": "Lakeside",
        "iata": "LHR",
        "icao": "XLHR",
        "timezone": "Europe/London",
        "terminal": "4",
        "scheduled": "2026-06-24T23:00:00+01:00",
    },
    "airline": {"name": "Carrier A", "iata": "XA", "icao": "XXA"},
    "flight": {"number": "100", "iata": "XA100", "icao": "XXA100"},
    "aircraft": None,
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def record(carrier: str = "A", number: int | str = 100, **overrides: object) -> dict:
    """Build a valid flight record and apply overrides: `departure__gate` sets departure.gate."""
    result = copy.deepcopy(_BASE_RECORD)
    result["airline"] = {
        "name": f"Carrier {carrier}",
        "iata": f"X{carrier}",
        "icao": f"XX{carrier}",
    }
    result["flight"] = {
        "number": str(number),
        "iata": f"X{carrier}{number}",
        "icao": f"XX{carrier}{number}",
    }
    for path, value in overrides.items():
        *parents, key = path.split("__")
        node = result
        for parent in parents:
            node = node[parent]
        if value is ABSENT:
            node.pop(key, None)
        else:
            node[key] = value
    return result


def operated_by(carrier: str, number: int | str) -> dict:
    """Build the codeshare fields that identify the operating flight."""
    return {
        "airline_name": f"Carrier {carrier}",
        "airline_iata": f"X{carrier}",
        "airline_icao": f"XX{carrier}",
        "flight_number": str(number),
    }


def raw_row(
    raw_id: str,
    payload: object,
    loaded_at: datetime | str = "2026-06-24 12:00",
    **columns: object,
) -> dict:
    """Build a `flights_raw` row. A string `payload` is stored as is, anything else as JSON."""
    loaded_at = at(loaded_at) if isinstance(loaded_at, str) else loaded_at
    return {
        "raw_id": raw_id,
        "source_name": "feed",
        "source_endpoint": "/v1/flights",
        "batch_id": f"batch_{loaded_at:%Y%m%d_%H}",
        "pipeline_run_id": "earlier-run",
        "ingestion_timestamp": loaded_at,
        "raw_payload": payload if isinstance(payload, str) else json.dumps(payload),
        **columns,
    }


def body(records: list, **pagination: object) -> str:
    """Build a JSON API response body containing `records`."""
    defaults = {"limit": 100, "offset": 0, "count": len(records), "total": len(records)}
    return json.dumps({"pagination": {**defaults, **pagination}, "data": records})


def page_row(
    page_id: int,
    response_body: str | None,
    fetch_time: datetime | str = "2026-06-24 12:00",
    **columns: object,
) -> dict:
    """Build an `api_pages` row."""
    return {
        "page_id": page_id,
        "pipeline_run_id": f"run-{page_id}",
        "source_name": "feed",
        "fetched_at": at(fetch_time) if isinstance(fetch_time, str) else fetch_time,
        "requests_made": 1,
        "body": response_body,
        **columns,
    }


def usage_row(
    source: str = "feed", used: int | None = 0, month: str | None = "2026-06"
) -> dict:
    """Build a `usage_ledger` row."""
    return {
        "source_name": source,
        "requests_used_this_month": used,
        "usage_month": month,
    }


def arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples. `schema` is an input table name or DDL string."""
    columns = [column.split() for column in INPUT_TABLES.get(schema, schema).split(",")]
    names = [name for name, _ in columns]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema((n, _ARROW_TYPES[t]) for n, t in columns)
    )


def frame(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from the same schema and row formats as `arrow_table`."""
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(output_dir: Path, **tables: list) -> str:
    """Append one Parquet file to each named table in `output_dir` and return the directory."""
    for name, rows in tables.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, then rename, so a running stream never reads a partial file.
        pq.write_table(arrow_table(name, rows), table_dir / ".next")
        (table_dir / ".next").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(output_dir)

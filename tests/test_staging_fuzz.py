"""Fuzz staging and page validation against Python's JSON parser using synthetic corrupt input."""

import json
from decimal import Decimal
from functools import partial
from random import Random

from aeromart.ingest.pages import inspect_pages, summarize_pages
from aeromart.marts.staging import LISTING_FIELDS, stage_listings
from tests.builders import (
    ABSENT,
    MALFORMED_JSON_SUFFIXES,
    body,
    frame,
    operated_by,
    page_row,
    raw_row,
    record,
)
from tests.compare import rows_of

EDGE_CASE_VALUES = [
    None,
    5,
    "x",
    "",
    True,
    [],
    {},
    [{"iata": "IN"}],
    [[1], {"a": [2]}],
    {"iata": {}},
]


def corrupt_json(rng, value):
    """Serialize `value` to JSON, randomly injecting type changes, bad characters and suffixes."""

    def mutate(node):
        if rng.random() < 0.08:
            return rng.choice(EDGE_CASE_VALUES)
        return (
            {key: mutate(child) for key, child in node.items()}
            if isinstance(node, dict)
            else node
        )

    text = json.dumps(mutate(value))
    if rng.random() < 0.5:
        start = rng.randrange(len(text) + 1)
        text = (
            text[:start]
            + rng.choice('{}[]",:\\ x1\n')
            + text[start + rng.randrange(3) :]
        )
    return text + rng.choice(MALFORMED_JSON_SUFFIXES) if rng.random() < 0.1 else text


def node_at(text, *keys):
    try:
        node = json.loads(text)
    except ValueError:
        return ABSENT
    for key in keys:
        node = node.get(key, ABSENT) if isinstance(node, dict) else ABSENT
    return node


def test_text_fields_match_strict_parser(spark):
    rng = Random(10)
    payload = record(
        flight__codeshared=operated_by("B", 1), aircraft={"icao24": "A1", "iata": "Q"}
    )
    texts = [corrupt_json(rng, payload) for _ in range(5000)]
    raw_df = frame(
        spark, "flights_raw", [raw_row(str(n), text) for n, text in enumerate(texts)]
    )
    for listing in stage_listings(raw_df).toArrow().to_pylist():
        text = listing["raw_payload"]
        has_key = node_at(text, "flight", "codeshared") is not ABSENT
        assert listing["is_codeshare"] == has_key, text
        for field in LISTING_FIELDS:
            if field.kind == "text":
                expected = node_at(text, *field.keys)
                actual = listing[field.name]
                if actual is not None and not isinstance(expected, str):
                    actual = json.loads(actual)
                assert actual == (None if expected is ABSENT else expected), (
                    field.name,
                    text,
                )


def test_page_validation_matches_strict_parser(spark):
    rng = Random(11)
    payload = json.loads(body([{"a": {"b": [1, "c"]}}, None, {}]))
    texts = [corrupt_json(rng, payload) for _ in range(5000)]
    pages_df = frame(
        spark, "api_pages", [page_row(n, text) for n, text in enumerate(texts)]
    )
    summaries = rows_of(summarize_pages(pages_df), "page_id", "actual_count", "verdict")
    for page_id, size, verdict in summaries:
        text = texts[page_id]
        data = node_at(text, "data")
        count = node_at(text, "pagination", "count")
        assert size == (len(data) if isinstance(data, list) else None), text
        assert (verdict == "bad_json") == (not isinstance(node_at(text), dict)), text
        assert (verdict in ("ok", "mismatch")) == (
            size is not None and count is not ABSENT
        ), text


def test_record_extraction_matches_lossless_parser_and_preserves_page_summaries(spark):
    rng = Random(12)
    parse_lossless = partial(json.loads, parse_float=Decimal)
    records = [
        {"a": [1.5, "2.5", -2e-70], 'k":1.0,': "\\"},
        1e300,
        '{"é\n": 1.0}',
        [-0.25, ""],
        7,
    ]
    texts = [corrupt_json(rng, json.loads(body(records))) for _ in range(5000)]
    pages_df = frame(
        spark, "api_pages", [page_row(n, text) for n, text in enumerate(texts)]
    )
    inspected_df = inspect_pages(pages_df)
    summary_df = summarize_pages(pages_df)
    assert rows_of(inspected_df, *summary_df.columns) == rows_of(summary_df)
    for text, extracted in rows_of(
        inspected_df.filter("records IS NOT NULL"), "body", "records"
    ):
        assert [parse_lossless(item) for item in extracted] == parse_lossless(text)[
            "data"
        ], text

"""Tests for validating and unpacking API responses. The corrupted responses are synthetic."""

import json
import os

from aeromart.ingest import pages, queries
from aeromart.sources.page_files import read_page_files
from tests.builders import MALFORMED_JSON_SUFFIXES, at, body, frame, page_row, record
from tests.compare import rows_of, run_specification


def test_summarize_pages_classifies_each_response_type(spark):
    valid = body([{}, None], total=10, offset=3)
    cases = [
        (valid, (2, 2, 5, "ok")),
        (f"\n {valid}\n", (2, 2, 5, "ok")),
        (body([{}], total=0), (1, 1, 0, "ok")),
        (body([{}], count=4, total="9"), (4, 1, None, "mismatch")),
        (body([{}], count=None), (None, 1, 0, "mismatch")),
        (body([{}], count=1.0), (None, 1, 0, "mismatch")),
        ('{"data": [1, 2]}', (None, 2, None, "no_count")),
        ('{"data": [], "pagination": 0}', (None, 0, None, "no_count")),
        ('{"data": {"a": 1}, "pagination": {"count": 1}}', (1, None, None, "no_data")),
        ('{"data": "", "pagination": {"count": 1}}', (1, None, None, "no_data")),
        ('{"Data": [], "pagination": {"count": 0}}', (0, None, None, "no_data")),
        ("{}", (None, None, None, "no_data")),
        (None, (None, None, None, "no_body")),
    ]
    malformed = [valid[:-1], valid + valid, f"[{valid}]", "null", "", "<html>"]
    malformed += [valid + suffix for suffix in MALFORMED_JSON_SUFFIXES]
    cases += [(text, (None, None, None, "bad_json")) for text in malformed]
    rows = [page_row(page_id, text) for page_id, (text, _) in enumerate(cases)]
    summaries = pages.summarize_pages(frame(spark, "api_pages", rows + rows))
    actual = rows_of(
        summaries, "page_id", "declared_count", "actual_count", "unfetched", "verdict"
    )
    assert actual == [
        (page_id, *expected) for page_id, (_, expected) in enumerate(cases)
    ]


def test_unpacking_preserves_records_of_any_json_type(spark):
    extras = {
        "remarks": 'a "quote"\n\\ é 😀',
        "gone": None,
        "n": [1.5, 10**25, -2e-7, {"x": []}],
    }
    contents = [
        [record(**extras), None, {}],
        [5, "5", True, [None], {}],
        ['{"a": 1}', {"a": 1}],
    ]
    rows = [
        page_row(page_id, body(records)) for page_id, records in enumerate(contents)
    ]
    unpacked = pages.page_records(frame(spark, "api_pages", rows))
    actual = rows_of(unpacked, "page_id", "record_index", "raw_payload")
    assert [json.loads(text) for *_, text in actual] == [
        r for records in contents for r in records
    ]


def test_unpacking_preserves_numbers_and_text_regardless_of_other_records(spark):
    numbers = [
        "0.12345678901234567890123",
        "1e400",
        "-1E-400",
        "1.50",
        "1234567890" * 5,
    ]
    edge_cases = [f'{{"z":{number},"a":[{number},"{number}"]}}' for number in numbers]
    simple = '{"z":1,"a":2.0}'
    large = json.dumps({"remarks": '"\\' * 50_000}, separators=",:")
    contents = [[simple], [simple, *edge_cases, *numbers, '"{"', large, simple]]
    bodies = (
        f'{{"pagination": {{"count": 1}}, "data": [{", ".join(records)}]}}'
        for records in contents
    )
    rows = [page_row(page_id, text) for page_id, text in enumerate(bodies)]
    unpacked = pages.page_records(frame(spark, "api_pages", rows))
    actual = rows_of(unpacked, "page_id", "record_index", "raw_payload")
    assert [text for *_, text in actual] == [
        text for records in contents for text in records
    ]


def test_page_records_match_specification_and_log_rejected_pages(
    spark, sample_dir, caplog
):
    def parse_payloads(rows):
        return [(*row[:-1], json.loads(row[-1])) for row in rows]

    result = queries.page_records(spark, sample_dir).drop("flight_icao")
    assert parse_payloads(rows_of(result)) == parse_payloads(
        rows_of(run_specification("unpacked_records", sample_dir))
    )
    assert "'bad_json': 4" in caplog.text


def test_slice_records_applies_offset_and_limit_across_pages(spark, either_size):
    rows = [
        page_row(4, body([{}] * 3), "2026-06-24 10:00"),
        page_row(9, "broken", "2026-06-24 10:30"),
        page_row(1, body([]), "2026-06-24 11:00"),
        page_row(2, body([{}] * 3), "2026-06-24 11:00"),
        page_row(3, body([{}] * 3), "2026-06-24 11:00"),
        page_row(5, body([{}] * 2), source_name="other"),
    ]
    records = pages.slice_records(
        frame(spark, "api_pages", rows * 2), offset=2, limit=3
    )
    actual = rows_of(records, "record_offset", "page_id", "record_index")
    assert actual == [(2, 4, 2), (3, 2, 0), (4, 2, 1)]


def test_read_page_files_loads_each_file_as_a_page(spark, tmp_path):
    source_dir = tmp_path / "feed a+b"
    source_dir.mkdir()
    (source_dir / "one.json").write_text(
        json.dumps(json.loads(body([record(), {}])), indent=2)
    )
    (source_dir / "two.json").write_text("<html>\n</html>")
    fetched_at = at("2026-06-24 12:00:54").timestamp()
    os.utime(source_dir / "one.json", (fetched_at, fetched_at))

    pages_df = read_page_files(spark, str(tmp_path))
    actual = rows_of(
        pages.page_records(pages_df), "source_name", "batch_id", "record_index"
    )
    assert actual == [("feed a+b", "batch_20260624_12", index) for index in range(2)]
    assert pages.log_rejected_pages(pages.inspect_pages(pages_df)) == {"bad_json": 1}


def test_read_page_files_includes_empty_and_nested_files(spark, tmp_path):
    root = tmp_path / "all pages"
    files = {
        "x/2026-06-24/1.json": body([{}]),
        "y/2026-06-24/1.json": body([]),
        "é +%/2.json": "",
    }
    for name, text in {**files, "x/2026-06-25/1.json": "{}"}.items():
        (root / name).parent.mkdir(parents=True)
        (root / name).write_text(text)
    summaries = pages.summarize_pages(read_page_files(spark, str(root)))
    expected = [("x", "no_data"), ("x", "ok"), ("y", "ok"), ("é +%", "no_body")]
    assert rows_of(summaries, "source_name", "verdict") == expected
    assert len(set(rows_of(summaries, "page_id"))) == 4

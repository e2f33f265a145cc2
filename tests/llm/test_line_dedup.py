"""Test line deduplication and its LSM-style index."""

import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from aeromart.llm.line_dedup import LineIndex, dedup_lines, extract_line_keys
from aeromart.llm.queries import deduplicated_lines
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import documents, edge_case_documents, random_text, stored_rows


def brute_force(rows) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 40
            or len(doc_ids) < 5
            or doc_id == max(doc_ids - {None})
        )

    result = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize("batches", [1, 4])
def test_matches_brute_force(spark, as_if_large, batches):
    rng, footer = random.Random(1), random_text(0, 12)
    lines = [random_text(seed, 10) for seed in range(1, 90)]
    lines += ["é" * 39, "é" * 40, "É" * 40, "", "short"]
    lines += [footer, f"\t {footer.upper()}\r", f"\u00a0{footer}"] * 10
    rows = [(doc_id, "\n".join(rng.choices(lines, k=6))) for doc_id in range(-20, 70)]
    rows += [
        *edge_case_documents(),
        *rows[:3],
        (None, f"{footer}\n"),
        (5, f"{footer}\nx\n" * 20_000),
    ]
    result_df = dedup_lines(documents(spark, rows), batches=batches)
    assert_same_rows(rows_of(result_df), brute_force(rows))


def test_empty_table(spark):
    assert rows_of(dedup_lines(documents(spark, []))) == []


def test_index_compacts_reopens_and_skips_replayed_batches(spark, tmp_path):
    def build_line_keys(batch_id: int):
        return extract_line_keys(
            documents(
                spark,
                [(batch_id, f"{random_text(100, 12)}\n{random_text(batch_id, 12)}")],
            )
        )

    level_sizes = []
    for batch_id in [0, 1, 1, 2]:
        index = LineIndex(spark, str(tmp_path), buckets=2, runs_per_level=2)
        index.add(batch_id, build_line_keys(batch_id))
        level_sizes.append([len(level) for level in index.levels])
    assert level_sizes == [[1], [0, 1], [0, 1], [1, 1]]
    assert rows_of(index.totals(), "documents", "keeper") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (3, 0),
    ]
    for part_file in (tmp_path / index.levels[1][0]).glob("*.parquet"):
        hashes = pq.read_table(part_file)["line"].to_pylist()
        assert hashes == sorted(hashes)

    unseen_df = index.unseen(build_line_keys(3))
    assert rows_of(unseen_df, "number") == [(1,)]
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("SortMergeJoin") == 2
        and plan.count("Exchange hashpartitioning") == 1
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_query_matches_brute_force(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, n_lines, n_dropped, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, n_lines, n_dropped in brute_force(rows)
    ]
    assert_same_rows(rows_of(deduplicated_lines(spark, sample_dir)), expected)

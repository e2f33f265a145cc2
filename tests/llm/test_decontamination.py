"""Test the prefix-filtered join against a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from aeromart.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_contaminated_passages,
)
from aeromart.llm.queries import benchmark_overlap
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    stored_rows,
    table,
)

BENCHMARK = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items) -> list[tuple]:
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(tokens := words(text)) - 9, 1 if tokens else 0)):
            items_by_ngram[tokens[start : start + 10]].add(item_id)
    lengths = {len(ngram) for ngram in items_by_ngram}
    result = []
    for doc_id, text, *_ in rows:
        tokens = words(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := items_by_ngram.get(tokens[start : start + length]):
                    matched_positions |= {*range(start, start + length)}
                    matched_items |= item_ids
        result.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(map(str, matched_items - {None})),
            )
        )
    return result


def run_contamination_report(spark, rows, items, **options) -> list[tuple]:
    docs_df = documents(spark, rows)
    passages_df = find_contaminated_passages(
        docs_df, table(spark, items, BENCHMARK), **options
    )
    return rows_of(
        build_contamination_report(docs_df, passages_df),
        "doc_id",
        "n_words",
        "n_hit",
        "items",
    )


@pytest.mark.parametrize("block_bytes", [64 << 20, 12_000])
def test_matches_brute_force(spark, as_if_large, block_bytes):
    rng = random.Random(1)
    passage = random_text(1, 25)
    items = [
        *(
            (item_id, random_text(100 + item_id, rng.randint(4, 14), vocabulary=2))
            for item_id in range(5, 25)
        ),
        *[
            (1, passage),
            (1, passage),
            (100, passage),
            (2, "École"),
            (3, "two, WORDS"),
            (4, "..."),
        ],
        *[
            (30, None),
            (None, random_text(9004, 12)),
            (31, " ".join(random_text(9005, 60_000).split()[-11:])),
        ],
    ]
    rows = [
        *(
            (doc_id, random_text(doc_id, rng.randint(0, 40), vocabulary=2))
            for doc_id in range(100)
        ),
        *(
            (doc_id, f"{doc_id} {passage.upper().replace(' ', '_-\n')}!")
            for doc_id in range(100, 160)
        ),
        *[(200, random_text(1, 9)), (201, random_text(1, 10)), (202, "école")],
        *[(203, "Two words two"), (204, "two")],
        *edge_case_documents(),
    ]
    assert_same_rows(
        run_contamination_report(spark, rows, items, block_bytes=block_bytes),
        brute_force(rows, items),
    )


def test_partial_containment_matches_any_single_word_substitution(spark):
    ngram = random_text(1, 10).split()
    rows = [(i, " ".join([*ngram[:i], "other", *ngram[i + 1 :]])) for i in range(10)]
    rows += [(10, " ".join(ngram[:6] + ["other"] * 4)), (11, " ".join(ngram[:9]))]
    report = run_contamination_report(
        spark, rows, [(1, " ".join(ngram))], containment=0.6
    )
    assert [n_hit for _, _, n_hit, _ in report] == [10] * 10 + [0, 0]


def test_drop_contaminated_preserves_clean_documents(spark, either_size):
    docs_df = documents(
        spark, [(1, f"so {random_text(1, 12)}"), *edge_case_documents()]
    )
    passages_df = find_contaminated_passages(
        docs_df, table(spark, [(1, random_text(1, 10))], BENCHMARK)
    )
    assert rows_of(drop_contaminated(docs_df, passages_df)) == rows_of(
        docs_df.filter("NOT doc_id <=> 1")
    )


def test_empty_tables(spark):
    assert run_contamination_report(spark, [], [(1, "some words")]) == []
    assert run_contamination_report(spark, [(1, "some words")], []) == [(1, 2, 0, [])]


def test_query_matches_brute_force(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    items = stored_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(rows_of(benchmark_overlap(spark, sample_dir)), expected)

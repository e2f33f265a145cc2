"""Test that each pipeline stage removes exactly the synthetic documents that target it."""

from collections import Counter

import pytest

import corpus_pipeline
from aeromart.sources.scratch import materialize
from tests.compare import rows_of
from tests.llm.corpus import (
    documents,
    replace_words,
    edge_case_documents,
    random_text,
    table,
)
from tests.llm.test_decontamination import BENCHMARK
from tests.llm.test_toxicity import LABELS


def write_tables(spark, output_dir, rows, labels, benchmark_items) -> str:
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    table(spark, labels, LABELS).write.parquet(f"{output_dir}/labels.parquet")
    table(spark, benchmark_items, BENCHMARK).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture
def planted_dir(spark, tmp_path) -> str:
    rows = [
        (doc_id, random_text(doc_id, 100), "ab"[doc_id % 10 == 0])
        for doc_id in range(200)
    ]
    rows += [
        (doc_id, f"{random_text(doc_id, 100)} vile", "a") for doc_id in range(200, 260)
    ]
    rows += [
        (doc_id, replace_words(random_text(doc_id - 300, 100), doc_id % 2, doc_id), "a")
        for doc_id in range(300, 320)
    ]
    rows += [
        (doc_id, f"{random_text(doc_id, 100)} {random_text(1_000, 15)}", "b")
        for doc_id in range(400, 410)
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(240)]
    return write_tables(
        spark,
        tmp_path,
        [*rows, *edge_case_documents()],
        labels,
        [(1, random_text(1_000, 20))],
    )


def test_each_stage_outputs_expected_documents(spark, planted_dir):
    docs_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    columns = docs_df.columns
    id_counts_by_stage = [Counter(doc_id for (doc_id,) in rows_of(docs_df, "doc_id"))]
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, planted_dir))
        assert docs_df.columns == columns
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in rows_of(docs_df, "doc_id"))
        )
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage
    assert raw - non_toxic == Counter(range(200, 260))
    assert non_toxic - deduplicated == Counter([*range(300, 320), 9007])
    assert deduplicated - decontaminated == Counter(range(400, 410))
    assert set(mixed) < set(decontaminated) and max(mixed.values()) > 1
    assert sharded == mixed
    assert len(set(rows_of(docs_df, "shard", "slot"))) == sharded.total()


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count()
        == 0
    )

"""Shards are balanced in every dimension, co-locate duplicate texts and have contiguous slots."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from aeromart.llm.queries import balanced_shards
from aeromart.llm.sharding import assign_shards, dot_product_fit, write_shards
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import documents, edge_case_documents, random_text, stored_rows


def assert_contiguous_slots(assigned_pdf):
    for _, slots in assigned_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def shard_imbalance(assigned_pdf, metric) -> float:
    loads = metric.groupby(assigned_pdf.shard).sum()
    return (loads.max() - loads.min()) / loads.mean()


def test_assigns_item_to_shard_with_capacity_in_its_dimension():
    demands = np.array([[4, 0, 0], [0, 8, 0], [0, 7, 0], [1, 0, 0]], float)
    assert dot_product_fit(demands, 2).tolist() == [0, 0, 1, 1]


@pytest.mark.parametrize("lane_items", [32_768, 1_024])
def test_bytes_tokens_and_rows_are_balanced_together(spark, as_if_large, lane_items):
    rng = random.Random(1)
    texts = [f"{key} {'a ' * rng.randint(1, 300)}" for key in range(1_500)]
    texts += [f"{key}{'b' * rng.randint(1, 2_000)}" for key in range(1_500)]
    texts += [random_text(1, 300)] * 150 + texts[:100]
    assigned_df = assign_shards(
        documents(spark, enumerate(texts)), 4, lane_items=lane_items
    )
    assigned_pdf = assigned_df.toPandas()
    assert sorted(assigned_pdf.doc_id) == list(range(len(texts)))
    assert assigned_pdf.groupby("text").shard.nunique().max() == 1
    assert_contiguous_slots(assigned_pdf)
    assert shard_imbalance(assigned_pdf, assigned_pdf["size"]) < 0.02
    assert shard_imbalance(assigned_pdf, assigned_pdf.text.str.split().str.len()) < 0.05
    assert shard_imbalance(assigned_pdf, assigned_pdf["size"] > 0) < 0.05


def test_splits_group_larger_than_a_shard(spark):
    rows = [(1, random_text(1, 50))] * 400 + [
        (key, random_text(key, 50)) for key in range(2, 802)
    ]
    assigned_pdf = assign_shards(documents(spark, rows), 8).toPandas()
    assert_contiguous_slots(assigned_pdf)
    assert shard_imbalance(assigned_pdf, assigned_pdf["size"]) < 0.03


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=len)
def test_preserves_columns_of_edge_case_rows(spark, rows):
    docs_df = documents(spark, rows)
    assigned_df = assign_shards(docs_df, 16)
    assert assigned_df.columns == docs_df.columns
    expected = [(*row, len((row[1] or "").encode()) + 1) for row in rows]
    assert_same_rows(rows_of(assigned_df, "doc_id", "text", "source", "size"), expected)
    assert_contiguous_slots(assigned_df.toPandas())


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    rows = [(key, random_text(key, 5)) for key in range(100)]
    write_shards(assign_shards(documents(spark, rows), 3), f"{tmp_path}/shards")
    actual = []
    for shard in range(3):
        part_files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        shard_rows = [
            row for path in part_files for row in pq.read_table(path).to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        actual += [(row["doc_id"], row["text"]) for row in shard_rows]
    assert sorted(actual) == rows


def test_balanced_shards_query(spark, sample_dir):
    result_df = balanced_shards(spark, sample_dir)
    expected = [
        (key, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for key, text in stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(rows_of(result_df.drop("shard", "slot")), expected)
    assigned_pdf = result_df.toPandas()
    assert set(assigned_pdf.shard) == set(range(16))
    assert_contiguous_slots(assigned_pdf)
    assert shard_imbalance(assigned_pdf, assigned_pdf["size"]) < 0.02

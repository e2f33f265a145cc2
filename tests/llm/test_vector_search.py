"""The k-d tree search returns exactly the same results as a brute-force search."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from aeromart.llm.kd_tree import NO_SCORE, KDNode, best_first_search
from aeromart.llm.queries import nearest_vectors
from aeromart.llm.vector_search import quantize, find_top_k
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import stored_rows, table

EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def brute_force(rows, every: int, k: int) -> list[tuple]:
    vectors = [(key, [math.floor(256 * x) for x in vector]) for key, vector in rows]
    result = []
    for query_id, query in vectors:
        if query_id % every == 0:
            candidates = [
                (-sum(a * b for a, b in zip(query, vector)), key)
                for key, vector in vectors
                if key != query_id
            ]
            top_k = enumerate(sorted(candidates)[:k], 1)
            result += [
                (query_id, rank, key, -neg_score) for rank, (neg_score, key) in top_k
            ]
    return result


def run_top_k(spark, rows, every: int, k: int, **sizes) -> list[tuple]:
    vectors_df = quantize(table(spark, rows, EMBEDDINGS))
    return rows_of(
        find_top_k(vectors_df.filter(f"vec_id % {every} = 0"), vectors_df, k, **sizes)
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_rows": 400, "block_rows": 70}], ids=["one", "many"]
)
def test_matches_brute_force_with_ties_and_edge_case_vectors(spark, sizes):
    rng = random.Random(1)
    rows = [
        (key, [rng.randint(-9, 9) / 100 for _ in range(3)]) for key in range(-50, 1_000)
    ]
    rows += [(key, [0.09, 0.09, -0.09]) for key in range(1_000, 1_500)]
    rows += [*rows[:20], (2_000, []), (2_010, [0.5]), (2_020, [0.0, 0.0, 0.0, 0.3])]
    rows += [(3_000 + key, [0.0] * 5 + [5e6 + key / 256]) for key in range(4)]
    invalid_vectors = [None, [None, 1.0], [math.nan], [1.0, -math.inf], [1e300]]
    invalid_rows = [
        (None, [1.0, 1.0, 1.0]),
        *((4_000, vector) for vector in invalid_vectors),
    ]
    assert_same_rows(
        run_top_k(spark, rows + invalid_rows, 10, 5, **sizes), brute_force(rows, 10, 5)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    rows = [(key, [key - 1.5]) for key in range(count)]
    assert_same_rows(
        run_top_k(spark, rows, 1, 5, shard_rows=2), brute_force(rows, 1, 5)
    )


def test_bounding_boxes_and_score_thresholds_prune_most_leaves():
    class CountingIds:
        visits = 0

        def __getitem__(self, rows):
            self.visits += 1
            return rows

    points = np.random.default_rng(1).integers(-1_000, 1_000, (20_000, 3))
    tree = KDNode(points, 16)
    query = np.array([[5, -3, 2]])
    ids = CountingIds()
    scores, _ = best_first_search(
        tree, points, ids, query, np.array([-1]), np.array([NO_SCORE]), 5
    )
    assert scores[0].tolist() == sorted(points @ query[0])[:-6:-1]
    assert 0 < ids.visits < 20

    ids.visits = 0
    best_first_search(tree, points, ids, query, np.array([-1]), np.array([10_001]), 5)
    assert ids.visits == 0


def test_query_matches_brute_force(spark, large_sample_dir):
    rows = stored_rows(large_sample_dir, "embeddings", "vec_id", "embedding")
    assert_same_rows(
        rows_of(nearest_vectors(spark, large_sample_dir)), brute_force(rows, 50, 5)
    )

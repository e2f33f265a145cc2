"""Exact top-k search by inner product, with a KD-tree per shard.

Queries are split into blocks, and a task handles one block and one shard, so neither table is
broadcast. Each block first searches a single shard. Each query's kth score there is a lower bound
used in all other shards to prune bounding boxes and return only candidates for the top k.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from aeromart.llm.kd_tree import NO_SCORE, KDNode, best_first_search
from aeromart.sources.scratch import materialize

POINTS_PER_LEAF = 128
QUERIES_PER_TRAVERSAL = 64
HIT_COLUMNS = ("query", "query_id", "vec_id", "score")


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return vec_id and `vector`, with each component x of `embedding` mapped to floor(scale * x).

    Drops rows with a null id, a null vector, or a null or non-finite component. Also drops vectors
    with a scaled norm of 2**31 or more, whose scores could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes the sum null, and NaN compares greater than any number.
    is_valid = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    vector = transform(scaled, lambda x: floor(x)).alias("vector")
    valid_rows = embeddings.filter(is_valid & col("vec_id").isNotNull())
    return valid_rows.select(col("vec_id").cast("long"), vector)


def find_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return up to `k` best matches per query by inner product: query_id, rank, vec_id and score.

    Both inputs must come from `quantize`. Ties go to the smaller vec_id, and a query never matches
    its own id. Duplicates are kept: a duplicate vector can occupy two ranks, and a duplicate query
    gets its results twice. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, n_shards = _partition_evenly(vectors, "shard", shard_rows)
    queries, n_blocks = _partition_evenly(queries, "block", block_rows)
    first_shard = col("block") % n_shards
    vectors = vectors.withColumn("block", _explode_partition_ids(n_blocks))

    initial_queries = queries.withColumns(
        {"shard": first_shard, "floor": lit(NO_SCORE)}
    )
    initial_hits = materialize(
        _search(initial_queries, vectors.filter(col("shard") == first_shard), k)
    )
    kth_score = when(count("*") == k, F.min("score")).alias("floor")
    lower_bounds = initial_hits.groupBy(col("query").alias("row")).agg(kth_score)
    bounded_queries = queries.join(lower_bounds, "row", "left").withColumn(
        "shard", _explode_partition_ids(n_shards)
    )
    bounded_queries = bounded_queries.withColumn(
        "floor", coalesce("floor", lit(NO_SCORE))
    )
    is_other_shard = col("shard") != first_shard
    other_hits = _search(
        bounded_queries.filter(is_other_shard), vectors.filter(is_other_shard), k
    )

    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    ranked = initial_hits.union(other_hits).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _partition_evenly(
    df: DataFrame, partition_col: str, target_rows: int
) -> tuple[DataFrame, int]:
    """Assign rows to partitions of about `target_rows`, without skew even if most are duplicates."""
    row_id = monotonically_increasing_id().alias("row")
    rows = materialize(df.select(row_id, "vec_id", "vector"))
    n_partitions = max(math.ceil(rows.count() / target_rows), 1)
    return (
        rows.withColumn(partition_col, pmod(F.hash("row"), lit(n_partitions))),
        n_partitions,
    )


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [np.empty((len(HIT_COLUMNS), 0), np.int64)]
        if block.num_rows and shard.num_rows:
            vector_cols = [table["vector"].combine_chunks() for table in (block, shard)]
            n_dims = max(
                1, *(column.value_lengths().to_numpy().max() for column in vector_cols)
            )
            query_matrix, points = (
                _to_padded_matrix(column, n_dims) for column in vector_cols
            )
            row_ids, query_ids, lower_bounds = (
                block[name].to_numpy() for name in ("row", "vec_id", "floor")
            )
            tree = KDNode(points, POINTS_PER_LEAF)
            vec_ids = shard["vec_id"].to_numpy()
            for batch_idx in KDNode(query_matrix, QUERIES_PER_TRAVERSAL).leaves():
                query_batch = (
                    query_matrix[batch_idx],
                    query_ids[batch_idx],
                    lower_bounds[batch_idx],
                )
                scores, hit_ids = best_first_search(
                    tree, points, vec_ids, *query_batch, k
                )
                is_hit = scores != NO_SCORE
                query_idx = batch_idx[is_hit.nonzero()[0]]
                hits.append(
                    np.stack(
                        [
                            row_ids[query_idx],
                            query_ids[query_idx],
                            hit_ids[is_hit],
                            scores[is_hit],
                        ]
                    )
                )
        return pa.table(list(np.hstack(hits)), HIT_COLUMNS)

    cogrouped = queries.groupBy("block", "shard").cogroup(
        vectors.groupBy("block", "shard")
    )
    return cogrouped.applyInArrow(
        search_shard, ", ".join(f"{name} long" for name in HIT_COLUMNS)
    )


def _to_padded_matrix(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix

"""Assign documents to shards that are balanced by bytes, tokens and row count simultaneously.

Uses the dot-product heuristic for vector bin packing (Panigrahy et al., 2011): items are placed in
decreasing size order, each in the bin whose residual capacity has the highest dot product with it.
The heuristic is sequential, so large inputs are first packed into bundles within independent hash
partitions (lanes) of bounded size, and the bundles are then packed recursively.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from aeromart.llm.text import fingerprint, null_to_empty, word_count
from aeromart.operators.ordered import OrderedGroups
from aeromart.operators.skew import lookup
from aeromart.sources.scratch import materialize

# Dimensions to balance and their weights in the dot product.
DIMENSION_WEIGHTS = {"size": 4.0, "tokens": 1.0, "rows": 1.0}
ITEMS_PER_BUNDLE = 32
NUM_PASSES = 3


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    tokens: Column | None = None,
    carry: Sequence[Column | str] = ("*",),
    lane_items: int = 32_768,
) -> DataFrame:
    """Return the `carry` columns plus `size`, `shard` and `slot` per row of `docs` (doc_id, text).

    `size` is the text's UTF-8 byte length plus one for a separator; null text is treated as empty.
    `tokens` defaults to the word count. `slot` is the zero-based position within a shard, in
    pseudorandom order. These three columns overwrite `carry` columns of the same name.

    Rows with identical text, including duplicate rows, form a group and share a shard. A group is
    split only if it exceeds the target shard size in bytes, into chunks of at most about half a
    shard. The result is deterministic for the same input files.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    tokens = word_count(null_to_empty()) if tokens is None else zeroifnull(tokens)
    rows = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            fingerprint(null_to_empty()).alias("text"),
            xxhash64("doc_id", "text").alias("lot"),
            (octet_length(null_to_empty()).cast("long") + 1).alias("size"),
            tokens.cast("long").alias("tokens"),
            lit(1).cast("long").alias("rows"),
            struct(*carry).alias("document"),
        )
    )
    totals = np.array(
        [total or 1 for total in rows.agg(*_dimension_sums()).first()], float
    )
    items = materialize(
        _with_packing_items(rows.drop("document"), totals[0] / num_shards)
    )
    loads = items.groupBy("item").agg(*_dimension_sums())
    lane_items = max(lane_items, 8 * ITEMS_PER_BUNDLE * num_shards)
    item_shards = _pack_into_shards(
        loads, int(totals[-1]), totals, num_shards, lane_items
    )

    row_shards = lookup(items, item_shards, ["item"], spread_by="row").select(
        "row", "lot", "shard"
    )
    ordered_shards = OrderedGroups.of(row_shards, ["shard"], ["lot", "row"])
    slots = ordered_shards.with_running_total("place", lit(1)).rows
    assignments = rows.select("row", "size", "document").join(slots, "row")
    output_cols = {"size": col("size"), "shard": col("shard"), "slot": col("place") - 1}
    document = col("document")
    for name, value in output_cols.items():
        document = document.withField(name, value)
    return assignments.select(document.alias("document")).select("document.*")


def write_shards(assignments: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file name order matching slot order."""
    sorted_rows = assignments.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def _dimension_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in DIMENSION_WEIGHTS]


def _with_packing_items(rows: DataFrame, shard_bytes: float) -> DataFrame:
    """Add an `item` key that groups rows by text, salting oversized groups to split them."""
    group_sizes = rows.groupBy("text").agg(F.sum("size").alias("bytes"))
    num_splits = ceil(2 * col("bytes") / shard_bytes).alias("pieces")
    # There are fewer oversized groups than shards, which bounds the broadcast size.
    oversized = broadcast(
        group_sizes.filter(col("bytes") > shard_bytes).select("text", num_splits)
    )
    item_key = xxhash64("text", pmod(xxhash64("row"), "pieces")).alias("item")
    return rows.join(oversized, "text", "left").select(
        "row", "lot", item_key, *DIMENSION_WEIGHTS
    )


def _pack_into_shards(
    loads: DataFrame,
    max_items: int,
    totals: np.ndarray,
    num_shards: int,
    lane_items: int,
) -> DataFrame:
    """Assign each `item` to a `shard`. `max_items` is an upper bound on the item count."""
    num_lanes = math.ceil(max_items / lane_items)
    num_bins = num_shards if num_lanes == 1 else lane_items // ITEMS_PER_BUNDLE

    def pack_lane(lane_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        demands = np.column_stack([table[name] for name in DIMENSION_WEIGHTS]) / totals
        bin_ids = (
            dot_product_fit(demands, num_bins)
            if num_lanes == 1
            else _pack_into_bundles(demands, num_bins)
        )
        return table.append_column(
            "bin", pa.array(lane_key[0].as_py() * num_bins + bin_ids)
        )

    with_lanes = loads.withColumn("lane", pmod(xxhash64("item"), lit(num_lanes)))
    schema = ", ".join(f"{name} long" for name in [*with_lanes.columns, "bin"])
    packed = materialize(with_lanes.groupBy("lane").applyInArrow(pack_lane, schema))
    if num_lanes == 1:
        return packed.selectExpr("item", "int(bin) AS shard")
    bundles = packed.groupBy(col("bin").alias("item")).agg(*_dimension_sums())
    bundle_shards = _pack_into_shards(
        bundles, num_lanes * num_bins, totals, num_shards, lane_items
    ).toDF("bin", "shard")
    return packed.join(bundle_shards, "bin").select("item", "shard")


def _pack_into_bundles(demands: np.ndarray, num_bundles: int) -> np.ndarray:
    """Split items into four strata by rows per byte and tokens per byte, and pack each separately.

    Bundles with uniform ratios could not offset a large group that is low in just one dimension.
    """
    size, tokens, rows = demands.T
    bundle_ids = np.empty(len(demands), np.int64)
    bundles_per_stratum = num_bundles // 4
    halves = np.array_split(np.argsort(rows / size, kind="stable"), 2)
    sorted_halves = (
        half[np.argsort((tokens / size)[half], kind="stable")] for half in halves
    )
    for stratum, indices in enumerate(
        part for half in sorted_halves for part in np.array_split(half, 2)
    ):
        bundle_ids[indices] = stratum * bundles_per_stratum + dot_product_fit(
            demands[indices], bundles_per_stratum, graded=True
        )
    return bundle_ids


def dot_product_fit(
    demands: np.ndarray, num_bins: int, *, graded: bool = False
) -> np.ndarray:
    """Assign each row of `demands` to one of `num_bins` equal-capacity bins.

    The first pass places large items without accounting for the small ones. Later passes remove
    and reassign each item by the same rule, which never increases the squared imbalance.

    With `graded`, bin capacities increase from small to large instead. When those bins are packed
    as bundles, the small ones fill the gaps left by the large ones.
    """
    weighted_demands = demands * list(DIMENSION_WEIGHTS.values())
    capacities = np.arange(1, num_bins + 1) ** 2 if graded else np.ones(num_bins)
    residual = np.outer(capacities / capacities.sum(), demands.sum(axis=0))
    largest_first = np.argsort(-weighted_demands.sum(axis=1), kind="stable")
    bin_ids = np.empty(len(demands), np.int64)
    for pass_idx in range(NUM_PASSES):
        for item in largest_first:
            if pass_idx:
                residual[bin_ids[item]] += demands[item]
            bin_ids[item] = best_bin = (residual @ weighted_demands[item]).argmax()
            residual[best_bin] -= demands[item]
    return bin_ids

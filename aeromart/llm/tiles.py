"""Run tiled pairwise comparisons within groups of any size, without creating a row per pair."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct
from pyspark.sql.types import StructType

from aeromart.operators.skew import lookup
from aeromart.sources.scratch import materialize
from aeromart.sources.sizes import shuffle_partitions

ROWS_PER_BATCH = 50_000


@dataclass(frozen=True)
class Tile:
    """Columnar block of one group. Each `left` index must be compared with every later `right` one."""

    columns: Mapping[str, np.ndarray]
    left: np.ndarray
    right: np.ndarray

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]


def map_tiles(
    memberships: DataFrame,
    node_attributes: DataFrame,
    capacity: int,
    compare_fn: Callable[[Iterator[Tile]], Iterator[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply `compare_fn` to tiles that pair each active node once with every other in its group.

    `memberships` has the columns group, node, active and weight. Passive nodes are not compared
    with each other. A group whose total weight exceeds `capacity` is split into active and passive
    parts of about that weight, and each tile holds two parts. `node_attributes` has one row per
    node with the columns that `compare_fn` reads. `compare_fn` yields int64 matrices whose columns
    match `schema`.
    """
    column_names = StructType.fromDDL(schema).names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for rows in compare_fn(
            tile for batch in batches for tile in _unpack_tiles(batch["members"])
        ):
            buffer.append(rows)
            num_rows += len(rows)
            if num_rows >= ROWS_PER_BATCH:
                yield pa.record_batch(list(np.vstack(buffer).T), column_names)
                buffer, num_rows = [], 0
        if num_rows:
            yield pa.record_batch(list(np.vstack(buffer).T), column_names)

    tiled_nodes = _assign_tiles(materialize(memberships), capacity).join(
        node_attributes, "node"
    )
    # Tiles are compute-heavy relative to their size, so their partitions must not be coalesced.
    tiles = tiled_nodes.repartition(shuffle_partitions(memberships), "tile").groupBy(
        "tile"
    )
    members = collect_list(struct("left", "right", *node_attributes.columns)).alias(
        "members"
    )
    return (
        tiles.agg(members)
        .filter("size(members) > 1")
        .select("members")
        .mapInArrow(process_partition, schema)
    )


def _assign_tiles(memberships: DataFrame, capacity: int) -> DataFrame:
    """Assign each node to its tiles, flagging whether it is on the left side, the right or both."""
    part_counts = memberships.groupBy("group").agg(
        expr(f"ceil(sum(if(active, weight, 0)) / {capacity}) AS actives"),
        expr(f"ceil(sum(if(active, 0, weight)) / {capacity}) AS passives"),
        expr(f"sum(weight) <= {capacity} AS whole"),
    )
    with_counts = lookup(
        memberships,
        part_counts.filter("actives > 0"),
        ["group"],
        spread_by="node",
        how="inner",
    )
    part_expr = """CASE WHEN whole OR active THEN pmod(xxhash64(node), actives)
                   ELSE actives + pmod(xxhash64(node), passives) END AS part"""
    partner_expr = "explode(sequence(0, actives + if(active AND NOT whole, passives, 0) - 1)) AS partner"
    return with_counts.selectExpr(
        "group", "node", "active", part_expr, partner_expr
    ).selectExpr(
        "struct(group, least(part, partner) AS low, greatest(part, partner) AS high) AS tile",
        "node",
        "active AND part <= partner AS left",
        "part >= partner AS right",
    )


def _unpack_tiles(tiles: pa.ListArray) -> Iterator[Tile]:
    """Yield each tile in an Arrow batch, with its left members sorted first."""
    members = pa.RecordBatch.from_struct_array(tiles.flatten())
    sizes = tiles.value_lengths().to_numpy()
    columns = {
        name: members[name].to_numpy(zero_copy_only=False)
        for name in members.column_names
    }
    order = np.lexsort(
        (columns["node"], ~columns["left"], np.arange(len(sizes)).repeat(sizes))
    )
    columns = {name: values[order] for name, values in columns.items()}
    for start, end in pairwise(np.append(0, sizes.cumsum())):
        tile_columns = {name: values[start:end] for name, values in columns.items()}
        yield Tile(
            tile_columns,
            tile_columns["left"].nonzero()[0],
            tile_columns["right"].nonzero()[0],
        )

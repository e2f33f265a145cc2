"""Cluster near duplicates using MinHash LSH, odd sketch filtering and exact Jaccard verification.

Candidate pairs are never materialized as rows, and no task holds more than a tile of a group:

1. Deduplicate identical texts into a single node.
2. Compare the nodes of a large bucket with its anchor, the most representative node. Nodes that
   match the anchor become passive and are not compared with each other, so a large cluster of
   duplicates takes linear time.
3. In every bucket, compare the active nodes with all other nodes by sketch. Route each candidate
   pair to the larger of the two nodes' home (largest) buckets, which co-locates most of a node's
   pairs.
4. Verify candidates on their full shingle sets, keeping only the links that merge two clusters.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from aeromart.llm.sketches import SimilarityConfig, compute_hamming_distances
from aeromart.llm.text import fingerprint, null_to_empty
from aeromart.llm.tiles import Tile, map_tiles
from aeromart.operators.graph import connected_components
from aeromart.operators.skew import lookup
from aeromart.sources.scratch import materialize

CROWDED_BUCKET = 32
NODES_PER_PART = 1_024
SHINGLES_PER_PART = 400_000
LINKS_PER_TASK = 1_000_000
NODE_FIELDS = ("node", "leader", "n_shingles", "sketch")


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and `kept` for each row of `docs` (doc_id, text).

    Words are split on ASCII whitespace and compared case-insensitively for A to Z. `component_id`
    is the smallest doc_id in the connected component, and `kept` is true if it equals the row's
    doc_id. A text without words matches nothing. Clustering depends only on the text, so duplicate
    rows get the same result. A null doc_id is the component_id only if the cluster has no other id.
    """
    component_id = col("keeper.doc_id")
    return _assign_duplicate_groups(docs, similarity).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row, with all its columns, per `find_near_duplicates` cluster."""
    canonical_ids = (
        _assign_duplicate_groups(docs, similarity)
        .filter("identity = keeper")
        .select("identity")
    )
    rows = docs.select(
        struct("*").alias("document"), _row_identity(fingerprint(null_to_empty()))
    )
    return (
        rows.dropDuplicates(["identity"])
        .join(canonical_ids, "identity", "semi")
        .select("document.*")
    )


def _row_identity(text_key: Column) -> Column:
    """Build a struct that identifies a row and sorts the canonical row first."""
    is_null_id = isnull("doc_id").alias("unnamed")
    return struct(is_null_id, "doc_id", text_key.alias("key")).alias("identity")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's doc_id, n_shingles, `identity` and canonical row identity (`keeper`)."""
    texts = docs.select(
        "doc_id",
        fingerprint(null_to_empty()).alias("key"),
        null_to_empty().cast("binary").alias("text"),
    )
    signatures = texts.select(
        "doc_id", "key", _make_signature_fn(similarity)("text").alias("signature")
    )
    row_id = monotonically_increasing_id().alias("row")
    rows = materialize(signatures.select(row_id, "doc_id", "key", "signature.*"))
    rows = rows.select("*", _row_identity(col("key")))
    signature_aggs = [
        first(name).alias(name) for name in ("n_shingles", "buckets", "sketch")
    ]
    rows_by_text = rows.filter("n_shingles > 0").groupBy("key")
    nodes = rows_by_text.agg(
        F.min("row").alias("node"), F.min("identity").alias("first"), *signature_aggs
    )
    nodes = materialize(nodes)

    components = _find_connected_components(
        _find_links(nodes, texts.drop("doc_id"), similarity)
    )
    labeled_nodes = materialize(
        nodes.select("node", "key", "first").join(components, "node", "left")
    )
    labeled_nodes = labeled_nodes.withColumn("component", coalesce("component", "node"))
    canonical_ids = labeled_nodes.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    canonical_by_text = lookup(
        labeled_nodes, canonical_ids, ["component"], spread_by="node"
    ).select("key", "keeper")
    clustered_rows = lookup(rows, canonical_by_text, ["key"], spread_by="row")
    canonical_id = coalesce("keeper", "identity").alias("keeper")
    return clustered_rows.select("doc_id", "n_shingles", "identity", canonical_id)


def _make_signature_fn(similarity: SimilarityConfig) -> Callable[[str], Column]:
    @arrow_udf("n_shingles long, buckets array<long>, sketch binary")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        multipliers = similarity.permutations()
        shingle_sets = (similarity.shingles(text.as_py()) for text in texts)
        signatures = [
            (len(shingles), *similarity.signature(shingles, multipliers))
            for shingles in shingle_sets
        ]
        field_types = {
            "n_shingles": pa.int64(),
            "buckets": pa.list_(pa.int64()),
            "sketch": pa.binary(),
        }
        return pa.array(signatures, pa.struct(field_types))

    return compute_signatures


def _find_links(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified links (source, target) that give the same components as the full graph."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    members = lookup(
        node_buckets,
        bucket_sizes,
        ["bucket"],
        spread_by="node",
        how="inner",
        counts="count",
    )
    members = materialize(members)
    node_stats = members.groupBy("node").agg(
        F.max(struct("count", "bucket")).alias("home"),
        F.sum("count").alias("typicality"),
    )
    candidates = node_stats.join(
        nodes.select("node", "key", "n_shingles", "sketch"), "node"
    )
    candidates = materialize(
        texts.dropDuplicates(["key"]).join(candidates, "key").drop("key")
    )

    large_buckets = members.filter(col("count") >= CROWDED_BUCKET)
    large_buckets = large_buckets.join(
        candidates.select("node", "typicality"), "node"
    ).groupBy("bucket")
    anchors = materialize(
        large_buckets.agg(F.max(struct("typicality", "node"))["node"].alias("anchor"))
    )
    anchor_links = _find_anchor_links(candidates, anchors, similarity)

    leaders = materialize(_find_connected_components(anchor_links)).toDF(
        "node", "leader"
    )
    candidates = candidates.join(leaders, "node", "left")
    candidates = candidates.withColumn("leader", coalesce("leader", "node"))
    # Duplicates missing the same shingle form their own large bucket, whose anchor also has a leader.
    node_leaders = candidates.select("node", "leader")
    bucket_leaders = anchors.join(node_leaders.toDF("anchor", "camp"), "anchor").drop(
        "anchor"
    )
    labeled_members = lookup(
        members.join(node_leaders, "node"), bucket_leaders, ["bucket"], spread_by="node"
    )
    memberships = labeled_members.selectExpr(
        "bucket AS group", "node", "NOT leader <=> camp AS active", "1L AS weight"
    )
    sketches = candidates.select(*NODE_FIELDS, "home.count", "home.bucket")
    schema = "group long, node long, active long, weight long"
    candidate_groups = map_tiles(
        memberships,
        sketches,
        NODES_PER_PART,
        partial(_generate_tile_candidates, similarity),
        schema,
    )
    candidate_groups = candidate_groups.groupBy("group", "node", "weight").agg(
        expr("max(active) = 1 AS active")
    )
    return anchor_links.union(
        _verify_candidates(candidate_groups, candidates, similarity)
    )


def _find_anchor_links(
    candidates: DataFrame, anchors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    home_buckets = candidates.selectExpr("node", "home.bucket", "n_shingles AS weight")
    node_anchors = lookup(
        home_buckets, anchors, ["bucket"], spread_by="node", how="inner"
    )
    stack_expr = (
        "stack(2, node, false, weight, anchor, true, 1L) AS (node, active, weight)"
    )
    candidate_groups = (
        node_anchors.filter("node != anchor")
        .selectExpr("anchor AS group", stack_expr)
        .distinct()
    )
    return _verify_candidates(
        candidate_groups, candidates.withColumn("leader", col("node")), similarity
    )


def _verify_candidates(
    candidate_groups: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    # A minimum weight bounds a tile's node count as well as its total size.
    weight = greatest("weight", lit(SHINGLES_PER_PART // NODES_PER_PART))
    memberships = candidate_groups.withColumn("weight", weight)
    texts = candidates.select(*NODE_FIELDS, "text")
    verify_fn = partial(_verify_tile_candidates, similarity)
    schema = "source long, target long"
    return materialize(
        map_tiles(memberships, texts, SHINGLES_PER_PART, verify_fn, schema)
    )


def _compute_candidate_mask(
    similarity: SimilarityConfig, tile: Tile, max_distance: int
) -> np.ndarray:
    """Return a mask of the `tile.left` by `tile.right` pairs that are unlinked but may match."""
    sketches = np.frombuffer(b"".join(tile["sketch"]), np.uint64).reshape(
        len(tile["node"]), -1
    )
    left = tile.left[:, None]
    right = tile.right
    sizes = tile["n_shingles"]
    smaller = np.minimum(sizes[left], sizes[right])
    larger = np.maximum(sizes[left], sizes[right])
    return (
        (left < right)
        & (tile["leader"][left] != tile["leader"][right])
        & (100 * smaller >= similarity.percent * larger)
        & (
            compute_hamming_distances(sketches[tile.left], sketches[right])
            <= max_distance
        )
    )


def _generate_tile_candidates(
    similarity: SimilarityConfig, tiles: Iterator[Tile]
) -> Iterator[np.ndarray]:
    """Assign each candidate pair to the larger of its two home buckets, marking one node active."""
    max_distance = similarity.max_differing_bits()
    for tile in tiles:
        rows, columns = _compute_candidate_mask(
            similarity, tile, max_distance
        ).nonzero()
        if not len(rows):
            continue
        left = tile.left[rows]
        right = tile.right[columns]
        num_nodes = len(tile["node"])
        bucket_order = np.lexsort((tile["bucket"], tile["count"]))
        home_buckets = tile["bucket"][bucket_order]
        is_bucket_start = np.append(True, home_buckets[1:] != home_buckets[:-1])
        bucket_rank = (is_bucket_start.cumsum() - 1)[bucket_order.argsort()]
        bucket_idx = np.maximum(bucket_rank[left], bucket_rank[right])
        is_merged = (tile["leader"] != tile["node"])[left]
        roles = np.zeros((is_bucket_start.sum(), num_nodes), np.int8)
        roles[bucket_idx, np.where(is_merged, left, right)] = 1
        roles[bucket_idx, np.where(is_merged, right, left)] = 2
        bucket_idx, node_idx = roles.nonzero()
        membership_cols = (
            home_buckets[is_bucket_start][bucket_idx],
            tile["node"][node_idx],
            roles[bucket_idx, node_idx] - 1,
        )
        yield np.column_stack([*membership_cols, tile["n_shingles"][node_idx]])


def _verify_tile_candidates(
    similarity: SimilarityConfig, tiles: Iterator[Tile]
) -> Iterator[np.ndarray]:
    """Verify candidates on their full shingle sets, skipping pairs the tile has already connected."""
    max_distance = similarity.max_differing_bits()
    for tile in tiles:
        candidate_mask = _compute_candidate_mask(similarity, tile, max_distance)
        candidate_indices = {
            *tile.left[candidate_mask.any(axis=1)],
            *tile.right[candidate_mask.any(axis=0)],
        }
        shingle_sets = {
            index: similarity.shingles(tile["text"][index])
            for index in candidate_indices
        }
        labels = tile["leader"].copy()
        for source, row_mask in zip(tile.left, candidate_mask):
            targets = tile.right[row_mask & (labels[tile.right] != labels[source])]
            if len(targets):
                matches = targets[
                    similarity.links(
                        shingle_sets[source],
                        [shingle_sets[target] for target in targets],
                    )
                ]
                matched_labels, first_indices = np.unique(
                    labels[matches], return_index=True
                )
                labels[np.isin(labels, matched_labels)] = labels[source]
                yield tile["node"][
                    np.column_stack(
                        [np.full(len(first_indices), source), matches[first_indices]]
                    )
                ]


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Return each linked `node` with its `component`, identified by the smallest node id.

    Each task contracts its links locally first, so the distributed step only has to connect the
    different local roots assigned to the same node.
    """
    contracted = links.mapInArrow(
        partial(_contract_partition, LINKS_PER_TASK), "node long, root long"
    )
    root_aggs = F.min("root").alias("root"), collect_set("root").alias("roots")
    nodes = materialize(contracted.groupBy("node").agg(*root_aggs))
    root_links = nodes.selectExpr("root AS source", "explode(roots) AS target")
    root_components = materialize(
        connected_components(root_links.filter("source != target"))
    )
    labeled_nodes = lookup(
        nodes, root_components.toDF("root", "component"), ["root"], spread_by="node"
    )
    return labeled_nodes.select(
        "node", coalesce("component", "root").alias("component")
    )


def _contract_partition(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label a partition's components in chunks of `capacity` links to bound task memory."""
    links = np.empty((2, 0), np.int64)
    for batch in batches:
        links = np.hstack([links, np.stack([batch["source"], batch["target"]])])
        while links.shape[1] >= capacity:
            yield _label_components(links[:, :capacity])
            links = links[:, capacity:]
    if links.size:
        yield _label_components(links)


def _label_components(links: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(links, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.record_batch({"node": nodes, "root": nodes[roots]})

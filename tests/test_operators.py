"""Tests of the generic operators against brute-force reference implementations."""

import itertools
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from aeromart.operators.graph import connected_components, hop_counts, pagerank
from aeromart.operators.intervals import coverage_steps, range_join_groups
from aeromart.operators.ordered import OrderedGroups
from aeromart.operators.skew import find_hot_groups, lookup
from tests.builders import frame
from tests.compare import assert_same_rows, rows_of

SKEWED_SCHEMA = "key string, id bigint, value bigint"
EDGES_SCHEMA = "source string, target string"


def skewed_rows(count=600):
    """Return (key, id, value) rows with about a third each under the 'hot' and null keys."""
    rng = Random(1)
    return [
        (
            rng.choice(["hot", None, f"k{rng.randrange(40)}"]),
            row_id,
            rng.choice([0, 1, 1]),
        )
        for row_id in range(count)
    ]


def largest_task_share(df):
    sizes = Counter(
        partition_id for (partition_id,) in rows_of(df.select(spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


def test_ordered_groups_match_sequential_reference(spark, either_size):
    rows = skewed_rows()
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        ids = [None, *(row[1] for row in group), None]
        total = 0
        series_number = 0
        for index, (_, row_id, value) in enumerate(group):
            total += value
            series_number += index == 0 or group[index - 1][2] != value
            expected.append((row_id, ids[index], ids[index + 2], total, series_number))

    groups = OrderedGroups.of(frame(spark, SKEWED_SCHEMA, rows), ["key"], ["id"])
    result = (
        groups.with_series(["value"], "id")
        .with_running_total("total", col("value"))
        .rows
    )
    actual = result.selectExpr(
        "id", "previous.id AS a", "next.id AS b", "total", "series_number"
    )
    assert_same_rows(rows_of(actual), expected)


def test_only_hot_groups_are_sliced(spark, as_if_large):
    df = frame(spark, SKEWED_SCHEMA, skewed_rows())
    sizes = rows_of(
        OrderedGroups.of(df, ["key"], ["id"]).rows.groupBy("key", "_slice").count()
    )
    assert {key for key, slice_id, _ in sizes if slice_id is not None} == {"hot", None}
    assert max(size for *_, size in sizes) <= 600 / 8


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(spark, either_size, how):
    df = frame(spark, SKEWED_SCHEMA, skewed_rows())
    lookup_df = frame(
        spark, "key string, name string", [("hot", "H"), ("k3", "K"), (None, "N")]
    )
    result = lookup(df, lookup_df, ["key"], spread_by="id", how=how)
    assert rows_of(result) == rows_of(df.join(lookup_df, "key", how))


def test_lookup_distributes_hot_keys_across_partitions(spark, as_if_large, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = frame(spark, SKEWED_SCHEMA, skewed_rows(3000))
    lookup_df = frame(spark, "key string, name string", [("hot", "H")])
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.33
    assert largest_task_share(lookup(df, lookup_df, ["key"], spread_by="id")) < 0.2


def test_skew_detection_counts_small_groups_without_exploding_them(
    spark, as_if_large, monkeypatch, capsys
):
    def explain_and_collect(result):
        result.explain()
        return original_collect(result)

    df = spark.range(1_000).selectExpr(
        "if(id < 250, -1, if(id < 500, id % 25, id)) AS key"
    )
    original_collect = type(df).collect
    monkeypatch.setattr(type(df), "collect", explain_and_collect)
    assert list(find_hot_groups(df, ["key"]).loads.values()) == [2.0]
    assert find_hot_groups(df.filter("key < -1"), ["key"]) is None
    assert "Generate" not in capsys.readouterr().out


def test_lookup_with_counts_distributes_hot_keys_without_scanning_input(
    spark, as_if_large, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = frame(spark, SKEWED_SCHEMA, skewed_rows(3000))
    lookup_df = df.groupBy("key").count()
    failing_df = df.filter("assert_true(id < 0) IS NULL")
    lookup(failing_df, lookup_df, ["key"], spread_by="id", counts="count")
    result = lookup(df, lookup_df, ["key"], spread_by="id", counts="count")
    assert rows_of(result) == rows_of(df.join(lookup_df, "key", "left"))
    assert largest_task_share(result) < 0.2


def test_coverage_steps_count_overlapping_intervals(spark, either_size):
    rng = Random(2)
    starts = [rng.randrange(-40, 40) for _ in range(60)]
    intervals = [("k", start, start + rng.randrange(1, 25)) for start in starts]
    df = frame(spark, "key string, start bigint, end bigint", intervals)
    steps = coverage_steps(df, ["key"], {"level": lit(1)}, 10)

    coverage = Counter()
    for instant, duration, level in rows_of(steps, "instant", "duration", "level"):
        coverage.update(dict.fromkeys(range(instant, instant + duration), level))
    assert +coverage == Counter(
        t for _, start, end in intervals for t in range(start, end)
    )
    assert dict(rows_of(steps.filter("started > 0"), "instant", "started")) == Counter(
        starts
    )


def test_range_join_matches_points_to_containing_intervals(spark, either_size):
    rng = Random(3)
    points = [("k", n, rng.randrange(-50, 50), None) for n in range(40)]
    starts = [rng.randrange(-50, 50) for _ in range(40)]
    intervals = [
        ("k", n, start, start + rng.randrange(1, 45)) for n, start in enumerate(starts)
    ]
    df = frame(
        spark, "key string, id bigint, start bigint, end bigint", points + intervals
    )
    cells = range_join_groups(df, ["key"], ["id"], 32).rows.collect()

    match_counts = Counter()
    for point, interval in itertools.product(cells, cells):
        if point.is_point and not interval.is_point and point.cell == interval.cell:
            match_counts[point.id, interval.id] += point.weight * interval.weight
    expected = {
        (p[1], iv[1]): 1 for p in points for iv in intervals if iv[2] <= p[2] < iv[3]
    }
    assert {pair: count for pair, count in match_counts.items() if count} == expected


def test_connected_components_of_chain_star_and_isolated_node(spark):
    chain = [f"c{number:02}" for number in range(40)]
    edges = [
        *itertools.pairwise(chain),
        *(("star", f"ray{n}") for n in range(9)),
        ("x", "x"),
    ]
    expected = [(node, "c00") for node in chain] + [("x", "x"), ("star", "ray0")]
    expected += [(f"ray{n}", "ray0") for n in range(9)]
    assert_same_rows(
        rows_of(connected_components(frame(spark, EDGES_SCHEMA, edges * 2))), expected
    )


def test_hop_counts_follow_directed_edges_to_any_depth(spark):
    path = [f"n{number:02}" for number in range(14)]
    edges = [
        *itertools.pairwise(path),
        ("n00", "n02"),
        ("n05", "n00"),
        ("upstream", "n00"),
    ]
    expected = [
        ("n00", 0),
        ("n01", 1),
        *((node, n) for n, node in enumerate(path[2:], 1)),
    ]
    result = hop_counts(frame(spark, EDGES_SCHEMA, edges), "n00")
    assert rows_of(result) == [*expected, ("upstream", None)]


def test_pagerank_matches_linear_system_solution(spark):
    rng = Random(4)
    weights = {
        (rng.randrange(20), rng.randrange(25)): rng.randint(1, 9) for _ in range(60)
    }
    cycle = list(range(25, 32))
    weights |= dict.fromkeys(
        [*itertools.pairwise([3, *cycle, 25]), (32, 33), (33, 32), (34, 34)], 2
    )
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.array(
        [[weights.get((a, b), 0) for b in nodes] for a in nodes], dtype=float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    size = len(nodes)
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
    )

    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranks = pagerank(frame(spark, "source bigint, target bigint, weight bigint", edges))
    assert_same_rows(rows_of(ranks), zip(nodes, expected))


def test_hop_counts_and_pagerank_handle_skewed_hub(spark, as_if_large):
    leaves = [f"ray{number:03}" for number in range(200)]
    pairs = [pair for leaf in leaves for pair in (("hub", leaf), (leaf, "hub"))]
    edges = frame(spark, EDGES_SCHEMA, pairs)
    assert find_hot_groups(edges, ["source"]) is not None

    expected_hops = [(leaves[0], 0), ("hub", 1), *((leaf, 2) for leaf in leaves[1:])]
    assert_same_rows(rows_of(hop_counts(edges, leaves[0])), expected_hops)

    hub_rank = (0.85 + 0.15 / 201) / 1.85
    expected_ranks = [
        ("hub", hub_rank),
        *((leaf, (1 - hub_rank) / 200) for leaf in leaves),
    ]
    assert_same_rows(
        rows_of(pagerank(edges.withColumn("weight", lit(1)))), expected_ranks
    )

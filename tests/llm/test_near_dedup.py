"""Test near-duplicate groups against exact all-pairs Jaccard similarity of shingle sets."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from aeromart.llm import near_dedup
from aeromart.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from aeromart.llm.queries import near_duplicate_groups
from aeromart.llm.sketches import SimilarityConfig, compute_hamming_distances
from aeromart.llm.tiles import map_tiles
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    documents,
    replace_words,
    edge_case_documents,
    random_text,
    stored_rows,
)


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1 if words else 0))
    }


def brute_force(rows) -> list[tuple]:
    shingle_sets = [shingle_set(row[1]) for row in rows]
    postings = defaultdict(list)
    groups = [{index} for index in range(len(rows))]
    for index, shingles in enumerate(shingle_sets):
        for other, overlap in Counter(
            other for shingle in shingles for other in postings[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(shingles) + len(shingle_sets[other]) - overlap
            ):
                merged = groups[index] | groups[other]
                for member in merged:
                    groups[member] = merged
        for shingle in shingles:
            postings[shingle].append(index)
    labels = [
        min({rows[index][0] for index in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), label, row[0] == label)
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def near_duplicate_documents() -> list[tuple]:
    """Build a large near-threshold group, a chain, a shared passage and borderline pairs."""
    rng = random.Random(1)
    base_text = random_text(1, 150)
    texts = [replace_words(base_text, rng.randint(0, 7), seed) for seed in range(200)]
    texts += [
        replace_words(text, 2, 1_000 + seed) for seed, text in enumerate(texts[:60])
    ]
    chain_words = random_text(2, 700).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)]
    texts += [
        f"{random_text(3, 80)} {random_text(100 + seed, rng.randint(8, 30))}"
        for seed in range(80)
    ]
    texts += [
        random_text(seed, size)
        for seed in range(300, 330)
        for size in (34 - seed % 2, 44)
    ]
    texts += [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a " * 5,
        "a " * 50,
        "a " * 4,
        "",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *edge_case_documents(),
        (None, base_text),
        (9100, random_text(9005, 59_000)),
    ]


def test_matches_brute_force(spark):
    rows = near_duplicate_documents()
    assert_same_rows(
        rows_of(find_near_duplicates(documents(spark, rows))), brute_force(rows)
    )


def test_matches_brute_force_with_groups_split_across_tasks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_dedup, "NODES_PER_PART", 16)
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_PART", 3_000)
    monkeypatch.setattr(near_dedup, "CROWDED_BUCKET", 4)
    monkeypatch.setattr(near_dedup, "LINKS_PER_TASK", 10)
    rows = near_duplicate_documents()
    assert_same_rows(
        rows_of(find_near_duplicates(documents(spark, rows))), brute_force(rows)
    )


def test_large_duplicate_group_resolves_with_bounded_active_nodes(spark, monkeypatch):
    def spy_map_tiles(members_df, *args):
        active_counts_df = members_df.filter("active").groupBy("group").count()
        max_active_counts.append(
            max(rows_of(active_counts_df, "count"), default=(0,))[0]
        )
        return map_tiles(members_df, *args)

    max_active_counts = []
    base_text = random_text(1, 150)
    monkeypatch.setattr(near_dedup, "map_tiles", spy_map_tiles)
    groups_df = find_near_duplicates(
        documents(spark, [(n, replace_words(base_text, 1, n)) for n in range(3_000)])
    )
    assert rows_of(groups_df.groupBy("component_id").count()) == [(0, 3_000)]
    assert max(max_active_counts) < near_dedup.CROWDED_BUCKET


def test_edges_are_contracted_per_partition_then_merged(spark, monkeypatch):
    def spy_map_in_arrow(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return map_in_arrow(df, *args)

    edges_df = spark.range(300, numPartitions=4).selectExpr(
        "id AS source", "id + 3 AS target"
    )
    partition_counts = []
    map_in_arrow = type(edges_df).mapInArrow
    monkeypatch.setattr(type(edges_df), "mapInArrow", spy_map_in_arrow)
    assert rows_of(near_dedup._find_connected_components(edges_df)) == [
        (node, node % 3) for node in range(303)
    ]
    assert partition_counts == [4]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = random_text(1, 200)
    rows = [
        (2, text),
        (2, text),
        (2, replace_words(text, 1, 1)),
        (3, text),
        (None, text),
    ]
    docs_df = documents(spark, [*rows, (4, ""), (5, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id") == [(2,), (4,), (5,)]


def test_empty_table(spark):
    assert rows_of(find_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        rows_of(near_duplicate_groups(spark, sample_dir)), brute_force(rows)
    )


@pytest.mark.parametrize(
    ("shared", "spread"), [(300, 0.035), (380, 0.017), (120, None)]
)
def test_odd_sketches_estimate_high_similarity_accurately(shared, spread):
    config, distances = SimilarityConfig(), []
    for seed in range(200):
        shingle_sets = [
            config.shingles(random_text(seed, size + 4).encode())
            for size in (shared, 400)
        ]
        sketches = (
            config.signature(shingles, config.permutations())[1]
            for shingles in shingle_sets
        )
        distances.append(
            compute_hamming_distances(
                *(np.frombuffer(sketch, "u8")[None] for sketch in sketches)
            )
        )
    within_threshold = np.array(distances) <= config.max_differing_bits()
    if spread is None:
        assert not within_threshold.any()
    else:
        estimates = config.estimate(np.array(distances))
        assert within_threshold.all() and estimates.std() < spread
        assert estimates.mean() == pytest.approx(shared / 400, abs=0.01)


def test_tiles_are_bounded_and_emit_each_pair_with_an_active_node_once(spark):
    members = [
        (node // 100, node, node % 3 == 0, 1)
        for node in [*range(90), *range(100, 106), 202]
    ]

    def generate_pairs(tiles):
        for tile in tiles:
            nodes = tile["node"]
            pairs = [
                sorted(nodes[[a, b]]) for a in tile.left for b in tile.right if a < b
            ]
            yield np.array([(*pair, len(nodes)) for pair in pairs], int).reshape(-1, 3)

    members_df = spark.createDataFrame(
        members, "group long, node long, active boolean, weight long"
    )
    actual = rows_of(
        map_tiles(
            members_df,
            members_df.select("node"),
            10,
            generate_pairs,
            "a long, b long, size long",
        )
    )
    expected = [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and (a[2] or b[2])
    ]
    assert [row[:2] for row in actual] == expected
    assert max(size for *_, size in actual) < 35

"""Test that source targets match exact water-filling and are met to within half a document."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from aeromart.llm.mixing import named_weights, plan_mix, cyclic_weights
from aeromart.llm.queries import source_mix
from tests.compare import rows_of
from tests.llm.corpus import documents, edge_case_documents, random_text, stored_rows


def exact_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            name: weights[name] for name in sizes if name not in capped_targets
        }
        level = Fraction(
            sum(sizes.values()) - sum(capped_targets.values()),
            sum(uncapped_weights.values()) or 1,
        )
        over_cap = [
            name
            for name in uncapped_weights
            if uncapped_weights[name] * level > max_epochs * sizes[name]
        ]
        if not over_cap:
            return capped_targets | {
                name: weight * level for name, weight in uncapped_weights.items()
            }
        capped_targets |= {name: max_epochs * sizes[name] for name in over_cap}


def assert_matches_targets(allocation, rows):
    doc_sizes, source_by_doc = defaultdict(list), {}
    for doc_id, text, source in rows:
        doc_sizes[source].append(size := len((text or "").encode().split()))
        source_by_doc[doc_id, size] = source
    sources = sorted(doc_sizes, key=lambda name: (name is None, name))
    totals = {name: sum(doc_sizes[name]) for name in sources}
    targets = exact_targets(
        totals, {name: rank % 3 + 1 for rank, name in enumerate(sources)}
    )
    allocated_words = Counter()
    assert len(allocation) == len(rows)
    for doc_id, size, source_size, target, words, copies in allocation:
        source = source_by_doc[doc_id, size]
        assert (source_size, target) == (
            totals[source],
            pytest.approx(float(targets[source])),
        )
        assert words == copies * size and copies <= 3
        assert abs(copies - target / max(source_size, 1)) < 1
        allocated_words[source] += words
    assert all(
        abs(allocated_words[name] - targets[name]) <= max(doc_sizes[name]) / 2
        for name in sources
    )


def skewed_documents() -> list[tuple]:
    rng = random.Random(1)
    counts = {"hot": 400, "Z": 1, "mid": 60, "small": 14, "tiny": 2}
    counts |= {"😀": 25, "\uffee": 9, None: 30}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, random_text(doc_id, rng.randint(0, 60)), name)
        for doc_id, name in enumerate(sources)
    ]
    return [*rows, (1_000, "", "wordless")]


@pytest.mark.parametrize(
    "rows", [skewed_documents(), edge_case_documents(), []], ids=len
)
def test_mix_matches_targets_and_copy_counts(spark, rows, either_size):
    docs_df = documents(spark, rows)
    mix = plan_mix(docs_df, cyclic_weights([1, 2, 3]))
    allocation = rows_of(mix.allocation())
    assert_matches_targets(allocation, rows)
    assert mix.documents().columns == docs_df.columns
    expected_counts = Counter(
        doc_id for doc_id, *_, copies in allocation for _ in range(copies)
    )
    assert (
        Counter(doc_id for (doc_id,) in rows_of(mix.documents(), "doc_id"))
        == expected_counts
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = documents(spark, skewed_documents())
    weight_fn = named_weights({"hot": 1, "mid": 1})
    baseline, repartitioned, reseeded = (
        rows_of(
            plan_mix(df, weight_fn, share=0.5, seed=seed).documents(),
            "doc_id",
            "source",
        )
        for df, seed in [(docs_df, 1), (docs_df.repartition(7), 1), (docs_df, 2)]
    )
    assert baseline == repartitioned != reseeded
    assert {source for _, source in baseline} == {"hot", "mid"}


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs_df = documents(spark, [(1, "a b", "x"), (2, "c", "y")])
    mix = plan_mix(docs_df, cyclic_weights([1]), share=10, max_epochs=2)
    assert rows_of(mix.allocation(), "doc_id", "copies") == [(1, 2), (2, 2)]


def test_query_matches_targets(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_matches_targets(rows_of(source_mix(spark, sample_dir)), rows)

"""Mix sources according to target weights, with a cap on the epochs per source.

The plan has one row per source and is computed from word counts alone. It is applied with a lookup
join, so text is not shuffled as long as the plan is small enough to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    least,
    lit,
    map_from_arrays,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
)

from aeromart.llm.text import null_to_empty, word_count
from aeromart.operators.ordered import OrderedGroups
from aeromart.operators.skew import lookup
from aeromart.sources.scratch import materialize

# Sampling hashes (`lot`) that differ only in this many low bits share a band, giving 256 bands.
BAND_BITS = 56

# Adds `weight` to a table with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name; null and unlisted sources get `default_weight`."""
    by_name = map_from_arrays(lit(list(weights)), lit([*map(float, weights.values())]))
    weight = coalesce(by_name[col("source")], lit(default_weight))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns({"all": lit(0), "unnamed": isnull("source")})
        ordered = OrderedGroups.of(keyed, ["all"], ["unnamed", "source"])
        ranked = ordered.with_running_total("rank", lit(1)).rows
        weight = lit([*map(float, weights)])[(col("rank") - 1) % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing `docs`.

    `sources` has each source's `source_size`, `weight` and `target`, its number of full epochs
    (`whole`), and the inclusive sampling hash cutoff for the final partial epoch (`last_lot`).
    """

    docs: DataFrame
    seed: int
    measured: DataFrame
    sources: DataFrame

    def allocation(self) -> DataFrame:
        """Return doc_id, size, source_size, target, words `taken` and `copies` per input row."""
        sampled_words = (col("copies") * col("size")).alias("taken")
        planned = self._with_copies(self.measured)
        return planned.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies"
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated by its planned number of copies."""
        rows = self.docs.select(
            struct("*").alias("document"), *_sampling_keys(self.seed)
        )
        sampled = self._with_copies(rows).filter("copies > 0")
        return sampled.select("document", expr("explode(sequence(1, copies))")).select(
            "document.*"
        )

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        planned = lookup(rows, self.sources, ["origin"], spread_by="lot")
        return planned.withColumn("copies", expr("whole + if(lot <= last_lot, 1, 0)"))


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0
) -> MixPlan:
    """Plan a mix of `docs` (doc_id, text, source) with `share` times their total word count.

    Words are allocated by weight, capped at `max_epochs` times each source's size; the excess is
    redistributed to the other sources by weight. If all are capped, the mix is smaller than
    requested. A source allocated 2.3 epochs contributes every document twice, then third copies in
    seeded random order until it is closest to its target. The error is at most half a document.

    Null is treated as a regular source. Rows with the same id and text are sampled as one document.
    Rows with no words are sampled like the rest of their source; a source with no words is omitted.
    """
    size = word_count(null_to_empty()).alias("size")
    doc_sizes = materialize(docs.select("doc_id", size, *_sampling_keys(seed)))
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        weighting(materialize(source_sizes.select("*", "origin.source")))
    )

    max_words = col("source_size") * float(max_epochs)
    words_per_weight = _solve_words_per_weight(sources, max_words, share)
    sources = sources.withColumn(
        "target", least(col("weight") * words_per_weight, max_words)
    )
    sources = sources.withColumn(
        "whole", expr("floor(target / greatest(source_size, 1))")
    )
    quotas = sources.selectExpr("origin", "target - whole * source_size AS quota")
    cutoffs = _find_sampling_cutoffs(doc_sizes, quotas)
    return MixPlan(
        docs, seed, doc_sizes, materialize(sources.join(cutoffs, "origin", "left"))
    )


def _sampling_keys(seed: int) -> tuple[Column, Column]:
    """Return a null-safe source join key (`origin`) and a seeded sampling hash (`lot`)."""
    sampling_hash = xxhash64(lit(seed), "doc_id", "text")
    return struct("source").alias("origin"), sampling_hash.alias("lot")


def _find_sampling_cutoffs(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find each source's cutoff (`last_lot`) where its running word count is closest to `quota`.

    Per-band totals identify the band in which the quota is reached, so only that band is sorted.
    """
    banded = doc_sizes.withColumn("band", shiftright("lot", BAND_BITS))
    total_size = F.sum("size").alias("size")
    bands = banded.groupBy("origin", "band").agg(total_size).join(quotas, "origin")
    preceding_size = F.sum("size").over(
        Window.partitionBy("origin").orderBy("band")
    ) - col("size")
    sampled_bands = (
        bands.withColumn("rest", col("quota") - preceding_size)
        .filter("rest > 0")
        .groupBy("origin")
    )
    cutoff_bands = materialize(
        sampled_bands.agg(F.max("band").alias("band"), F.min("rest").alias("rest"))
    )

    band_docs = lookup(
        banded, cutoff_bands, ["origin", "band"], spread_by="lot", how="inner"
    )
    ordered = OrderedGroups.of(
        band_docs.groupBy(*cutoff_bands.columns, "lot").agg(total_size),
        ["origin"],
        ["lot"],
    )
    running_totals = ordered.with_running_total("drawn", col("size")).rows.groupBy(
        "origin", "band"
    )
    last_sampled_hash = expr("max(lot) FILTER (WHERE drawn - size / 2 < rest)")
    previous_band_end = try_subtract(shiftleft("band", BAND_BITS), lit(1))
    return running_totals.agg(
        coalesce(last_sampled_hash, previous_band_end).alias("last_lot")
    ).drop("band")


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, share: float
) -> float:
    """Find the words per unit weight at which targets capped at `max_words` sum to the budget."""
    estimate = 0.0
    while True:
        is_capped = col("weight") * estimate >= max_words
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        (next_estimate,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_estimate is None or next_estimate <= estimate * (1 + 1e-12):
            return estimate
        estimate = next_estimate

"""A toxicity classifier trained to avoid false positives on identity terms.

The model is a sparse logistic regression on word and word stem features. Weights are non-negative,
so padding a text with benign content cannot lower its score. Training uses counterfactual
logit pairing (Garg et al., 2019): identity terms in labelled sentences are swapped, and the squared
logit difference is added to the loss.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    exp,
    explode,
    flatten,
    length,
    lit,
    log,
    lower,
    map_from_arrays,
    regexp_extract_all,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from aeromart.llm.text import fingerprint, null_to_empty
from aeromart.sources.scratch import materialize

# Identity terms. Terms in the same group are interchangeable in a sentence.
IDENTITY_TERM_GROUPS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "sikh",
        "buddhist",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "sikhs",
        "buddhists",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "hispanic",
        "european",
        "indigenous",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)
STEM_LENGTH = 5

# Approximate log-likelihood ratio that a term can reach by chance in a large vocabulary.
SIGNIFICANCE_THRESHOLD = 6.0
# A toxic text with at most this many predictive terms counts as full evidence for each of them.
TERMS_PER_INSULT = 4
L2_PENALTY = 0.01

# Training converges when no step reduces the loss, summed over all examples, by this much.
TOLERANCE = 1e-4
MAX_ITERATIONS = 20_000


class _WeightedExample(NamedTuple):
    terms: list[str]
    toxic: int
    examples: float


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model where a text's logit is `bias` plus the `weights` of its terms."""

    bias: float
    weights: Mapping[str, float]

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text scores lowest."""
        logit = lit(self.bias)
        if self.weights:
            vocab = lit(list(self.weights))
            weight_map = map_from_arrays(vocab, lit(list(self.weights.values())))
            matched = array_sort(
                array_intersect(_extract_terms(null_to_empty(text)), vocab)
            )
            logit = aggregate(matched, logit, lambda acc, term: acc + weight_map[term])
        return 1 / (1 + exp(-logit))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    sparsity: float = 1.0,
    fairness: float = 1.0,
    families: Sequence[Sequence[str]] = IDENTITY_TERM_GROUPS,
) -> ToxicityModel:
    """Train a model on `docs` (doc_id, text) and their `labels` (doc_id, toxic).

    At most `max_examples` labelled documents are sampled by id hash. Spark selects all terms that
    predict toxicity from the deduplicated sample, and only their occurrences are collected to the
    driver. `sparsity` scales an L1 penalty that decreases with the evidence for a term, as in the
    adaptive lasso. `fairness` weights the counterfactual loss of one identity mention relative to
    the loss of one document; 0 gives a standard classifier.

    Null ids and null labels are ignored. A duplicate id counts once and is toxic if any of its
    labels is. With no toxic examples, the model classifies nothing as toxic.
    """
    examples = _sample_examples(docs, labels, max_examples)
    vocabulary = _select_predictive_terms(examples)
    if not vocabulary:
        n_toxic, n_clean = _count_by_class(examples)
        return ToxicityModel(float(np.log((n_toxic + 0.5) / (n_clean + 1))), {})

    before, after = (_extract_terms(col(name)) for name in ("sentence", "swapped"))
    term_diffs = (
        _generate_counterfactuals(examples, families)
        .select(before.alias("before"), after.alias("after"), "share")
        .groupBy(
            array_except("before", "after").alias("lost"),
            array_except("after", "before").alias("gained"),
        )
        .agg(F.round(F.sum("share") * fairness, 9).alias("strength"))
    )
    l1_penalties = {
        term: sparsity * (SIGNIFICANCE_THRESHOLD / llr) ** 2
        for term, llr in vocabulary.items()
    }
    observed = _aggregate_examples(examples, list(vocabulary))
    synthetic = _build_single_term_examples(observed) + _build_doubled_word_examples(
        observed, vocabulary
    )
    return _fit(observed + synthetic, sorted(term_diffs.collect()), l1_penalties)


def _extract_words(text: Column) -> Column:
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def _extract_terms(text: Column) -> Column:
    def with_stem(word: Column) -> Column:
        stem = concat(substring(word, 1, STEM_LENGTH), lit("*"))
        return when(length(word) < STEM_LENGTH, array(word)).otherwise(
            array(word, stem)
        )

    return flatten(transform(_extract_words(text), with_stem))


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(col("toxic").cast("boolean")).cast("int").alias("toxic")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", null_to_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    terms = array_distinct(_extract_terms(col("text")))
    return materialize(
        deduplicated.select("doc_id", "toxic", "text", terms.alias("terms"))
    )


def _count_by_class(examples: DataFrame) -> tuple[int, int]:
    """Return the counts of toxic and clean examples."""
    counts = dict(examples.groupBy("toxic").count().collect())
    return counts.get(1, 0), counts.get(0, 0)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return one doc_id and label per distinct combination of terms and label.

    Very short texts, such as a single insult, recur independently and are not deduplicated.
    """
    terms_hash = fingerprint(array_join(sort_array("terms"), " "))
    short_doc_id = when(size("terms") <= TERMS_PER_INSULT, col("doc_id"))
    deduplicated = examples.groupBy("toxic", terms_hash, short_doc_id).agg(
        F.min("doc_id").alias("doc_id")
    )
    return materialize(deduplicated.select("doc_id", "toxic"))


def _select_predictive_terms(examples: DataFrame) -> dict[str, float]:
    """Return log-likelihood ratios for terms at least 3x as common in deduplicated toxic texts."""
    deduplicated = _deduplicate_examples(examples)
    n_toxic, n_clean = _count_by_class(deduplicated)
    toxic_freq = col("hits")
    clean_freq = col("misses")
    unique_examples = examples.join(broadcast(deduplicated), "doc_id", "semi")
    counts = unique_examples.select("toxic", explode("terms").alias("term")).groupBy(
        "term"
    )
    counts = counts.agg(
        F.sum("toxic").alias("hits"), F.sum(1 - col("toxic")).alias("misses")
    )
    predictive = counts.filter(
        (toxic_freq > 1)
        & (toxic_freq * (n_clean + 1) >= 3 * (clean_freq + 0.5) * n_toxic)
    )

    def compute_class_llr(observed: Column, class_size: int) -> Column:
        expected = (toxic_freq + clean_freq) * (class_size / max(n_toxic + n_clean, 1))
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    llr = (
        compute_class_llr(toxic_freq, n_toxic) + compute_class_llr(clean_freq, n_clean)
    ).alias("evidence")
    return dict(predictive.select("term", llr).collect())


def _aggregate_examples(
    examples: DataFrame, vocabulary: Sequence[str]
) -> list[_WeightedExample]:
    """Count examples grouped by label and the `vocabulary` terms they contain."""
    term_col = explode(split(lit(" ".join(vocabulary)), " ")).alias("term")
    vocab_df = examples.sparkSession.range(1).select(term_col)
    doc_terms = examples.select("doc_id", explode("terms").alias("term"))
    doc_terms = doc_terms.join(broadcast(vocab_df), "term").groupBy("doc_id")
    doc_terms = doc_terms.agg(sort_array(collect_list("term")).alias("terms"))
    labelled = examples.select("doc_id", "toxic").join(doc_terms, "doc_id", "left")
    groups = labelled.groupBy("terms", "toxic").count().collect()
    return sorted(
        _WeightedExample(terms or [], toxic, count) for terms, toxic, count in groups
    )


def _generate_counterfactuals(
    examples: DataFrame, groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair sentences with variants that drop an identity term or swap it within its group."""
    swaps = [
        (term, replacement, 1 / len(group))
        for group in groups
        for term in group
        for replacement in (*group, "")
        if replacement != term
    ]
    swaps = examples.sparkSession.createDataFrame(
        swaps, "term string, other string, share double"
    )
    sentences = examples.select(explode(split("text", r"[.!?\n]+")).alias("sentence"))
    identity_terms = lit([term for group in groups for term in group]).cast(
        "array<string>"
    )
    mentions = sentences.select(_extract_words(col("sentence")).alias("words")).select(
        "words", explode(array_intersect("words", identity_terms)).alias("term")
    )
    return mentions.join(broadcast(swaps), "term").selectExpr(
        "array_join(words, ' ') AS sentence",
        "array_join(transform(words, word -> if(word = term, other, word)), ' ') AS swapped",
        "share",
    )


def _build_single_term_examples(
    examples: list[_WeightedExample],
) -> list[_WeightedExample]:
    """Build a one-term example for each toxic-only term, weighted by its max share of an example.

    Insults tend to co-occur, so one could otherwise get too little weight to flag a text by itself.
    The many incidental words of a heavily duplicated toxic text each get negligible weight.
    """
    clean_terms = {
        term for example in examples if not example.toxic for term in example.terms
    }
    shares = _compute_toxic_shares(examples)
    return [
        _WeightedExample([term], 1, share)
        for term, share in shares.items()
        if term not in clean_terms
    ]


def _build_doubled_word_examples(
    examples: list[_WeightedExample], llr_by_term: Mapping[str, float]
) -> list[_WeightedExample]:
    """Build an example doubling each significantly toxic word, so any two such words flag a text.

    A rare insult that only co-occurs with common ones would otherwise get no weight. Duplicate
    toxic texts count once here, and a word's sample weight falls as more terms co-occur with it.
    Only significant terms count, so the many weak terms of a long text do not dilute an insult.
    """
    toxic_counts, clean_counts = Counter(), Counter()
    for example in examples:
        if example.toxic:
            toxic_counts.update(example.terms)
        else:
            clean_counts.update(dict.fromkeys(example.terms, example.examples))
    significant_only = [
        example._replace(
            terms=[
                term
                for term in example.terms
                if llr_by_term[term] >= SIGNIFICANCE_THRESHOLD
            ]
        )
        for example in examples
    ]
    return [
        _WeightedExample([term, term], 1, 2 * min(1, share * TERMS_PER_INSULT) ** 2)
        for term, share in _compute_toxic_shares(significant_only).items()
        if not term.endswith("*") and toxic_counts[term] >= 3 * clean_counts[term]
    ]


def _compute_toxic_shares(examples: list[_WeightedExample]) -> dict[str, float]:
    """Return each term's maximum share (1 / number of terms) of any toxic example."""
    shares = defaultdict(float)
    for terms in (example.terms for example in examples if example.toxic):
        for term in terms:
            shares[term] = max(shares[term], 1 / len(terms))
    return shares


def _fit(
    examples: list[_WeightedExample],
    term_diffs: list[Row],
    l1_penalties: Mapping[str, float],
) -> ToxicityModel:
    """Minimise the regularised loss by coordinate descent with damped Newton steps."""
    rows_by_term = defaultdict(list)
    diffs_by_term = defaultdict(list)
    for index, example in enumerate(examples):
        for term, term_freq in Counter(example.terms).items():
            rows_by_term[term].append((index, term_freq))
    for index, diff in enumerate(term_diffs):
        for sign, terms in ((1, diff.lost), (-1, diff.gained)):
            for term in terms:
                diffs_by_term[term].append((index, sign))
    columns = {
        term: (*np.array(rows).T, *np.array(diffs_by_term[term], int).reshape(-1, 2).T)
        for term, rows in sorted(
            rows_by_term.items(), key=lambda item: (-len(item[1]), item[0])
        )
    }
    labels, sample_weights = np.array(
        [(example.toxic, example.examples) for example in examples], float
    ).T
    pair_weights = 2 * np.array([diff.strength for diff in term_diffs], float)
    logits = np.zeros(len(examples))
    logit_diffs = np.zeros(len(term_diffs))
    weights, bias = dict.fromkeys(columns, 0.0), 0.0

    def compute_derivatives(
        rows: np.ndarray | slice, term_freq: np.ndarray | int, coef: float
    ) -> tuple[float, float]:
        probs = (1 + np.tanh((logits[rows] + bias) / 2)) / 2
        gradient = (sample_weights[rows] * term_freq) @ (
            probs - labels[rows]
        ) + L2_PENALTY * coef
        return (
            gradient,
            (sample_weights[rows] * term_freq**2) @ (probs * (1 - probs)) + L2_PENALTY,
        )

    full_sweep = True
    for _ in range(MAX_ITERATIONS):
        gradient, hessian = compute_derivatives(slice(None), 1, bias)
        bias += (step := float(np.clip(-gradient / hessian, -1, 1)))
        max_improvement = abs(step * gradient)
        # Revisit zero weights only after the active set has converged.
        for term in [term for term in columns if full_sweep or weights[term]]:
            rows, term_freq, pairs, signs = columns[term]
            gradient, hessian = compute_derivatives(rows, term_freq, weights[term])
            gradient += (
                l1_penalties[term] + (pair_weights[pairs] * signs) @ logit_diffs[pairs]
            )
            step = -gradient / (hessian + pair_weights[pairs].sum())
            step = float(min(max(step, -weights[term], -1), 1))
            weights[term] += step
            logits[rows] += term_freq * step
            logit_diffs[pairs] += signs * step
            max_improvement = max(max_improvement, abs(step * gradient))
        if full_sweep and max_improvement < TOLERANCE:
            return ToxicityModel(
                bias, {term: weight for term, weight in weights.items() if weight}
            )
        full_sweep = max_improvement < TOLERANCE
    raise ArithmeticError(
        f"the classifier has not converged after {MAX_ITERATIONS} sweeps"
    )

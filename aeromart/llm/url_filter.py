"""Classify URLs by explicit rules, falling back to the labels of similar paths on the same host.

Each host's paths form a tree that is generalised level by level, so `/u/ann/posts` and
`/u/bob/posts` both map to `/u/*/posts`. Levels are built from counts per path shape, not raw pages.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from aeromart.llm.text import ascii_lower, fingerprint, null_to_empty
from aeromart.operators.skew import lookup
from aeromart.sources.scratch import materialize

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Path parts that are always treated as variables: UUIDs and long hexadecimal ids, then numbers.
VARIABLE_PART_PATTERNS = {
    "{id}": r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}",
    "{n}": r"[0-9]+",
}
COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for paths starting with `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


def match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add or replace `host`, `path`, and the longest matching `rule` and `verdict` (null if none).

    The host follows the first `://` in `url` and is ASCII-lowercased. The path excludes the query
    and fragment. Both are empty if the URL is null or has no `://`. Among rules of equal length,
    the one listed first takes precedence.
    """
    parts = [
        regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    ]
    parsed = pages.withColumns({"host": ascii_lower(parts[0]), "path": parts[1]})
    host = concat(lit("."), "host")
    path = F.col("path")
    name = verdict = when(lit(False), "")
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        matches = host.endswith(f".{rule.host}") & path.startswith(rule.path)
        name = name.when(matches, rule.host + rule.path)
        verdict = verdict.when(matches, rule.verdict)
    return parsed.withColumns({"rule": name, "verdict": verdict})


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    is_bad: Column | None = None,
    reject_from: float = 0.8,
    prior: float = 0.25,
    prior_labels: float = 4.0,
    **tree_options: float,
) -> DataFrame:
    """Classify each row of `pages` (page_id, url) as allowed or blocked.

    Returns page_id, host, path, rule, verdict, template and purity.

    A page's label is `is_bad`, falling back to its matching rule when null. A template's purity is
    its fraction of bad labels, smoothed with a pseudo-count of `prior_labels` at rate `prior`.
    Rule verdicts take precedence. Other pages are blocked when purity is at least `reject_from`, so
    unlabelled templates are allowed by default. Duplicate rows all count, and rows without a host
    are grouped together. `tree_options` are passed to `infer_path_templates`.
    """
    label = lit(None).cast("boolean") if is_bad is None else is_bad
    urls = match_rules(
        pages.select("page_id", "url", label.alias("label")), rules
    ).drop("url")
    shape = F.col("path")
    for wildcard, pattern in VARIABLE_PART_PATTERNS.items():
        shape = regexp_replace(shape, pattern, wildcard)
    label = coalesce("label", F.col("verdict") == "block")
    urls = materialize(
        urls.withColumns({"shape": btrim(shape, lit("/")), "label": label})
    )

    shapes = urls.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count("label").alias("labelled"),
        count_if("label").alias("bad"),
    )
    shapes = infer_path_templates(shapes, **tree_options)
    purity = (F.sum("bad") + prior * prior_labels) / (F.sum("labelled") + prior_labels)
    templates = shapes.groupBy("host", "template").agg(purity.alias("purity"))
    scores = lookup(
        shapes.drop(*COUNT_COLUMNS), templates, ["host", "template"], spread_by="shape"
    )

    scored_urls = lookup(
        urls, materialize(scores), ["host", "shape"], spread_by="page_id"
    )
    predicted_verdict = when(F.col("purity") >= reject_from, "block").otherwise("allow")
    verdict = coalesce("verdict", predicted_verdict).alias("verdict")
    return scored_urls.select(
        "page_id", "host", "path", "rule", verdict, "template", "purity"
    )


def infer_path_templates(
    shapes: DataFrame, *, min_pages: int = 5, significance: float = 2.0
) -> DataFrame:
    """Add a `template` for each host and path `shape`, based on its pages, labelled and bad counts.

    At each node, branches with fewer than `min_pages` pages are treated as variables and become
    `*`. Branches whose bad label rate is within `significance` standard errors of their
    siblings' are merged into `~`. The rest keep their literal segment. There is no depth limit,
    and each pass reads only the shapes with segments remaining.
    """
    segment_name = (
        when(F.col("pages") < min_pages, "*")
        .when(_sibling_z_score() < significance, "~")
        .otherwise(F.col("segment"))
    )
    segments = array_remove(split("shape", "/+"), "")
    paths = materialize(shapes.withColumns({"segments": segments, "template": lit("")}))
    passes = [paths]
    is_complete = size("segments") == 0
    while not (pending := passes[-1].filter(~is_complete)).isEmpty():
        passes.append(materialize(_advance_past_next_split(pending, segment_name)))
    completed = reduce(DataFrame.unionByName, passes).filter(is_complete)
    return completed.drop("segments").replace("", "/", "template")


def _advance_past_next_split(paths: DataFrame, segment_name: Column) -> DataFrame:
    """Move `segments` into `template`, up to and including the first level where a node splits.

    While all branches of a node share a `segment_name`, its paths stay in one group, so those
    levels can be aggregated in one pass. The pass count thus depends on splits, not path length.
    """
    node_keys = ["host", "template"]
    sums = [F.sum(col).alias(col) for col in COUNT_COLUMNS]
    level_keys = [*node_keys, "depth"]
    branch_keys = [*node_keys, "depth", "segment"]
    # Use a short fingerprint as the key to avoid repeating the full shape for every segment.
    paths = paths.withColumn("key", fingerprint(F.col("shape")))
    exploded = paths.select(
        *node_keys,
        "key",
        *COUNT_COLUMNS,
        posexplode("segments").alias("depth", "segment"),
    )
    branches = materialize(exploded.groupBy(*branch_keys).agg(*sums))
    parents = branches.groupBy(*level_keys).agg(struct(*sums).alias("parent"))
    names = lookup(branches, parents, level_keys, spread_by="segment")
    names = materialize(names.select(*branch_keys, segment_name.alias("name")))

    splits = (
        names.groupBy(*level_keys)
        .agg(expr("min(name) != max(name) AS forks"))
        .filter("forks")
    )
    splits = splits.groupBy(*node_keys).agg(F.min("depth").alias("fork"))
    resolved = lookup(names, splits, node_keys, spread_by="segment").filter(
        "fork IS NULL OR depth <= fork"
    )
    named_segments = lookup(
        exploded, materialize(resolved), branch_keys, spread_by="key", how="inner"
    )
    ordered_names = sort_array(collect_list(struct("depth", "name")))["name"]
    prefixes = named_segments.groupBy("host", "key").agg(ordered_names.alias("names"))
    new_template = concat_ws("/", "template", "names")
    remaining = F.slice("segments", size("names") + 1, size("segments"))
    updated = paths.join(prefixes, ["host", "key"]).withColumns(
        {"template": new_template, "segments": remaining}
    )
    return updated.drop("key", "names")


def _sibling_z_score() -> Column:
    """Return the two-proportion z-score of a branch vs. its siblings, null if either is unlabelled."""
    n_branch = F.col("labelled")
    n_siblings = F.col("parent.labelled") - F.col("labelled")
    pooled_rate = F.col("parent.bad") / F.col("parent.labelled")
    rate_diff = (
        F.col("bad") / n_branch - (F.col("parent.bad") - F.col("bad")) / n_siblings
    )
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_branch + 1 / n_siblings))
    return when(
        (n_branch > 0) & (n_siblings > 0),
        zeroifnull(try_divide(F.abs(rate_diff), std_error)),
    )

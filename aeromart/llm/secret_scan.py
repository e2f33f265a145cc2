"""Detect credentials and classify them as leaks or examples by how widely they occur.

A key from a tutorial appears in the repositories of many owners. A leaked key appears under one
owner, however often that owner has pasted it. Values are compared by hash and never stored.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    rlike,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from aeromart.llm.text import fingerprint, null_to_empty
from aeromart.operators.skew import lookup
from aeromart.sources.scratch import materialize


class Detector(NamedTuple):
    """A regex ending in a capture `group` that holds a value of at least `min_length` characters.

    Matches are always reported if `certain` is set, and otherwise only if classified as live.
    A finding spans the captured value, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    certain: bool = False
    whole_match: bool = False


_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)

# Common credential formats.
DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN + r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
        certain=True,
        whole_match=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", certain=True),
    Detector("hex", r"[0-9a-f]{24,}", certain=True),
    Detector(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    Detector("bearer", r"Bearer\x20+([\w.~+/=-]+)", 1, 20),
    Detector("url", r"://[^\s/:@]+:([^\s/@]+)(?=@)", 1, 8),
    Detector("random", r"(?<![A-Za-z0-9])[A-Za-z0-9]{32,}"),
)

# Substrings that indicate a placeholder rather than a real secret.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your|xxxx|0000|123456"
)


def scan_secrets(
    docs: DataFrame,
    *,
    repository: str,
    owner: str,
    example_owners: int = 3,
    example_repositories: int = 10,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return doc_id and `findings`, sorted by start and detector, per row of `docs` (doc_id, text).

    Each finding has a `kind`, the `start` and exclusive `end` offsets of its span in code points,
    the `value_start` offset of the secret itself, the counts of distinct `repositories` and
    `owners` with this value across `docs`, and a `verdict`:

    - example: found under at least `example_owners` owners, or under multiple owners in at least
      `example_repositories` repositories
    - live: found under a single owner, looks random, and is not a placeholder
    - unclear: anything else

    `repository` and `owner` are column names. Null counts as one distinct repository or owner, and
    duplicate rows do not affect the counts. A null or empty text has no findings.
    """
    rows = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            col(repository).alias("repository"),
            col(owner).alias("owner"),
            array(
                *(_extract_matches(null_to_empty(), detector) for detector in detectors)
            ).alias("matches"),
        )
    )
    candidates = materialize(_locate_matches(rows, detectors))
    occurrences = candidates.select("value", "owner", "repository").distinct()
    repos_per_owner = occurrences.groupBy("value", "owner").count().groupBy("value")
    value_counts = repos_per_owner.agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )

    num_owners = col("owners")
    num_repos = col("repositories")
    is_example = (num_owners >= example_owners) | (
        (num_owners > 1) & (num_repos >= example_repositories)
    )
    verdict = when(is_example, "example").when(
        (num_owners == 1) & col("random"), "live"
    )
    classified = lookup(
        candidates, materialize(value_counts), ["value"], spread_by="row"
    ).withColumns(
        {
            "verdict": verdict.otherwise("unclear"),
            "kind": _detector_attribute(detectors, "kind"),
        }
    )
    reportable = classified.filter(
        _detector_attribute(detectors, "certain") | (col("verdict") == "live")
    )
    finding = struct(
        "start",
        "detector",
        "end",
        "kind",
        "repositories",
        "owners",
        "verdict",
        "value_start",
    )
    findings_by_row = reportable.groupBy("row").agg(
        sort_array(collect_list(finding)).alias("findings")
    )
    return (
        rows.select("row", "doc_id")
        .join(findings_by_row, "row", "left")
        .select("doc_id", coalesce("findings", array()).alias("findings"))
    )


def _extract_matches(text: Column, detector: Detector) -> Column:
    """Extract each match's value hash, span `width` and `stride` from the previous match's end."""
    pattern = lit(detector.pattern)
    full_matches = regexp_extract_all(text, pattern, 0)
    gaps = split(text, detector.pattern)

    def compute_lengths(gap: Column, match: Column) -> Column:
        lengths = struct(length(gap).alias("gap"), length(match).alias("match"))
        return when(match.isNotNull(), lengths)

    def build_match_struct(value: Column, lengths: Column) -> Column:
        return struct(
            (lengths["gap"] + lengths["match"]).alias("stride"),
            (lengths["match"] if detector.whole_match else length(value)).alias(
                "width"
            ),
            length(value).alias("length"),
            fingerprint(value).alias("value"),
            _looks_random(value).alias("random"),
        )

    values = regexp_extract_all(text, pattern, detector.group)
    match_lengths = array_compact(zip_with(gaps, full_matches, compute_lengths))
    return when(
        rlike(text, pattern), zip_with(values, match_lengths, build_match_struct)
    )


def _looks_random(value: Column) -> Column:
    num_distinct_chars = size(array_distinct(split(value, "")))
    has_digit_and_letter = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return (
        has_digit_and_letter
        & (num_distinct_chars >= 8)
        & ~value.rlike(PLACEHOLDER_PATTERN)
    )


def _locate_matches(rows: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per value that meets its detector's `min_length`, with its text offsets."""
    id_cols = ("row", "repository", "owner")
    matches = (
        rows.select(*id_cols, posexplode("matches").alias("detector", "matches"))
        .select(*id_cols, "detector", posexplode("matches").alias("number", "match"))
        .select(*id_cols, "detector", "number", "match.*")
    )
    match_window = Window.partitionBy("row", "detector").orderBy("number")
    with_offsets = matches.withColumn("end", F.sum("stride").over(match_window))
    with_offsets = with_offsets.selectExpr(
        "*", "end - width AS start", "end - length AS value_start"
    )
    return with_offsets.filter(
        col("length") >= _detector_attribute(detectors, "min_length")
    )


def _detector_attribute(detectors: Sequence[Detector], name: str) -> Column:
    return lit([getattr(detector, name) for detector in detectors])[col("detector")]

"""Detect benchmark passages in documents using a set similarity join with prefix filtering.

Each item is split into sliding windows of words, each represented as a set of (shingle, offset)
pairs. A document span that contains k of a window's m shingles must contain at least one of any
m - k + 1 of them (Chaudhuri, Ganti and Kaushik, 2006). Only the rarest m - k + 1 are therefore
joined, and the few candidates are verified map-side, without shuffling document text.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from aeromart.llm.text import ascii_lower, fingerprint, null_to_empty
from aeromart.operators.skew import lookup
from aeromart.sources.scratch import materialize

# Matches runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 3


def find_contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    containment: float = 1.0,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Return one row per distinct `text` in `docs` with a window of `benchmark` (item_id, text).

    Each row has the text's `fingerprint`, the sorted word `spans` (start, exclusive end) of the
    matches, and the matching `items`, sorted as strings. Matching ignores ASCII case. An item with
    fewer than `window_words` words forms a single window, and an item with no words is skipped. An
    item with a null id produces spans but is omitted from `items`. Duplicate rows have no effect.

    A window matches if at least a `containment` fraction of its shingles match at their offsets;
    1 requires all words to match. The benchmark is broadcast in blocks of about `block_bytes`, and
    `docs` is scanned once per block.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    shingles = materialize(_build_window_shingles(benchmark, window_words, containment))
    widths = [row.width for row in shingles.select("width").distinct().collect()]
    corpus = _build_document_shingles(docs, widths or [SHINGLE_WORDS])

    def count_in_corpus(block: DataFrame) -> DataFrame:
        return corpus.join(block, "shingle", "semi").groupBy("shingle").count()

    distinct_shingles = shingles.select("shingle").distinct()
    frequencies = _scan_broadcast_blocks(
        distinct_shingles, lit(32), block_bytes, count_in_corpus
    )
    rarest_first = Window.partitionBy("item_id", "window").orderBy(
        zeroifnull("count"), "offset"
    )
    prefixes = materialize(
        lookup(shingles, frequencies, ["shingle"], spread_by="window")
        .withColumn("rank", row_number().over(rarest_first))
        .filter("rank <= size(window) - width + 1 - needed + 1")
        .drop("count", "rank")
    )
    row_bytes = expr(
        "128 + 16 * size(window) + octet_length(concat_ws('', window, item_id))"
    )
    verify = partial(_find_verified_matches, corpus, window_words=window_words)
    matches = _scan_broadcast_blocks(prefixes, row_bytes, block_bytes, verify)
    return materialize(
        matches.groupBy("fingerprint").agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans"),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )


def build_contamination_report(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return doc_id, `n_words`, `n_hit` (words in a span), `spans` and `items` per `docs` row."""
    doc_stats = materialize(
        docs.select(
            "doc_id",
            regexp_count(null_to_empty(), lit(WORD_PATTERN))
            .cast("long")
            .alias("n_words"),
            fingerprint(null_to_empty()).alias("fingerprint"),
        )
    )
    joined = lookup(doc_stats, passages, ["fingerprint"], spread_by="doc_id")
    joined = joined.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "items")}
    )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        new_words = max_end - greatest(acc["reach"], span["start"])
        return struct((acc["words"] + new_words).alias("words"), max_end.alias("reach"))

    n_hit = aggregate("spans", expr("struct(0L AS words, 0 AS reach)"), merge_span)[
        "words"
    ]
    return joined.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans", "items")


def drop_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the rows of `docs` with no contaminated passage, preserving all columns."""
    key = fingerprint(null_to_empty()).alias("fingerprint")
    keyed_docs = docs.select(struct("*").alias("document"), "doc_id", key)
    contaminated = materialize(passages.select("fingerprint"))
    clean = lookup(
        keyed_docs, contaminated, ["fingerprint"], spread_by="doc_id", how="anti"
    )
    return clean.select("document.*")


def _tokenize() -> Column:
    return regexp_extract_all(ascii_lower(null_to_empty()), lit(WORD_PATTERN), 0).alias(
        "words"
    )


def _shingle_hash(words_col: str, position_col: str) -> Column:
    """Hash `width` consecutive words. A collision only adds a candidate to verify."""
    word_template = f"if({{0}} < width, get({words_col}, {position_col} + {{0}}), '')"
    return xxhash64(*(expr(word_template.format(i)) for i in range(SHINGLE_WORDS)))


def _build_window_shingles(
    benchmark: DataFrame, window_words: int, containment: float
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), _tokenize()).filter(
        "size(words) > 0"
    )
    starts = f"sequence(1, greatest(size(words) - {window_words} + 1, 1))"
    windows = f"explode(transform({starts}, start -> slice(words, start, {window_words}))) AS window"
    return (
        items.selectExpr("item_id", windows)
        .distinct()
        .withColumn("width", least(size("window"), lit(SHINGLE_WORDS)))
        .withColumn(
            "needed", expr(f"ceil({containment}BD * (size(window) - width + 1))")
        )
        .withColumn("offset", expr("explode(sequence(0, size(window) - width))"))
        .withColumn("shingle", _shingle_hash("window", "offset"))
    )


def _build_document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per word and width. Under codegen, a document's rows share its `words`."""
    tokenized = docs.select(
        fingerprint(null_to_empty()).alias("fingerprint"), _tokenize()
    )
    # A non-outer explode would add a filter that tokenizes every text a second time.
    return (
        tokenized.withColumn("width", explode(lit(widths)))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .select(
            "fingerprint",
            "words",
            "position",
            _shingle_hash("words", "position").alias("shingle"),
        )
    )


def _find_verified_matches(
    corpus: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Join `corpus` to `prefixes` on shingle and keep the candidates whose window matches."""
    candidates = corpus.join(prefixes, "shingle").withColumn(
        "start", expr("position - offset")
    )
    long_enough = expr("size(words) >= size(window)")
    in_bounds = expr("start >= 0 AND start + size(window) <= size(words)")
    # Unrolled because a lambda would fall back from codegen and copy `words` for every row.
    match_count_sql = " + ".join(
        f"int({i} + width - 1 <= size(window) "
        f"AND slice(words, start + {i}, width) = slice(window, {i}, width))"
        for i in range(1, max(window_words - SHINGLE_WORDS, 0) + 2)
    )
    is_match = when(long_enough & in_bounds, expr(f"{match_count_sql} >= needed"))
    return candidates.filter(is_match).selectExpr(
        "fingerprint", "start", "start + size(window) AS end", "item_id"
    )


def _scan_broadcast_blocks(
    table: DataFrame,
    row_bytes: Column,
    block_bytes: int,
    scan: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run `scan` on each broadcast block of `table` sequentially and union the results."""
    num_blocks = math.ceil((table.agg(F.sum(row_bytes)).first()[0] or 1) / block_bytes)
    block_id = pmod(xxhash64(*table.columns), lit(num_blocks))
    results = (scan(broadcast(table.filter(block_id == i))) for i in range(num_blocks))
    return reduce(DataFrame.union, map(materialize, results))

"""Named corpus queries: each applies one operator to a whole table in `data_dir`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from aeromart.llm.decontamination import (
    build_contamination_report,
    find_contaminated_passages,
)
from aeromart.llm.line_dedup import dedup_lines
from aeromart.llm.mixing import plan_mix, cyclic_weights
from aeromart.llm.near_dedup import find_near_duplicates
from aeromart.llm.secret_scan import DETECTORS, scan_secrets
from aeromart.llm.sharding import assign_shards
from aeromart.llm.text import null_to_empty
from aeromart.llm.token_counts import count_tokens
from aeromart.llm.toxicity import train_classifier
from aeromart.llm.url_filter import Rule, filter_urls
from aeromart.llm.vector_search import quantize, find_top_k

TOXICITY_THRESHOLD = 0.5
CONTEXT_TOKENS = 2_048
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
NUM_SHARDS = 16
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of doc_ids held out for evaluation. A null id is never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    score = train_classifier(docs, labels).score()
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", "text", octet_length(null_to_empty()).cast("long").alias("n_bytes")
    )
    counts = count_tokens(docs, tokenizer_path, drops_spaces=True).drop("text")
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document, using doc_id as the repository and source as the owner."""
    docs = read_corpus_table(spark, data_dir, "documents")
    base_kinds = [detector.kind for detector in DETECTORS if detector.certain]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        fields = ("kind", "start", "end")
        spans = transform(
            findings,
            lambda finding: concat_ws(":", *(finding[field] for field in fields)),
        )
        return array_join(spans, ",")

    return scan_secrets(docs, repository="doc_id", owner="source").select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        *(count_findings("verdict", verdict) for verdict in ("live", "example")),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(
        docs, cyclic_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    ).allocation()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and identify the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    passages = find_contaminated_passages(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return build_contamination_report(docs, passages).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop boilerplate lines and return each document's counts and a hash of the remaining text."""
    cleaned = dedup_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL. Pages matched by a rule provide labels for the templates."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the canonical document."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a slot so that shards are nearly equal in size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = crc32(null_to_empty()).alias("text_crc32")
    assignments = assign_shards(docs, NUM_SHARDS, carry=["doc_id", checksum])
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 embeddings by inner product, using every 50th embedding as a query."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return find_top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)

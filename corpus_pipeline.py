"""Pipeline that turns raw documents into training shards.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
directory, so losing an executor only requires recomputing part of one stage. Each stage inherits
its operator's handling of nulls, empty text and duplicate rows, and passes other columns through.
"""

from pyspark.sql import DataFrame, SparkSession

from aeromart.llm.decontamination import drop_contaminated, find_contaminated_passages
from aeromart.llm.mixing import plan_mix, cyclic_weights
from aeromart.llm.near_dedup import drop_near_duplicates
from aeromart.llm.queries import (
    MAX_EPOCHS,
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    is_held_out,
    read_corpus_table,
)
from aeromart.llm.sharding import assign_shards
from aeromart.llm.toxicity import train_classifier
from aeromart.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop all documents it scores as toxic."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return docs.filter(train_classifier(docs, labels).score() < TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest doc_id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_contaminated_passages(docs, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match each source's target share of the word count."""
    return plan_mix(
        docs, cyclic_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    ).documents()


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards, adding each document's size, shard and slot."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

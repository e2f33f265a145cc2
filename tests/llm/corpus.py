"""Build small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names the operators use internally, added to inputs to expose name collisions.
CLASHING_COLUMNS = """
    row key size words lines line lot copies weight shard slot item node group fingerprint
    document identity origin owner score terms toxic count template verdict label vector _salt
""".split()


def random_text(seed: int, length: int, vocabulary: int = 5_000) -> str:
    """Generate `length` random words. Texts with the same seed share a prefix."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and long texts, and duplicate rows/IDs."""
    return [
        (9001, None, "a"),
        (9002, "", "a"),
        (9003, " \t\r\n\x0b\x0c", None),
        (None, random_text(9004, 30), "b"),
        (None, None, None),
        (9005, random_text(9005, 60_000), "b"),
        (9006, "ÉCOLE École école İ ß 😀\u00a0ünï\u2003code", "é"),
        (9007, random_text(9007, 30), "a"),
        (9007, random_text(9007, 30), "a"),
        (9007, random_text(9008, 31), "b"),
    ]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with internal names."""
    data = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: lit("extra") for name in CLASHING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(data).repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with `table` from rows of doc_id, text and optional source."""
    return table(spark, rows, DOCUMENTS)


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a sample table as row tuples, without Spark."""
    data = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in data.columns)))

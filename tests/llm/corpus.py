"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key count salt salts digest text_key kept keep_id node size shard slot cell term code"
    " topic tokens probability selected language host doc variant values token_ids a.b"
).split()

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])``, adding conflicting columns."""
    records = [
        dict(zip(_DOCUMENT_SCHEMA.names, (*row, *("en", "web")[len(row) - 2 :])))
        for row in rows
    ]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, _DOCUMENT_SCHEMA))
    return with_conflicting_columns(docs).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
        ),
    )


def generate_words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(word_count: int, seed: int, vocabulary: int = 5000) -> str:
    return " ".join(generate_words(word_count, seed, vocabulary))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, duplicates and an ID with two texts."""
    duplicate_text = generate_text(40, seed=1)
    return [
        (1, None, None, None),
        (2, "", "en", ""),
        (3, " \t\n", "en", "web"),
        (4, duplicate_text, "en", "web"),
        (4, duplicate_text, "en", "web"),
        (4, generate_text(40, seed=2), "en", None),
        (None, duplicate_text, None, "web"),
        (None, generate_text(40, seed=3), "en", "web"),
        (-5, "😀 naïve\x00ＡＢＣ e\u0301", "fr", "web"),
        (2**62, generate_text(200_000, seed=4), "en", "books"),
    ]


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))

"""Pipeline stages that turn raw documents into token ids, each ``stage(spark, docs, data_dir)``.

Each stage requires ``doc_id``, ``text``, ``lang`` and ``source`` and derives any statistics it
needs from its own input. All but the last return a subset of the input rows and preserve every
column, regardless of name. All stages accept nulls in any column and empty DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfspark.llm import recipe
from shelfspark.llm.documents import text_or_empty, workspace
from shelfspark.llm.exact_dedup import drop_exact_duplicates
from shelfspark.llm.language import filter_identified_documents
from shelfspark.llm.minhash import drop_near_duplicates
from shelfspark.llm.trigram_model import TrigramModel
from shelfspark.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, and set ``lang`` on the rest.

    The model is trained on rows with a non-null ``lang``. If there are no labelled rows, the input
    is returned unchanged.
    """
    model = TrigramModel.train(docs)
    return filter_identified_documents(docs, model) if model.languages else docs


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents according to the standard source mixture."""
    return recipe.standard_mixture(docs).filter("selected").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and whether the round trip is lossless."""
    round_trip = recipe.standard_tokenizer(spark).round_trip("text").alias("trip")
    return docs.select(
        "doc_id", "lang", "source", text_or_empty(), round_trip
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "trip.token_ids",
        "bigint(size(trip.token_ids)) AS n_tokens",
        "trip.decoded = text AS lossless",
    )


def run_stages(
    spark: SparkSession,
    docs: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
) -> DataFrame:
    """Run the stages in order, writing each result as Parquet to the shared checkpoint directory.

    After an executor failure, only part of one stage has to be recomputed. Each checkpoint is
    deleted once the next one is written.
    """
    *upstream_stages, (_, final_stage) = stages
    with workspace(spark) as scratch:
        for _, stage in upstream_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, data_dir))
            scratch.release(previous_docs)
        return materialize(final_stage(spark, docs, data_dir))

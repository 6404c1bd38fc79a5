"""Build a deduplicated, balanced and tokenized training corpus from raw documents.

spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfspark import create_session
from shelfspark.llm import stages
from shelfspark.llm.queries import read_table

STAGES = [
    ("language_id", stages.identify_language),
    ("exact_dedup", stages.remove_copies),
    ("near_dedup", stages.remove_near_duplicates),
    ("source_mixing", stages.mix_sources),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the token ids of the documents in ``sf_dir`` that pass every pipeline stage."""
    return stages.run_stages(spark, read_table(spark, sf_dir), STAGES, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(create_session(), arguments.data_dir).write.parquet(arguments.output)

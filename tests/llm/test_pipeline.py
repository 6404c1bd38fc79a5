from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from shelfspark.llm.stages import run_stages
from shelfspark.sources.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_rows, count_by_columns


def test_each_stage_removes_only_expected_documents(spark, sample_docs):
    rng = random.Random(1)
    # Resample the words so that similar source documents do not produce near-duplicates.
    clean_rows = [
        (doc["doc_id"], " ".join(rng.choices(doc["text"].split(), k=200)), doc["lang"])
        for doc in sample_docs
        if len(set(doc["text"].split())) > 250
    ]
    injected_rows = [
        (1000, "12345 !!!", "en"),
        (-1, clean_rows[0][1], clean_rows[0][2]),
        (1001, clean_rows[1][1] + " the end", clean_rows[1][2]),
    ]
    docs, removed_ids = documents(spark, clean_rows + injected_rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, ""))
        assert output_df.columns == docs.columns
        removed_ids[name] = {
            doc_id
            for (doc_id,) in count_by_columns(docs, "doc_id")
            - count_by_columns(output_df, "doc_id")
        }
        docs = output_df
    assert 0.3 < len(removed_ids.pop("source_mixing")) / len(clean_rows) < 0.7
    assert removed_ids == {
        "language_id": {1000},
        "exact_dedup": {-1},
        "near_dedup": {1001},
    }
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert count_by_columns(
        encoded_df.filter("lossless AND n_tokens > 0"), "doc_id"
    ) == count_by_columns(docs, "doc_id")


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_inputs(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert count_by_columns(encoded_df, "doc_id", "lossless") <= Counter(
        (row[0], True) for row in rows
    )


def test_intermediate_stage_output_is_materialized_and_cleaned_up(spark):
    input_files = []

    def record_input_files(_, docs, __):
        input_files.extend(docs.inputFiles())
        return docs

    result_df = run_stages(
        spark,
        documents(spark, [(1, "a")]),
        [("one", record_input_files), ("two", record_input_files)],
        "",
    )
    assert result_df.count() == 1
    assert input_files and not any(
        Path(urlparse(file).path).exists() for file in input_files
    )

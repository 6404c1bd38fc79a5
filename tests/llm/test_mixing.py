from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfspark.llm import mixing, recipe
from tests.llm.corpus import documents, make_edge_case_rows, count_by_columns

TARGETS = {
    "source": {"web": 0.4, "books": 0.35, None: 0.25},
    "lang": {"en": 3, "de": 2},
    "topic": {"general": 0.7, "legal": 0.3},
}


@pytest.fixture(scope="module")
def docs(spark):
    """Return a synthetic corpus with correlated source, language and topic."""
    rng = random.Random(3)

    def generate_row(doc_id: int) -> tuple:
        source = rng.choice(["web"] * 5 + ["books", "books", "wiki", None])
        lang = "de" if rng.random() < (0.5 if source == "books" else 0.2) else "en"
        is_legal = rng.random() < (0.4 if lang == "de" else 0.2)
        return doc_id, "word " * rng.randint(1, 30) + "law" * is_legal, lang, source

    topic = mixing.keyword_topic({"legal": ["law"]})
    df = documents(spark, map(generate_row, range(30_000)))
    return df.withColumns({"topic": topic, "tokens": mixing.word_count()})


def calibrate_mixture(docs, targets, token_share: float) -> mixing.Mixture:
    return mixing.calibrate(
        mixing.token_profile(docs, list(targets)), targets, token_share
    )


def compute_shares(df, column: str, weight_expr: str) -> dict:
    totals = dict(
        df.groupBy(column).agg(F.expr(f"sum(tokens * double({weight_expr}))")).collect()
    )
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_all_marginals_match_targets_simultaneously(docs):
    mixture = calibrate_mixture(docs, TARGETS, token_share=0.3)
    assert mixture.gap < 1e-8
    result_df = mixture.draw(docs).replace({"wiki": None}, subset="source")
    for column, weights in TARGETS.items():
        target_shares = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert compute_shares(result_df, column, "probability") == pytest.approx(
            target_shares, abs=1e-6
        )
        assert compute_shares(result_df, column, "selected") == pytest.approx(
            target_shares, abs=0.02
        )
    assert compute_shares(result_df, "selected", "1")[True] == pytest.approx(
        0.3, abs=0.01
    )


def test_raking_preserves_odds_ratio(spark):
    cells = [("a", "x", 400), ("a", "y", 200), ("b", "x", 100), ("b", "y", 200)]
    profile = spark.createDataFrame(cells, "source string, lang string, tokens long")
    uniform_targets = {"source": {"a": 1, "b": 1}, "lang": {"x": 1, "y": 1}}
    mixture = mixing.calibrate(profile, uniform_targets, token_share=1 / 3)
    # Marginal totals of 150 with an odds ratio of 4 give cells of 100, 50, 50 and 100 tokens.
    probabilities = [
        row.probability for row in mixture.probabilities.orderBy("cell").collect()
    ]
    assert probabilities == pytest.approx([0.25, 0.25, 0.5, 0.5])


def test_underrepresented_source_is_fully_sampled_and_unweighted_sources_are_excluded(
    docs,
):
    result_df = calibrate_mixture(
        docs, {"source": {"web": 1, "wiki": 9}}, token_share=0.4
    ).draw(docs)
    probabilities = dict(result_df.select("source", "probability").distinct().collect())
    assert (probabilities["wiki"], probabilities["books"], probabilities[None]) == (
        pytest.approx(1),
        0,
        0,
    )
    (share,) = result_df.selectExpr("sum(tokens * probability) / sum(tokens)").first()
    assert share == pytest.approx(0.4)


def test_conflicting_targets_report_calibration_gap(spark):
    profile = spark.createDataFrame(
        [("a", "x", 9), ("b", "y", 9)], ["source", "lang", "tokens"]
    )
    targets = {"source": {"a": 1, "b": 3}, "lang": {"x": 3, "y": 1}}
    assert mixing.calibrate(profile, targets, 0.2).gap == pytest.approx(0.5)


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    mixture = calibrate_mixture(docs, TARGETS, token_share=0.3)
    baseline, repartitioned, reseeded = (
        count_by_columns(mixture.draw(df, seed).filter("selected"), "doc_id")
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded


def test_temperature_scaling_computes_weight_per_value(spark):
    totals = [("a", 100), ("b", 25), ("c", 9), (None, 4), ("d", 0)]
    profile = spark.createDataFrame(totals, "source string, tokens long")
    weights = dict(mixing.tempered_weights(profile, "source", 0.5).collect())
    assert weights == {"a": 10, "b": 5, "c": 3, None: 2}


def test_high_cardinality_skewed_sources_each_meet_their_target(spark):
    # Synthetic hosts with word counts inversely proportional to rank, plus a null source.
    word_counts = {f"host{rank}.example": 30_000 // rank for rank in range(1, 3001)} | {
        None: 70
    }
    rows = [
        (i, "word " * count, "en", source)
        for i, (source, count) in enumerate(word_counts.items())
    ]
    result_df = recipe.standard_mixture(documents(spark, rows))
    probabilities = dict(result_df.select("source", "probability").collect())

    low, high = 0.0, 1000.0
    for _ in range(60):
        rate = (low + high) / 2
        sampled_tokens = sum(
            min(count, rate * count**0.5) for count in word_counts.values()
        )
        low, high = (
            (rate, high)
            if sampled_tokens < sum(word_counts.values()) / 2
            else (low, rate)
        )
    errors = [
        abs(probabilities[source] - min(1, rate / count**0.5))
        for source, count in word_counts.items()
    ]
    mismatch_count = sum(error > 1e-6 for error in errors)
    assert (
        not mismatch_count
    ), f"{mismatch_count} probabilities are off, by up to {max(errors):.3f}"


@pytest.mark.parametrize("session", ["spark", "wide_spark"])
def test_distributed_raking_matches_local_raking(request, session):
    cells_df = request.getfixturevalue(session).range(0, 6000, numPartitions=2)
    profile = cells_df.selectExpr(
        "id AS doc_id",
        "'' AS text",
        "string(nullif(id DIV 3, 7)) AS source",
        "array('en', 'de', 'fr')[int(id % 3)] AS lang",
        "if(id < 5990, 60000 DIV (id + 1) * (1 + id % 5), 0) AS tokens",
    )
    source_weights = mixing.tempered_weights(profile, "source", 0.5)
    targets = {"source": source_weights, "lang": {"en": 3, "de": 2}}
    local, distributed = (
        mixing.calibrate(
            profile, targets, 0.35, max_sweeps=2, local_cells=max_local_cells
        )
        for max_local_cells in (6000, 100)
    )
    expected, actual = (
        dict(mixture.draw(profile).select("doc_id", "probability").collect())
        for mixture in (local, distributed)
    )
    assert len(actual) == 6000 and {0, 1} < set(actual.values())
    assert actual == pytest.approx(expected, abs=1e-12)
    assert distributed.gap == pytest.approx(local.gap)


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "wordless", "empty"]
)
def test_every_row_gets_a_probability(spark, rows):
    result_df = recipe.standard_mixture(documents(spark, rows))
    valid_df = result_df.filter("probability BETWEEN 0 AND 1 AND selected IS NOT NULL")
    assert count_by_columns(valid_df, "doc_id", "row.topic") == Counter(
        (row[0], "extra") for row in rows
    )

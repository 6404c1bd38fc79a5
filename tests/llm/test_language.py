"""All texts and URLs in these tests are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import queries
from shelfspark.llm.language import (
    FusionConfig,
    extract_document_evidence,
    identify_languages,
    filter_identified_documents,
    extract_page_evidence,
)
from shelfspark.llm.trigram_model import TrigramModel
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    count_by_columns,
    with_conflicting_columns,
)

# Both texts have the same number of letters, and "hotel" is equally likely in each.
ENGLISH = "the with which hotel " * 400
GERMAN = "und sich nicht hotel " * 400


@pytest.fixture(scope="module")
def model(spark) -> TrigramModel:
    return TrigramModel.train(documents(spark, [(1, ENGLISH, "en"), (2, GERMAN, "de")]))


def collect_language_predictions(
    spark, model, rows: list[tuple], fusion_config=FusionConfig()
) -> list:
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    evidence_df = spark.createDataFrame(
        indexed_rows, "n long, text string, host string, declared string"
    )
    return (
        identify_languages(evidence_df, model, ["n"], fusion_config)
        .orderBy("n")
        .collect()
    )


def test_each_evidence_type_resolves_ambiguous_text(wide_spark, model):
    cases = {
        ("hotel", "a.test", "de-AT"): "de",
        ("hotel", "b.test", "EN"): "en",
        ("hotel", "c.de", None): "de",
        ("hotel", "c.uk", "xx"): "en",
        ("hotel", "de.shop.com", None): "de",
        ("hotel", "en.shop.com", None): "en",
        ("hotel", "new.blatt.com", None): "de",
        ("hotel", "new.paper.com", None): "en",
        (ENGLISH, "old.blatt.de", "de"): "en",
    }
    unambiguous_rows = [
        (GERMAN, host, None)
        for host in ("de.shop.com", "old.blatt.com", "old.blatt.de")
    ]
    unambiguous_rows += [
        (ENGLISH, host, None) for host in ("en.shop.com", "old.paper.com", "news.org")
    ]
    results = collect_language_predictions(
        wide_spark, model, [*cases, *unambiguous_rows * 150]
    )
    assert [row.language for row in results[: len(cases)]] == list(cases.values())
    assert all(row.kept for row in results)


def test_posterior_uses_smoothed_hierarchical_prior(spark, model):
    rows = [
        ("hotel", "a.x.com", "en"),
        (GERMAN, "a.x.com", None),
        (GERMAN, "z.org", None),
    ]
    rows += [(ENGLISH, "b.x.com", None)] * 3 + [(GERMAN, "y.com", None)] * 2
    prior = np.array([0.5, 0.5])
    for de_en_counts in ([1, 0], [2, 0], [0, 3], [1, 0]):
        prior = (de_en_counts + 2 * prior) / (sum(de_en_counts) + 2)
    joint = prior * [1, 3]
    result = collect_language_predictions(
        spark, model, rows, FusionConfig(declared_odds=3, smoothing=2)
    )[0]
    assert (result.language, result.confidence) == (
        "en",
        pytest.approx(joint[1] / joint.sum()),
    )


def test_texts_without_a_known_language_are_rejected(spark, model):
    texts = [None, "", "12 345 !!!", "это совсем другой язык"]
    results = collect_language_predictions(
        spark, model, [(text, None, "en") for text in texts]
    )
    assert {(row.language, row.confidence, row.kept) for row in results} == {
        (None, 0, False)
    }
    assert collect_language_predictions(spark, model, []) == []
    empty_model = TrigramModel.train(documents(spark, [(1, ENGLISH, None)]))
    assert not collect_language_predictions(
        spark, empty_model, [(ENGLISH, None, None)]
    )[0].kept


def test_extracts_visible_text_host_and_declared_language_from_pages(spark):
    html = "<HTML class=a LANG='fr-CA'><script>var a='</p>'</script><!-- x --><p>Un&nbsp;mot<style>"
    pages = spark.createDataFrame(
        [(1, "https://me@WWW.Site.FR.:8080/de/?a", html), (2, None, None)],
        "page_id long, url string, html string",
    )
    page, null_page = (
        extract_page_evidence(with_conflicting_columns(pages))
        .orderBy("page_id")
        .collect()
    )
    assert (page.text.split(), page.host, page.declared) == (
        ["Un", "mot"],
        "www.site.fr",
        "fr",
    )
    assert tuple(null_page) == (2, None, "", None)


def test_filters_and_relabels_each_row_individually(wide_spark, model):
    rows = [
        (4, GERMAN, "en", None),
        (4, GERMAN, "de", None),
        (None, ENGLISH, None, "web"),
    ]
    docs = documents(wide_spark, rows + make_edge_case_rows())
    filtered_df = filter_identified_documents(docs, model)
    assert filtered_df.columns == docs.columns
    assert count_by_columns(filtered_df, "doc_id", "lang") == {
        (4, "de"): 2,
        (None, "en"): 1,
    }


def test_held_out_documents_are_identified_and_kept(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir)
    is_held_out = F.crc32("text") % 2 == 0
    trained_model = TrigramModel.train(
        docs.filter(~is_held_out), examples_per_language=40
    )
    evidence_df = extract_document_evidence(docs.filter(is_held_out), ["lang"])
    predictions_df = identify_languages(evidence_df, trained_model, ["lang"])
    assert (
        predictions_df.selectExpr("avg(int(kept AND language = lang))").first()[0]
        > 0.98
    )


def test_report_covers_documents_and_pages(spark, sample_dir, sample_docs):
    report_df = queries.languages(spark, sample_dir)
    pages = queries.read_table(spark, sample_dir, "pages")
    assert report_df.filter("doc_id IS NOT NULL").count() == len(sample_docs)
    url_contains_language = F.col("url").contains(
        F.concat(F.lit("/"), "language", F.lit("/"))
    )
    assert (
        report_df.join(pages, "page_id").filter(url_contains_language).count()
        > 0.97 * pages.count()
    )

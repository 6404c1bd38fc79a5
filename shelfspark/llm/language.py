"""Language identification by Bayesian fusion of text and metadata. The posterior is proportional to

    text likelihood * declared language odds * domain suffix odds * host prior

The text likelihood dominates for long texts, while metadata decides short or ambiguous ones. The
host prior is learned from the corpus itself: text likelihoods are summed per host, domain and
suffix, and each level is smoothed towards its parent, so an unseen host inherits from its domain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.joins import skew_join
from shelfspark.llm.documents import (
    join_document_lookup,
    text_key,
    text_or_empty,
    workspace,
)
from shelfspark.llm.trigram_model import TrigramModel
from shelfspark.llm.url_rules import url_host
from shelfspark.sources.scratch import Workspace, materialize

# Country-code TLDs in which a single language predominates.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]+)"""


@dataclass(frozen=True)
class FusionConfig:
    """Evidence weights and the minimum confidence required to keep a document.

    A declared language or country suffix multiplies that language's odds by the given factor.
    ``smoothing`` is the weight of each level's inherited prior, as a pseudocount of documents.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 5.0
    smoothing: float = 5.0
    min_confidence: float = 0.5


def extract_page_evidence(
    pages: DataFrame, keys: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Extract visible ``text``, ``host`` and ``declared`` language from ``url`` and ``html``."""
    return pages.select(
        *keys,
        F.regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
        F.regexp_replace(url_host("url"), r"^.*@|\.?(:\d*)?$", "").alias("host"),
        F.regexp_extract("html", _HTML_LANG_PATTERN, 1).alias("declared"),
    )


def extract_document_evidence(
    docs: DataFrame, keys: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Extract evidence from plain documents, with ``source`` as ``host`` and null ``declared``."""
    null_string = F.lit(None).cast("string")
    return docs.select(
        *keys, "text", F.col("source").alias("host"), null_string.alias("declared")
    )


def identify_languages(
    evidence: DataFrame,
    model: TrigramModel,
    keys: Sequence[str],
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Predict each row's language from its ``text``, ``host`` and ``declared`` columns.

    Returns the key columns, ``language``, ``confidence`` (its posterior probability),
    ``text_language`` (the prediction from text alone) and ``kept`` (whether the confidence meets
    the threshold). Ties are broken alphabetically by language.

    Text that is null, has no letters or matches none of the model's languages gets a null language
    with confidence 0. A null or unknown declared language is ignored. Rows without a host are
    grouped as one host. Duplicate rows each get a result. Empty input returns an empty DataFrame.
    """
    if not model.languages:
        return evidence.selectExpr(
            *keys,
            "string(NULL) AS language",
            "0D AS confidence",
            "string(NULL) AS text_language",
            "false AS kept",
        )

    def argmax_language(scores_col: str) -> Column:
        position = F.array_position(scores_col, F.array_max(scores_col)).cast("int")
        return F.when(
            F.col("fits"), F.element_at(F.lit(list(model.languages)), position)
        )

    prior = _leave_one_out_prior(
        "host_votes", "votes", F.col("inherited"), config.smoothing
    )
    odds = F.array(*(_metadata_odds(language, config) for language in model.languages))
    confidence = F.when(
        F.col("fits"), F.array_max("joint") / _array_sum(F.col("joint"))
    ).otherwise(0.0)
    with workspace(evidence.sparkSession) as scratch:
        scores = scratch.store(_score_texts(evidence, model, keys))
        host_priors = scratch.store(
            _host_priors(scores, len(model.languages), config.smoothing, scratch)
        )
        joined = skew_join(scores, host_priors, "host", "key", counts=host_priors)
        return materialize(
            joined.withColumn(
                "joint",
                _elementwise_product(_elementwise_product(F.col("votes"), prior), odds),
            ).select(
                "key.*",
                argmax_language("joint").alias("language"),
                confidence.alias("confidence"),
                argmax_language("votes").alias("text_language"),
                (F.col("fits") & (confidence >= config.min_confidence)).alias("kept"),
            )
        )


def filter_identified_documents(
    docs: DataFrame, model: TrigramModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Keep documents with a confidently identified language and set ``lang`` to that language.

    All other columns are preserved. The lookup contains only dropped or relabelled rows, so the
    text is not shuffled if those are few enough to broadcast.
    """
    join_keys = ["doc_id", text_key(), "source"]
    key_names = ["doc_id", "text_key", "source"]
    evidence = extract_document_evidence(docs, [*join_keys, "lang"])
    predictions = identify_languages(evidence, model, [*key_names, "lang"], config)
    changes = predictions.filter("NOT (kept AND language <=> lang)").select(
        *key_names, "language", "kept"
    )
    joined = join_document_lookup(
        docs, join_keys, materialize(changes.distinct()), "left"
    )
    relabelled = F.col("row").withField("lang", F.coalesce("language", "row.lang"))
    return (
        joined.filter("kept IS NOT false")
        .select(relabelled.alias("row"))
        .select("row.*")
    )


def _score_texts(
    evidence: DataFrame, model: TrigramModel, keys: Sequence[str]
) -> DataFrame:
    """Return narrow rows with text likelihoods in ``votes``, summing to 1 when ``fits`` is true."""
    scores = evidence.select(
        F.struct(*keys).alias("key"),
        F.coalesce("host", F.lit("")).alias("host"),
        F.lower(F.regexp_extract("declared", "[A-Za-z]+", 0)).alias("declared"),
        model.log_likelihoods(evidence.sparkSession, text_or_empty()).alias("logs"),
    ).withColumn("top", F.array_max("logs"))
    scores = scores.withColumn(
        "odds", F.transform("logs", lambda x: F.exp(x - F.col("top")))
    )
    scores = scores.withColumns(
        {"fits": F.col("top") > 0, "total": _array_sum(F.col("odds"))}
    )
    likelihoods = F.transform(
        "odds", lambda odds: F.col("fits").cast("int") * odds / F.col("total")
    )
    return scores.select("key", "host", "declared", "fits", likelihoods.alias("votes"))


def _host_priors(
    scores: DataFrame, n_languages: int, smoothing: float, scratch: Workspace
) -> DataFrame:
    """Compute the row ``count``, summed ``host_votes`` and ``inherited`` prior per ``host``."""

    def sum_elementwise(input_col: str, output_col: str) -> Column:
        return F.array(
            *(F.sum(F.col(input_col)[index]) for index in range(n_languages))
        ).alias(output_col)

    count = F.count("*").alias("count")
    hosts = scores.groupBy("host").agg(count, sum_elementwise("votes", "host_votes"))
    hosts = scratch.store(
        hosts.withColumn("domain", F.substring_index("host", ".", -2))
    )
    domains = hosts.groupBy("domain").agg(
        count, sum_elementwise("host_votes", "domain_votes")
    )
    domains = scratch.store(
        domains.withColumn("suffix", F.substring_index("domain", ".", -1))
    )
    suffixes = scratch.store(
        domains.groupBy("suffix").agg(count, sum_elementwise("domain_votes", "votes"))
    )
    corpus_votes = [
        votes or 0.0
        for votes in suffixes.agg(sum_elementwise("votes", "votes")).first()[0]
    ]

    uniform_prior = F.array_repeat(F.lit(1 / n_languages), n_languages)
    parent_priors = suffixes.select(
        "suffix",
        "votes",
        _leave_one_out_prior(
            F.lit(corpus_votes), "votes", uniform_prior, smoothing
        ).alias("inherited"),
    )
    parent_priors = skew_join(
        domains, parent_priors, "suffix", "domain", counts=suffixes
    ).select(
        "domain",
        "domain_votes",
        _leave_one_out_prior(
            "votes", "domain_votes", F.col("inherited"), smoothing
        ).alias("inherited"),
    )
    return skew_join(hosts, parent_priors, "domain", "host", counts=domains).select(
        "host",
        "count",
        "host_votes",
        _leave_one_out_prior(
            "domain_votes", "host_votes", F.col("inherited"), smoothing
        ).alias("inherited"),
    )


def _leave_one_out_prior(
    group_votes: Column | str, member_votes: str, parent_prior: Column, smoothing: float
) -> Column:
    """Compute a member's smoothed prior from the votes of the other members of its group.

    Excluding the member's own votes ensures that each document is counted at exactly one level.
    """
    other_votes = F.zip_with(
        group_votes,
        member_votes,
        lambda total, own: F.greatest(total - own, F.lit(0.0)),
    )
    weights = F.zip_with(
        other_votes, parent_prior, lambda observed, prior: observed + smoothing * prior
    )
    totals = F.array_repeat(_array_sum(other_votes) + smoothing, F.size(member_votes))
    return F.zip_with(weights, totals, lambda weight, total: weight / total)


def _metadata_odds(language: str, config: FusionConfig) -> Column:
    suffix = F.substring_index("host", ".", -1)
    declared_odds = F.when(
        F.col("declared") == language, config.declared_odds
    ).otherwise(1.0)
    suffix_matches = suffix.isin(*COUNTRY_SUFFIXES.get(language, ()))
    return declared_odds * F.when(suffix_matches, config.suffix_odds).otherwise(1.0)


def _elementwise_product(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)

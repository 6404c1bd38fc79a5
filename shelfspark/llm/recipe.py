"""Default corpus preparation settings: data mixture, URL rules and tokenizer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import mixing
from shelfspark.llm.bpe import Tokenizer
from shelfspark.llm.url_rules import RULE_SCHEMA

# Documents have no topic label, so a coarse one is inferred by keyword matching.
TOPIC_KEYWORDS = {
    "legal": ("License", "licensed", "Copyright", "rights reserved"),
    "technical": ("_key", "_KEY", "password", "://"),
    "contact": ("@",),
    "listing": (" | ",),
}
# Target weight is tokens ** exponent: 1 preserves a column's distribution, 0 makes it uniform.
MIXING_EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 0.9}
TOKEN_SHARE = 0.5

SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
SITE_PRIORITY = 1
# Hosts containing one of these words are blocked. Site rules take precedence.
BLOCKED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")

TOKENIZER_FILE = "byte_bpe_50k.json"


def standard_mixture(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Sample half the corpus by word count, downweighting large sources, languages and topics.

    Returns ``doc_id``, ``source``, ``lang``, ``topic``, ``tokens``, ``probability``, ``selected``
    and the full input ``row`` for every row. A null source or language is treated as a separate
    value, and null text has zero tokens.
    """
    annotated = docs.select(
        "doc_id",
        "text",
        "source",
        "lang",
        mixing.keyword_topic(TOPIC_KEYWORDS).alias("topic"),
        mixing.word_count().alias("tokens"),
        F.struct("*").alias("row"),
    )
    profile = mixing.token_profile(annotated, list(MIXING_EXPONENTS))
    targets = {
        column: mixing.tempered_weights(profile, column, exponent)
        for column, exponent in MIXING_EXPONENTS.items()
    }
    return (
        mixing.calibrate(profile, targets, TOKEN_SHARE)
        .draw(annotated, seed)
        .drop("text")
    )


def standard_url_rules(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of the site rules and the lower-priority host keyword rules."""
    site_rules = [
        (pattern, verdict, SITE_PRIORITY) for pattern, verdict in SITE_RULES.items()
    ]
    keyword_rules = [
        (f"*^{word}^*", "block", SITE_PRIORITY - 1) for word in BLOCKED_HOST_WORDS
    ]
    return spark.createDataFrame(site_rules + keyword_rules, RULE_SCHEMA)


def standard_tokenizer(spark: SparkSession, directory: str | None = None) -> Tokenizer:
    """Load the 50,000-token byte-level BPE from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Tokenizer(
        spark, os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )

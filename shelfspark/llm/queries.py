"""Queries that run the operators on a data directory: ``query(spark, data_dir) -> DataFrame``.

Each query processes a full table and returns digests instead of large outputs. Where an exact
result can be specified, a ``*_SQL`` constant holds the equivalent DuckDB query for the tests.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.frames import union_all
from shelfspark.llm import recipe
from shelfspark.llm.exact_dedup import exact_duplicate_groups
from shelfspark.llm.language import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from shelfspark.llm.minhash import LSHConfig, near_duplicate_groups
from shelfspark.llm.passages import remove_repeated_passages
from shelfspark.llm.sharding import assign_shards, text_size
from shelfspark.llm.trigram_model import TrigramModel
from shelfspark.llm.url_rules import apply_url_rules


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document (``doc_id``) and web page (``page_id``).

    Document labels are used only to train the text model, not as evidence.
    """
    docs = read_table(spark, data_dir)
    pages = read_table(spark, data_dir, "pages")
    evidence = union_all(
        [extract_document_evidence(docs), extract_page_evidence(pages)]
    )
    return identify_languages(evidence, TrigramModel.train(docs), ["doc_id", "page_id"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    lsh_config = LSHConfig(shingle_words=3, threshold=Fraction(85, 100))
    return near_duplicate_groups(read_table(spark, data_dir), lsh_config).drop(
        "text_key"
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 2, 1) + 1),
        lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2]))) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 85 * (a.n + b.n - common.n)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag in the standard mixture."""
    return recipe.standard_mixture(read_table(spark, data_dir)).drop("row")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the ``pattern`` that determined it.

    ``rule`` repeats the pattern for site rules and is null otherwise.
    """
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), recipe.standard_url_rules(spark)
    )
    site_rule = F.when(F.col("priority") == recipe.SITE_PRIORITY, F.col("pattern"))
    return verdicts.select(
        "page_id", "host", "path", site_rule.alias("rule"), "verdict", "pattern"
    )


URL_VERDICTS_SQL = f"""
WITH sites(rule, verdict) AS (
    VALUES {", ".join(map(str, recipe.SITE_RULES.items()))}
), words AS (
    SELECT unnest({list(recipe.BLOCKED_HOST_WORDS)}) AS word
), located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), matched AS (
    SELECT *,
        (SELECT arg_max(rule, length(rule)) FROM sites
         WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1))
            AND starts_with(path, rule[strpos(rule, '/'):])) AS rule,
        (SELECT '*^' || arg_max(word, (length(word), word)) || '^*' FROM words
         WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)) AS word_rule
    FROM located
)
SELECT page_id, host, path, rule,
    coalesce(verdict, CASE WHEN word_rule IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
    coalesce(rule, word_rule) AS pattern
FROM matched LEFT JOIN sites USING (rule)
"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = recipe.standard_tokenizer(spark)
    encoded = read_table(spark, data_dir).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_hash_token_ids, "string")("ids").alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each as kept."""
    return exact_duplicate_groups(read_table(spark, data_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, by language, source and length."""
    dimensions = ["lang", "source", F.log(text_size())]
    return assign_shards(read_table(spark, data_dir), dimensions, shards=16).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _hash_token_ids(token_ids: pa.Array) -> pa.Array:
    """Return the SHA-256 of each id list, serialized as little-endian unsigned 32-bit integers."""
    serialized = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
    return pa.array(
        [hashlib.sha256(ids).hexdigest() for ids in serialized], pa.string()
    )

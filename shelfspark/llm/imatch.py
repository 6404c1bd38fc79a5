"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon contains the terms within an inverse document frequency (IDF) range, which excludes both
uninformative common terms and noisy rare ones. A signature is the hash of a document's sorted,
distinct lexicon terms. Changing one term changes the signature, so additional signatures are
computed over random subsets of the lexicon. An edit only affects the subsets containing its terms.

The subsets are disjoint and shrink geometrically. Each term is therefore processed once, and a
document of any length has only a few terms in some of the subsets. Only built-in Spark functions
are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.joins import lookup_join
from shelfspark.llm.documents import text_or_empty, workspace
from shelfspark.sources.scratch import materialize

SUBSETS = 64

_SUBSETS_PER_HALVING = 6
# Number of low bits in a term's code that store its hash. The high bits store its subset id.
_HASH_BITS = 56


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 8.0, seed: int = 0
) -> DataFrame:
    """Return each hashed ``term`` with an IDF in ``[min_idf, max_idf]``, and its ``code``.

    Terms are lowercased runs of letters and digits, and IDF is
    ``ln(total rows / rows containing the term)``. Sorting by code groups terms by their random
    subset. Regardless of corpus size, the lexicon has at most ``exp(max_idf)`` times as many terms
    as an average document.
    """
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    uniform_sample = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "term"), 11) + 1
    ) / float(1 << 53)
    subset_id = F.least(
        F.floor(-F.log2(uniform_sample) * _SUBSETS_PER_HALVING) + 1, F.lit(SUBSETS)
    )
    code = F.shiftleft(subset_id, _HASH_BITS) + F.shiftrightunsigned(
        "term", 64 - _HASH_BITS
    )
    doc_frequencies = (
        docs.select(F.explode(_term_hashes()).alias("term")).groupBy("term").count()
    )
    with workspace(docs.sparkSession):
        lexicon_terms = doc_frequencies.filter(idf.between(min_idf, max_idf))
        return materialize(lexicon_terms.select("term", code.alias("code")))


def compute_fingerprints(
    docs: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the key columns, ``text_sha256`` and ``fingerprint`` for each document.

    A fingerprint is a hyphen-separated list of signatures, each with two hex digits for the subset
    id and twelve for the hash. The first signature, with id ``00``, covers the full lexicon.
    Subsets containing none of the document's terms are omitted.

    Text with no lexicon terms, including null or empty text, gets a single signature of its exact
    content and so only matches exact duplicates. Rows with the same keys, including null keys, are
    treated as one document with the union of their terms. Empty input returns an empty DataFrame.
    """
    # Zipping puts the digest on a document's first row only, and gives every document a row.
    pairs = F.arrays_zip(_term_hashes(), F.array(F.sha2(text_or_empty(), 256)))
    terms = docs.select(*keys, F.inline(pairs).alias("term", "digest"))
    encoded_terms = lookup_join(terms, lexicon, "term", F.struct(*keys), "left")
    doc_codes = (
        encoded_terms.filter("code IS NOT NULL OR digest IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.max("digest").alias("text_sha256"),
            F.sort_array(F.array_distinct(F.collect_list("code"))).alias("codes"),
        )
    )
    codes = F.col("codes")

    def subset_id_at(position: Column) -> Column:
        return F.shiftright(F.get(codes, position), _HASH_BITS)

    def subset_signature(start: Column, index: Column) -> Column:
        subset_codes = F.slice(codes, start + 1, F.get("edges", index + 1) - start)
        return _signature(subset_id_at(start), subset_codes)

    boundaries = F.filter(
        F.sequence(F.lit(0), F.size(codes)),
        lambda position: ~subset_id_at(position).eqNullSafe(subset_id_at(position - 1)),
    )
    starts = F.filter("edges", lambda position: position < F.size(codes))
    full_signature = F.when(F.size(codes) > 0, _signature(F.lit(0), codes)).otherwise(
        _signature(F.lit(0), F.col("text_sha256"))
    )
    fingerprint = F.concat_ws(
        "-", full_signature, F.transform(starts, subset_signature)
    )
    return doc_codes.withColumn("edges", boundaries).select(
        *keys, "text_sha256", fingerprint.alias("fingerprint")
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of lexicons present in either fingerprint whose signatures match."""
    left_sigs = F.split(left, "-")
    right_sigs = F.split(right, "-")
    subset_ids = F.transform(
        F.concat(left_sigs, right_sigs), lambda sig: F.substring(sig, 1, 2)
    )
    return F.size(F.array_intersect(left_sigs, right_sigs)) / F.size(
        F.array_distinct(subset_ids)
    )


def _term_hashes() -> Column:
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _signature(subset_id: Column, content: Column) -> Column:
    packed = F.shiftleft(subset_id.cast("long"), 48) + F.shiftrightunsigned(
        F.xxhash64(content), 16
    )
    return F.lpad(F.hex(packed), 14, "0")

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from shelfspark.llm.imatch import (
    build_lexicon,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    count_by_columns,
    generate_words,
)


def collect_fingerprints(spark, texts: list[str], lexicon) -> list[str]:
    fingerprints_df = compute_fingerprints(documents(spark, enumerate(texts)), lexicon)
    return [row.fingerprint for row in fingerprints_df.orderBy("doc_id").collect()]


def test_signatures_match_iff_subset_terms_match(wide_spark):
    texts = [
        f"The {generate_text(60, seed, vocabulary=400)}, rare{seed}."
        for seed in range(120)
    ]
    texts += [text[:-60] for text in texts[:40]]
    lexicon = build_lexicon(
        documents(wide_spark, enumerate(texts)), min_idf=1, max_idf=4
    )

    term_sets = [set(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freqs = Counter(term for term_set in term_sets for term in term_set)
    words_df = wide_spark.createDataFrame(
        [(term,) for term in doc_freqs], "word string"
    )
    lexicon_words_df = lexicon.join(words_df, F.col("term") == F.xxhash64("word"))
    subset_by_term = dict(
        lexicon_words_df.select("word", F.shiftright("code", 56)).collect()
    )
    assert set(subset_by_term) == {
        t for t, n in doc_freqs.items() if 1 <= math.log(len(texts) / n) <= 4
    }

    signature_key_pairs = set()
    for doc_terms, fingerprint in zip(
        term_sets, collect_fingerprints(wide_spark, texts, lexicon), strict=True
    ):
        doc_terms &= set(subset_by_term)
        signatures = {
            int(signature[:2], 16): signature for signature in fingerprint.split("-")
        }
        assert set(signatures) == {0, *map(subset_by_term.get, doc_terms)}
        for subset_id, signature in signatures.items():
            subset_terms = frozenset(
                term for term in doc_terms if subset_id in (0, subset_by_term[term])
            )
            signature_key_pairs.add((signature, (subset_id, subset_terms)))
    assert (
        len(signature_key_pairs)
        == len(dict(signature_key_pairs))
        == len({key for _, key in signature_key_pairs})
    )


def test_similarity_ignores_order_and_noise_and_decreases_with_edits(spark):
    corpus = documents(spark, [(seed, generate_text(300, seed)) for seed in range(200)])
    lexicon = build_lexicon(corpus)
    original = generate_words(300, seed=0)
    variants = [
        [word.upper() for word in reversed(original)] + ["unseen"],
        original[:-6],
        original[:225] + generate_words(75, seed=1),
        generate_words(300, seed=2),
    ]
    original_fp, *variant_fps = collect_fingerprints(
        spark, [" ".join(words) for words in (original, *variants)], lexicon
    )
    same, trimmed, edited, unrelated = (
        spark.range(1)
        .select(
            *(
                fingerprint_similarity(F.lit(original_fp), F.lit(variant_fp))
                for variant_fp in variant_fps
            )
        )
        .first()
    )
    assert 1 == same > trimmed > edited > 0.1 > unrelated

    plan = (
        compute_fingerprints(corpus, lexicon)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|InArrow", plan)


def test_texts_without_lexicon_terms_match_only_exact_duplicates(spark):
    lexicon = build_lexicon(documents(spark, []))
    null, empty, original, duplicate, other = collect_fingerprints(
        spark, [None, "", "a b", "a b", "c"], lexicon
    )
    assert (
        null == empty and original == duplicate and len({empty, original, other}) == 3
    )
    assert collect_fingerprints(spark, [], lexicon) == []


def test_edge_case_rows_get_one_fingerprint_per_id(spark):
    docs = documents(spark, make_edge_case_rows())
    fingerprints_df = compute_fingerprints(docs, build_lexicon(docs)).where(
        "fingerprint IS NOT NULL"
    )
    assert count_by_columns(fingerprints_df, "doc_id") == Counter(
        {(row[0],) for row in make_edge_case_rows()}
    )

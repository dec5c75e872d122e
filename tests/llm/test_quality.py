"""Test quality metrics against a brute-force implementation, and verdicts against labels and corrupted prose."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from ringtally.llm import queries
from ringtally.llm.quality import (
    assess_quality,
    filter_quality,
    fit_references,
    jensen_shannon,
)
from tests.llm.support import (
    as_multiset,
    documents,
    make_edge_case_documents,
    generate_prose,
    table_rows,
    with_conflicting_columns,
)
from tests.support.tables import get_physical_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_metrics(text: str | None) -> tuple:
    split_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = split_words(text or "")
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(
        documents(
            spark, [(doc_id, generate_prose(doc_id, 300)) for doc_id in range(40)]
        )
    )


def test_base_metrics_match_brute_force(spark, references):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("abA#|é😀   \n\n\t", k=rng.randrange(400)))
        for _ in range(200)
    ]
    boundary_texts = [
        f"{generate_prose(1, 15)} {generate_prose(2, n_unique)} {generate_prose(1, 15)}"
        for n_unique in (29, 30)
    ]
    rows = make_edge_case_documents(
        *random_texts,
        *boundary_texts,
        "a a a",
        "a a a a",
        "one two " * 50_000,
        generate_prose(3, 200_000, 10**6),
    )
    assessed_df = assess_quality(
        with_conflicting_columns(documents(spark, rows)), references
    )
    assert as_multiset(assessed_df.select(BASE_COLUMNS)) == as_multiset(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in rows
    )
    assert not re.search("Exchange|EvalPython|Arrow", get_physical_plan(assessed_df))


@pytest.mark.parametrize(
    "shares",
    [([1, 0], [0, 1]), ([0.5, 0.5], [0.5, 0.5]), ([0.7, 0.3, 0], [0.1, 0.4, 0.5])],
)
def test_jensen_shannon_distance_matches_entropy_formula(spark, shares):
    def entropy(probabilities):
        return -sum(p * np.log2(p) for p in probabilities if p)

    expected = np.sqrt(
        entropy(np.mean(shares, axis=0))
        - np.mean([entropy(probabilities) for probabilities in shares])
    )
    distance = jensen_shannon(
        *(lit(np.array(probabilities, float)) for probabilities in shares)
    )
    assert spark.range(1).select(distance).first()[0] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("lang", "kept"), [("en", [0, 1]), (None, [0, 1]), ("unknown", [0, 1, 4])]
)
def test_rejects_corrupted_prose_when_reference_exists(spark, references, lang, kept):
    # The corrupted texts are synthetic test data.
    text = generate_prose(100, 600)
    keywords = " ".join(
        word for word in generate_prose(101, 2000).split() if len(word) > 5
    )
    corrupted_texts = [
        text.upper(),
        text.replace(" ", " ## "),
        keywords,
        re.sub("[klm]", "7", text),
    ]
    texts = [text, generate_prose(102, 50), *corrupted_texts, "too short"]
    docs_df = with_conflicting_columns(documents(spark, list(enumerate(texts)), lang))
    filtered_df = filter_quality(docs_df, references)
    assert filtered_df.columns == docs_df.columns
    assert as_multiset(filtered_df) == as_multiset(
        docs_df.filter(col("doc_id").isin(kept))
    )


@pytest.mark.parametrize("lang", ["en", None])
def test_rejects_short_keyword_lists_and_keeps_short_prose(spark, references, lang):
    # Synthetic test data: keyword lists, and two languages whose common words make up only a fifth of their prose.
    shares = references[0].word_shares
    english_ref = references[0]._replace(
        word_shares=[0.21 * share / sum(shares) for share in shares]
    )
    other_ref = english_ref._replace(
        language="other", common_words=[f"{word}x" for word in english_ref.common_words]
    )
    keywords = [
        word
        for word in generate_prose(101, 2000).lower().replace(".", "").split()
        if len(word) > 5
    ]
    keyword_rows = [(-length, " ".join(keywords[:length])) for length in (50, 100, 150)]
    clean_rows = [
        (seed, generate_prose(seed, (50, 100, 150)[seed % 3]))
        for seed in range(200, 260)
    ]
    filtered_df = filter_quality(
        documents(spark, keyword_rows + clean_rows, lang), [english_ref, other_ref]
    )
    assert as_multiset(filtered_df.select("doc_id", "text")) == as_multiset(clean_rows)


@pytest.mark.parametrize("tag", ["concat('rare', doc_id)", "cast(null as string)"])
def test_falls_back_to_corpus_reference_when_no_language_has_enough_documents(
    spark, tag
):
    # Synthetic test data: prose in a caseless script, all-caps text and symbol noise.
    text = generate_prose(100, 600)
    caseless_text = text.lower().translate(
        {ord("a") + offset: 0x05D0 + offset for offset in range(26)}
    )
    clean_rows = [(doc_id, generate_prose(doc_id, 300)) for doc_id in range(12)] + [
        (12, caseless_text)
    ]
    corrupted_rows = [(13, text.upper()), (14, text.replace(" ", " ## "))]
    docs_df = documents(spark, clean_rows + corrupted_rows).withColumn(
        "lang", expr(tag)
    )
    assert as_multiset(
        filter_quality(docs_df, fit_references(docs_df)).select("doc_id", "text")
    ) == as_multiset(clean_rows)


def test_references_require_enough_documents_and_are_robust_to_outliers(
    spark, references
):
    rows = [(doc_id, generate_prose(doc_id, 300)) for doc_id in range(40)] + [
        (50, "buy now " * 5000)
    ] * 20
    rows += [(doc_id, generate_prose(doc_id, 300).upper()) for doc_id in range(60, 64)]
    docs_df = (
        documents(spark, rows)
        .union(documents(spark, rows[:9], "rare"))
        .union(documents(spark, rows, None))
    )
    english_ref, fallback_ref = fit_references(with_conflicting_columns(docs_df))
    assert (fallback_ref.language, fallback_ref.common_words) == (None, [])
    assert fallback_ref.class_shares == pytest.approx(
        references[0].class_shares, abs=0.003
    )
    assert english_ref.language == "en"
    assert english_ref.class_shares == pytest.approx(
        references[0].class_shares, abs=0.003
    )
    assert (
        english_ref.common_words[:2] == references[0].common_words[:2] == ["the", "of"]
    )


def test_sample_verdicts_match_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row
        for row in queries.run_quality_verdicts(spark, sample_dir).collect()
    }
    for row in table_rows(sample_dir, "documents"):
        assert verdicts[row["doc_id"]][1:7] == compute_reference_metrics(row["text"])
    labeled_verdicts = [
        (verdicts[label["doc_id"]], label["quality"])
        for label in table_rows(sample_dir, "labels")
    ]
    assert not any(
        verdict.kept for verdict, _ in labeled_verdicts if verdict.base_failed
    )
    assert (
        np.mean(
            [
                verdict.kept == is_good
                for verdict, is_good in labeled_verdicts
                if not verdict.base_failed
            ]
        )
        > 0.99
    )

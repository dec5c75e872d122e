"""Filter out documents whose character or common-word distributions are atypical for their language.

Each document is compared with its language's reference profile by Jensen-Shannon distance on two histograms: character
classes, and frequencies of the language's most common words. Menus, keyword lists, all-caps text and symbol noise
deviate on at least one of them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log2,
    posexplode_outer,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from ringtally.functions.numbers import sum_columns
from ringtally.llm.arrays import let, total
from ringtally.llm.corpus import WORD_PATTERN, row_struct, sanitised_text, words
from ringtally.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
# A character belongs to the first class it matches: lowercase, uppercase, other letters, digits, symbols, punctuation.
# Whitespace and unmatched characters form two additional classes.
_CHAR_CLASSES = (
    r"\p{Ll}",
    r"\p{Lu}",
    r"[\p{L}\p{M}]",
    r"\p{N}",
    SYMBOL_PATTERN,
    r"\p{P}",
)
_WORD_CLASS = len(_CHAR_CLASSES) + 2
_SHARE_BINS = 1000


class ReferenceProfile(NamedTuple):
    """Expected distributions for prose in one language. The corpus-wide profile has no `language` and no words."""

    language: str | None
    class_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    The base rules reject texts with fewer than `min_words` words, or more than `max_repeat_percent` of their words in
    repeated n-grams. The distance thresholds apply to very long texts. Short texts have more sampling noise, so for
    n words the effective threshold is sqrt(distance**2 + slack / n).

    That tolerance alone would accept a short text with no common words. A text therefore also fails if its common-word
    share is under `min_common_ratio` times the reference share and more than `common_spreads` standard errors below it.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    class_distance: float = 0.15
    class_slack: float = 4.0
    word_distance: float = 0.3
    word_slack: float = 4.5
    min_common_ratio: float = 0.05
    common_spreads: float = 3.0


def _count_char_classes(text: Column, non_whitespace: Column) -> Column:
    """Count characters per class. Each class is counted by removing it, so later patterns scan less text."""

    def count_classes(remaining: Column, patterns: Sequence[str]) -> Column:
        if not patterns:
            return array(length(remaining))
        return let(
            regexp_replace(remaining, f"{patterns[0]}+", ""),
            lambda stripped: concat(
                array(length(remaining) - length(stripped)),
                count_classes(stripped, patterns[1:]),
            ),
        )

    return concat(
        array(length(text) - length(non_whitespace)),
        count_classes(non_whitespace, _CHAR_CLASSES),
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda arr: size(arr) - size(array_distinct(arr)))


def _find_duplicates(
    items: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the items that equal an adjacent item after sorting. An item matching both neighbours appears twice."""

    def match_adjacent(sorted_items: Column) -> Column:
        next_items = F.slice(sorted_items, 2, size(sorted_items))
        pairs = zip_with(
            sorted_items, next_items, lambda a, b: when(are_equal(a, b), array(a, b))
        )
        return flatten(F.filter(pairs, isnotnull))

    return let(sort_array(items), match_adjacent)


def _count_repeated_words(tokens: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as packed longs, with a hash in the upper 32 bits and the start index in the lower 32.
    Only those with matching hashes are then compared as text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [
            tokens[start],
            *(tokens[start + offset] for offset in range(1, ngram_size)),
        ]

    def pack(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), 32) + start

    def unpack(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("phrase"), start.alias("start")
        )

    keys = transform(sequence(lit(0), size(tokens) - ngram_size), pack)
    candidates = array_distinct(
        _find_duplicates(keys, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0)
    )
    repeated = _find_duplicates(
        transform(candidates, unpack), lambda a, b: a.phrase == b.phrase
    )
    positions = transform(
        repeated, lambda ngram: sequence(ngram.start, ngram.start + (ngram_size - 1))
    )
    return when(
        size(tokens) > ngram_size, size(array_distinct(flatten(positions)))
    ).otherwise(0)


def jensen_shannon(first: Column, second: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays: 0 if identical, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    return sqrt(
        greatest(
            total(zip_with(first, second, lambda p, q: kl_term(p, q) + kl_term(q, p)))
            / 2,
            lit(0.0),
        )
    )


def _with_text_features(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Select the passthrough columns plus `lang`, `text`, `tokens` and `class_counts`.

    The single-element explodes stop Spark from recomputing the expressions at every use.
    """
    df = docs.select(
        *passthrough_cols,
        col("lang").cast("string").alias("lang"),
        sanitised_text().alias("text"),
    )
    df = df.withColumn("tokens", explode(array(words(col("text")))))
    counts = let(
        array_join("tokens", ""),
        lambda non_whitespace: _count_char_classes(col("text"), non_whitespace),
    )
    return df.withColumn("class_counts", explode(array(counts)))


def _compute_histograms(
    docs: DataFrame, min_words: int, min_distinct_ratio: float, max_word_length: int
) -> DataFrame:
    """Aggregate occurrences (`count`) and their documents' word counts (`n_words`) by `lang`, `class` and `value`.

    For a character class, the value is its share of a document in thousandths. One extra class holds the short words.
    """
    is_diverse = size(array_distinct("tokens")) >= min_distinct_ratio * size("tokens")
    eligible_docs = _with_text_features(docs).filter(
        (size("tokens") >= max(min_words, 1)) & is_diverse
    )
    share_bins = let(
        length("text"),
        lambda n: transform("class_counts", lambda c: F.round(c / n * _SHARE_BINS)),
    )
    short_words = F.filter(
        "tokens",
        lambda word: col("lang").isNotNull() & (length(word) <= max_word_length),
    )
    values = concat(
        share_bins.cast("array<int>").cast("array<string>"), short_words
    ).alias("values")
    return (
        eligible_docs.select("lang", size("tokens").alias("n_words"), values)
        .select("lang", "n_words", posexplode_outer("values").alias("at", "value"))
        .groupBy("lang", least("at", lit(_WORD_CLASS)).alias("class"), "value")
        .agg(F.count("*").alias("count"), F.sum("n_words").alias("n_words"))
    )


def _median_class_shares(value_counts: DataFrame) -> DataFrame:
    """Return `documents`, `n_words` and each class's median share, to the nearest thousandth, per `lang`.

    The row with a null `lang` aggregates all documents.
    """
    shares = value_counts.filter(col("class") < _WORD_CLASS).withColumn(
        "step", col("value").try_cast("int")
    )
    lang_rollup = explode(array_distinct(array("lang", lit(None))))
    shares = shares.withColumnRenamed("count", "documents").withColumn(
        "lang", lang_rollup
    )
    histogram = shares.groupBy("lang", "class", "step").agg(
        *sum_columns("documents", "n_words")
    )
    window = Window.partitionBy("lang", "class")
    is_upper_half = 2 * F.sum("documents").over(window.orderBy("step")) >= F.sum(
        "documents"
    ).over(window)
    medians = (
        histogram.withColumn("upper_step", when(is_upper_half, col("step")))
        .groupBy("lang", "class")
        .agg(F.min("upper_step").alias("step"), *sum_columns("documents", "n_words"))
    )
    medians_by_class = sort_array(collect_list(struct("class", "step")))["step"]
    return medians.groupBy("lang", "documents", "n_words").agg(
        medians_by_class.alias("steps")
    )


def fit_references(
    docs: DataFrame,
    n_common_words: int = 20,
    max_word_length: int = 6,
    min_words: int = 50,
    min_distinct_ratio: float = 0.3,
    min_documents: int = 10,
    max_languages: int = 500,
) -> list[ReferenceProfile]:
    """Fit a reference profile for each `lang` from its eligible documents in a single scan.

    Eligible documents have at least `min_words` words and a distinct-word ratio of at least `min_distinct_ratio`, so
    highly repetitive text cannot skew a profile. Class shares are medians. This makes it safe to fit on the same corpus
    that will be filtered. The common words approximate function words: they are the most frequent words of up to
    `max_word_length` characters.

    A language needs `min_documents` eligible documents, and null does not count as a language. Profiles are embedded in
    the query plan, so exceeding `max_languages` raises an error. If there are at least `min_documents` eligible
    documents overall, the last profile has no language and holds their corpus-wide class shares.
    """
    histograms = materialize(
        _compute_histograms(docs, min_words, min_distinct_ratio, max_word_length)
    )
    medians = _median_class_shares(histograms)
    eligible = medians.filter(col("documents") >= min_documents)
    language_rows = eligible.orderBy(asc_nulls_last("lang")).take(max_languages + 1)
    languages = [row.lang for row in language_rows if row.lang is not None]
    if len(languages) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")

    word_counts = histograms.filter(
        (col("class") == _WORD_CLASS) & col("lang").isin(languages)
    )
    ranked = word_counts.withColumn(
        "rank",
        row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "value")),
    )
    counts_by_lang = {row.lang: {} for row in language_rows}
    for row in sorted(
        ranked.filter(col("rank") <= n_common_words).collect(), key=lambda row: row.rank
    ):
        counts_by_lang[row.lang][row.value] = row["count"]
    return [
        ReferenceProfile(
            row.lang,
            [median / (sum(row.steps) or 1) for median in row.steps],
            list(counts_by_lang[row.lang]),
            [count / row.n_words for count in counts_by_lang[row.lang].values()],
        )
        for row in language_rows
    ]


def _lacks_common_words(
    share: Column, expected: Column, thresholds: QualityThresholds
) -> Column:
    """Check whether the common-word share is very low, beyond sampling noise for the number of `tokens`."""
    std_error = sqrt(greatest(expected * (1 - expected), lit(0.0)) / size("tokens"))
    return (share < thresholds.min_common_ratio * expected) & (
        share < expected - thresholds.common_spreads * std_error
    )


def _language_distances(
    references: Sequence[ReferenceProfile], thresholds: QualityThresholds
) -> Column:
    """Compute `lacks_words`, `word_distance` and `class_distance` against the profile for `lang`.

    A null `lang` uses the profile with the smallest word distance, preferring those for which `lacks_words` is false.
    """
    if not references:
        return lit(None).cast(
            "struct<lacks_words: boolean, word_distance: double, class_distance: double>"
        )
    profiles = array(*(struct(*map(lit, reference)) for reference in references)).cast(
        "array<struct<language: string, class_shares: array<double>, words: array<string>, shares: array<double>>>"
    )
    applicable = F.filter(
        profiles,
        lambda reference: col("lang").isNull() | (reference.language == col("lang")),
    )
    vocabulary = sorted(
        {word for reference in references for word in reference.common_words}
    )
    class_shares = let(
        length("text"), lambda n: transform("class_counts", lambda count: count / n)
    )

    def append_remainder(shares: Column) -> Column:
        return let(
            shares, lambda arr: array_append(arr, greatest(1 - total(arr), lit(0.0)))
        )

    def find_nearest(common_tokens: Column) -> Column:
        def word_share(word: Column) -> Column:
            return (
                size(common_tokens) - size(array_remove(common_tokens, word))
            ) / size("tokens")

        def compute_distances(reference: Column, shares: Column) -> Column:
            lacks_words = _lacks_common_words(
                total(shares), total(reference.shares), thresholds
            ).alias("lacks_words")
            word_distance = jensen_shannon(
                append_remainder(shares), append_remainder(reference.shares)
            )
            class_distance = jensen_shannon(class_shares, reference.class_shares)
            return struct(
                lacks_words,
                word_distance.alias("word_distance"),
                class_distance.alias("class_distance"),
            )

        def compare(reference: Column) -> Column:
            return let(
                transform(reference.words, word_share),
                lambda shares: compute_distances(reference, shares),
            )

        return array_min(transform(applicable, compare))

    return let(F.filter("tokens", lambda word: word.isin(vocabulary)), find_nearest)


def _corpus_distances(reference: ReferenceProfile) -> Column:
    """Like `_language_distances`, but using character classes only.

    Caseless letters count as lowercase so that documents in rare scripts can pass.
    """

    def merge_caseless(shares: Column) -> Column:
        return concat(
            array(shares[0], shares[1] + shares[3], shares[2]),
            F.slice(shares, 5, _WORD_CLASS),
        )

    doc_shares = let(
        length("text"),
        lambda n: transform(
            merge_caseless(col("class_counts")), lambda count: count / n
        ),
    )
    class_distance = jensen_shannon(
        doc_shares, merge_caseless(lit(reference.class_shares))
    ).alias("class_distance")
    return struct(
        lit(False).alias("lacks_words"),
        lit(None).cast("double").alias("word_distance"),
        class_distance,
    )


def _distances(
    references: Sequence[ReferenceProfile], thresholds: QualityThresholds
) -> Column:
    """Compute distances to the language's profile, falling back to the corpus-wide profile if none applies."""
    language_profiles = [
        reference for reference in references if reference.language is not None
    ]
    fallbacks = [
        _corpus_distances(reference)
        for reference in references
        if reference.language is None
    ]
    return coalesce(_language_distances(language_profiles, thresholds), *fallbacks)


def _assess(
    docs: DataFrame,
    passthrough_col: Column,
    references: Sequence[ReferenceProfile],
    thresholds: QualityThresholds,
) -> DataFrame:
    tokens = col("tokens")
    text = col("text")
    counts = col("class_counts")
    metrics = {
        "n_words": size(tokens),
        "word_chars": length(text) - counts[0],
        "n_symbols": counts[1 + _CHAR_CLASSES.index(SYMBOL_PATTERN)],
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(tokens),
    }
    distances = when(
        size(tokens) >= max(thresholds.min_words, 1), _distances(references, thresholds)
    ).alias("distances")
    metrics_struct = struct(
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        distances,
    )
    metrics_df = _with_text_features(docs, passthrough_col.alias("carried")).select(
        "carried", inline(array(metrics_struct))
    )

    n_words = col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )

    def exceeds_threshold(name: str, threshold: float, slack: float) -> Column:
        return col("distances")[name] > sqrt(
            threshold**2 + try_divide(lit(slack), n_words)
        )

    class_failed = exceeds_threshold(
        "class_distance", thresholds.class_distance, thresholds.class_slack
    )
    word_failed = exceeds_threshold(
        "word_distance", thresholds.word_distance, thresholds.word_slack
    ) | col("distances.lacks_words")
    passed = ~base_failed & ~coalesce(class_failed | word_failed, lit(False))
    flags = base_failed.alias("base_failed"), passed.alias("kept")
    return metrics_df.select(
        "carried",
        *metrics,
        *flags,
        "distances.word_distance",
        "distances.class_distance",
    )


def assess_quality(
    docs: DataFrame,
    references: Sequence[ReferenceProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and pass/fail flags over each document's full text, without a shuffle.

    Returns `doc_id`, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a word and duplicate an
    earlier line), `n_repeat_words` (words in trigrams that occur more than once), `base_failed`, `kept`,
    `word_distance` and `class_distance`.

    Null and empty texts have no words and fail. A language without a profile is compared with the corpus-wide character
    classes; its common words are unknown, so its `word_distance` is null. Both distances are null if the text is too
    short or no profile applies. A null `lang` uses the nearest profile, but an incorrect `lang` can cause a rejection.
    Each input row produces one output row, including duplicates and rows with a null id; other columns are ignored.
    """
    return _assess(docs, col("doc_id"), references, thresholds).withColumnRenamed(
        "carried", "doc_id"
    )


def filter_quality(
    docs: DataFrame,
    references: Sequence[ReferenceProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns unchanged."""
    return (
        _assess(docs, row_struct(), references, thresholds)
        .filter("kept")
        .select("carried.*")
    )

"""Test near-duplicate groups against brute-force pairwise comparison, and verify the Hamming join's guarantees."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ringtally.llm import hamming, minhash, queries, skew
from ringtally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_multiset,
    query_corpus,
    documents,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_same_rows, group_rows


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"new{rng.random()}"], [words[index], "also"]]
        )
    return " ".join(words)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_groups_match_brute_force_on_edge_cases(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    base_text = generate_prose(1, 128)
    long_text = generate_prose(2, 40_000)
    texts = [apply_random_edits(base_text, rng.randrange(14), rng) for _ in range(250)]
    texts += [
        make_numbered_words("chain", step * 9, step * 9 + 100) for step in range(40)
    ]
    texts += [
        make_numbered_words(f"edge{num_words}-", 0, stop)
        for num_words in (80, 81, 82)
        for stop in (num_words, 101)
    ]
    texts += [
        f"{generate_prose(3, 100)} {generate_prose(10 + i, 25)}" for i in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b a b",
        "b a b",
        long_text,
        apply_random_edits(long_text, 500, rng),
    ]
    rng.shuffle(texts)
    data_dir = write_corpus(
        tmp_path,
        documents=[{"doc_id": i - 9, "text": text} for i, text in enumerate(texts)],
    )
    # Use tiny blocks and disable broadcasting so this small table exercises the large-table code path.
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    groups = near_duplicate_groups(
        queries.read_corpus_table(spark, data_dir),
        SimilarityConfig(2, block_bytes=8_000),
    )
    assert_same_rows(
        groups, query_corpus(data_dir, queries.specification("near_duplicate_groups"))
    )


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    expected = query_corpus(sample_dir, queries.specification("near_duplicate_groups"))
    assert_same_rows(queries.run_near_duplicate_groups(spark, sample_dir), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(1, 200)
    expected_rows = [
        (1, text),
        (3, apply_random_edits(text, 9, random.Random(1))),
        (4, None),
        (5, None),
        (6, "a"),
        (None, text),
        (None, ""),
    ]
    duplicate_rows = [(1, text), (2, f"{text} More."), (6, "b"), (7, text.upper())]
    actual = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    )
    assert as_multiset(actual) == as_multiset(
        with_conflicting_columns(documents(spark, expected_rows))
    )


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_guaranteed_distance_share_candidate_group(
    spark, chunk_errors
):
    rng, rows = np.random.default_rng(1), []
    for pair_id in range(64):
        base_signature = rng.integers(0, 256, (16, 8), np.uint8)
        # Worst case: all chunks but one exceed the error tolerance by exactly one.
        errors = np.tile(np.arange(8) <= chunk_errors, (16, 1))
        errors[pair_id % 16, 0] = False
        assert errors.sum() == hamming.guaranteed_distance(
            minhash.SYMBOLS, chunk_errors
        )
        signatures = (base_signature, base_signature ^ rng.permuted(errors, axis=1))
        rows += [
            (2 * pair_id + side, symbols.view("<i8").ravel().tolist())
            for side, symbols in enumerate(signatures)
        ]
    actual = hamming.build_candidate_groups(
        spark.createDataFrame(rows, "node long, signature array<long>"), chunk_errors
    )
    assert as_multiset(actual) == as_multiset(
        (node - node % 2, node) for node, _ in rows
    )


def test_tiles_are_bounded_and_cover_each_probe_member_pair_once(spark):
    members = spark.range(300).select(lit(0).alias("leader"), col("id").alias("node"))
    pair_counts = Counter()
    for tile in group_rows(
        hamming.assign_tiles(members, col("node") < 50, lit(1), block_weight=20), "tile"
    ).values():
        assert len(tile) < 80
        is_single_block = len({row["block"] for row in tile}) == 1
        pairs = (
            pair
            for pair in combinations(tile, 2)
            if is_single_block or pair[0]["block"] != pair[1]["block"]
        )
        pair_counts.update(tuple(sorted(row["node"] for row in pair)) for pair in pairs)
    assert pair_counts == Counter(
        pair for pair in combinations(range(300), 2) if pair[0] < 50
    )


@given(st.sets(st.binary(max_size=1)), st.sets(st.binary(max_size=1)))
def test_bitmap_distance_is_lower_bound_on_symmetric_difference(left, right):
    bitmaps = [
        np.frombuffer(minhash.parity_bitmap(minhash.hash_shingles(shingles)), np.uint8)
        for shingles in (left, right)
    ]
    width = min(map(len, bitmaps))
    difference = np.bitwise_xor.reduce(np.concatenate(bitmaps).reshape(-1, width))
    assert np.bitwise_count(difference).sum() <= len(left ^ right)

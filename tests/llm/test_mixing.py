"""Test source mixing against a reference implementation that iteratively redistributes excess allocation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ringtally.llm import queries
from ringtally.llm.mixing import mix_sources, plan_copies, repetition_rates, word_count
from tests.llm.support import (
    as_multiset,
    make_edge_case_documents,
    with_conflicting_columns,
    write_corpus,
)


def compute_reference_allocation(
    sizes: dict, weights: dict, share: float, max_repeats: float
) -> dict:
    capped, uncapped = {}, {source for source in sizes if weights[source]}
    while True:
        remaining_budget, total_weight = share * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[source] for source in uncapped)
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if targets[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | capped | targets
        capped, uncapped = capped | newly_capped, uncapped - set(newly_capped)


@pytest.mark.parametrize("share", [0.1, 1.5, 5])
def test_targets_match_reference_allocation(spark, share):
    rng = random.Random(share)
    rows = [
        (f"s{i}", rng.choice([0, 7, 7, 900, 50_000]), rng.choice([None, 0, 1, 2, 5]))
        for i in range(300)
    ]
    rates = repetition_rates(
        spark.createDataFrame(rows, "source string, source_size long, weight int"),
        share,
        2,
    )
    expected = compute_reference_allocation(
        {row[0]: row[1] for row in rows}, {row[0]: row[2] for row in rows}, share, 2
    )
    assert dict(rates.select("source", "target").collect()) == pytest.approx(expected)


def test_mix_approximates_targets_and_repeats_documents_evenly(spark, tmp_path):
    rng = random.Random(1)
    source_names = ["", "B", "a", "src10", "src2", "é", "\uffff", "😀", None]
    texts = [text for _, text in make_edge_case_documents()[:14]] + [
        "word " * rng.randrange(1, 20) for _ in range(20_000)
    ]
    sources = rng.choices(source_names, [6, 1, 1, 1, 9, 1, 1, 1, 2], k=len(texts))
    rows = [
        {"doc_id": doc_id, "text": text, "source": sources[doc_id]}
        for doc_id, text in enumerate(texts)
    ]
    rows.append({"doc_id": -1, "text": None, "source": "wordless"})
    actual = queries.run_source_mix(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()

    doc_sizes = {
        row["doc_id"]: len((row["text"] or "").encode().split()) for row in rows
    }
    sorted_sources = [*sorted({row["source"] for row in rows} - {None}), None]
    source_sizes = {
        source: sum(doc_sizes[row["doc_id"]] for row in rows if row["source"] == source)
        for source in sorted_sources
    }
    targets = compute_reference_allocation(
        source_sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    sampled_sizes = Counter()
    for row in actual:
        assert (row.size, row.source_size) == (
            doc_sizes[row.doc_id],
            source_sizes[row.source],
        )
        assert math.isclose(row.target, targets[row.source])
        rate = row.target / (row.source_size or 1)
        assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 2
        sampled_sizes[row.source] += row.taken
    assert len(actual) == len(rows)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.06)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    rows = [
        (doc_id, text, "ab"[len(text or "") % 2])
        for doc_id, text in make_edge_case_documents(*["a few words"] * 60)
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )
    rates = spark.createDataFrame(
        [("a", 0.5), ("b", 2.5)], "source string, rate double"
    )
    planned = [
        tuple(entry.row)
        for entry in plan_copies(docs, rates).collect()
        for _ in range(entry.copies)
    ]
    mixed = mix_sources(docs.repartition(3), rates)
    assert mixed.columns == docs.columns
    assert (
        as_multiset(mixed)
        == as_multiset(planned)
        != as_multiset(mix_sources(docs, rates, seed=1))
    )
    assert mix_sources(docs, rates.limit(0)).isEmpty()
    assert queries.standard_rates(docs, word_count()).agg(F.max("rate")).first()[0] == 2

"""End-to-end pipeline tests, plus every query on empty tables. The credential is synthetic test data."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import corpus_pipeline
from ringtally.llm import queries
from ringtally.llm.__main__ import main
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import get_data_file_mtimes, records, to_sorted_tuples


def test_pipeline_applies_all_stages_and_skips_them_on_rerun(
    spark, tmp_path, output_dir
):
    texts = {doc_id: generate_prose(doc_id, 150) for doc_id in range(30)} | {
        30: generate_prose(30, 20_000)
    }
    texts[31] = f"{generate_prose(31, 150)} password: made-up-for-test"
    rejected_texts = [
        texts[0],
        f"{texts[1]} Read more.",
        generate_prose(40, 150).upper(),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *texts.items(),
        (2, texts[2]),
        (None, generate_prose(50, 150)),
        *enumerate(rejected_texts, 100),
    ]
    rows = [
        (
            n,
            text,
            "en" if n else None,
            [None, "a", "b"][(n or 0) % 3],
            text and len(text) or 0,
        )
        for n, text in rows
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    with_conflicting_columns(docs_df).write.parquet(f"{tmp_path}/documents.parquet")

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)
    stage_dirs = (
        next(Path(output_dir).glob(f"{name}-*"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    filtered_df, deduplicated_df, redacted_df, mixed_df = stage_dfs = [
        spark.read.parquet(str(path)) for path in stage_dirs
    ]
    assert all(
        df.dtypes == with_conflicting_columns(docs_df).dtypes for df in stage_dfs
    )
    assert [doc_id for (doc_id,) in to_sorted_tuples(filtered_df, "doc_id")] == [
        None,
        *sorted([*texts, 2, 100, 101]),
    ]
    assert [doc_id for (doc_id,) in to_sorted_tuples(deduplicated_df, "doc_id")] == [
        None,
        *texts,
    ]
    (changed,) = records(redacted_df.exceptAll(deduplicated_df))
    assert (changed["text"], changed["n_chars"]) == (
        f"{generate_prose(31, 150)} [REDACTED]",
        len(changed["text"]),
    )
    assert (
        redacted_df.count() == deduplicated_df.count() < mixed_df.count()
        and mixed_df.subtract(redacted_df).isEmpty()
    )
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in to_sorted_tuples(mixed_df, "doc_id", "text")
    ]
    assert to_sorted_tuples(encoded_df, "doc_id", "decoded_sha256") == digests

    mtimes_before = get_data_file_mtimes(output_dir)
    assert corpus_pipeline.run(spark, str(tmp_path), output_dir).count() == len(digests)
    assert get_data_file_mtimes(output_dir) == mtimes_before


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    jobs = [corpus_pipeline.run, *queries.get_queries_by_name().values()]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(lambda job: job(spark, data_dir).collect(), jobs))
            == [[]] * 11
        )


def test_cli_writes_query_result(spark, tmp_path, output_dir):
    data_dir = write_corpus(tmp_path, documents=[{"doc_id": 1, "text": "one two"}])
    main(["token_counts", "--input", data_dir, "--output", output_dir])
    assert to_sorted_tuples(spark.read.parquet(output_dir), "doc_id", "n_tokens") == [
        (1, 2)
    ]

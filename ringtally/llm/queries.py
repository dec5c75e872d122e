"""Queries that run each operator on a folder of tables with production settings and summarise the result per row."""

from collections.abc import Callable
from datetime import datetime
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    transform,
)

from ringtally.llm import (
    archive_reader,
    archive_writer,
    byte_bpe,
    graph_search,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    token_counts,
    token_files,
    toxicity,
)
from ringtally.scratch import materialize, create_temp_folder

TOXIC_SCORE = 0.3
COUNTING_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
BYTE_RANKS = "byte_bpe_50k.tiktoken"
STORE_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return this module's queries, keyed by function name without the `run_` prefix."""
    return {
        name.removeprefix("run_"): query
        for name, query in globals().items()
        if name.startswith("run_")
    }


def specification(name: str) -> str:
    """Return the unoptimised DuckDB reference SQL for `run_<name>`. Only tests execute it."""
    return (files("ringtally.llm") / "sql" / f"{name}.sql").read_text("utf-8")


def run_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read them back and return a summary of each page's record."""
    archive_dir = create_temp_folder(spark)
    # The table has no capture timestamps, so use the epoch as a placeholder.
    archive_writer.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, datetime(1970, 1, 1)
    )
    records = archive_reader.read_records(
        archive_reader.read_index(archive_reader.list_members(spark, archive_dir))
    )
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    summaries = records.withColumns(payload_cols).select(
        col("page_id").cast("long"),
        *payload_cols,
        "record_type",
        "record_id",
        "refers_to",
    )
    return archive_reader.resolve_revisits(summaries, "page_id", *payload_cols).select(
        "page_id",
        *(coalesce(col("revisited")[name], name).alias(name) for name in payload_cols),
        "record_type",
        col("revisited.page_id").alias("refers_to"),
    )


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of the 25% holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    scores = toxicity.score_documents(
        docs, toxicity.fit_model(docs, labels.filter(~held_out))
    )
    predicted = (col("score") >= TOXIC_SCORE).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def run_secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find secrets in every document. Reusing `ledger_dir` makes later runs incremental."""
    ledger = secret_scan.Ledger(
        spark, ledger_dir or f"{create_temp_folder(spark)}/ledger"
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(read_corpus_table(spark, data_dir), ledger).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their word bigrams."""
    config = near_duplicates.SimilarityConfig(shingle_words=2)
    return near_duplicates.near_duplicate_groups(
        read_corpus_table(spark, data_dir), config
    )


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of every 50th vector, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return graph_search.search(
        graph_search.build_index(embeddings),
        embeddings.filter("vec_id % 50 = 0"),
        nearest=5,
    )


def standard_rates(docs: DataFrame, size: Column) -> DataFrame:
    """Return the repetition rates for the standard mix.

    Source weights cycle through 5, 2 and 1, the budget is 150% of the corpus, and each source is capped at 2x its size.
    """
    weighted = mixing.assign_cyclic_weights(mixing.source_sizes(docs, size), (5, 2, 1))
    return mixing.repetition_rates(weighted, budget_share=1.5, max_repeats=2)


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    docs = read_corpus_table(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    plan = mixing.plan_copies(doc_sizes, standard_rates(doc_sizes, col("size")))
    sampled_words = (col("row.size") * col("copies")).alias("taken")
    return plan.select(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
    )


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context length."""
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir), COUNTING_MODEL
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def run_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and pass/fail flags per document, using reference profiles fitted on the same corpus."""
    docs = read_corpus_table(spark, data_dir)
    return quality.assess_quality(docs, quality.fit_references(docs))


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode each document to byte-level BPE `ids`, with SHA-256 digests of the ids and the decoded bytes."""
    return byte_bpe.encode_documents(docs, BYTE_RANKS, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def run_byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return encode_with_digests(read_corpus_table(spark, data_dir)).drop("ids")


def run_token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and return a summary of each document."""
    token_dir = create_temp_folder(spark)
    token_files.write_token_files(
        read_corpus_table(spark, data_dir), token_dir, STORE_TOKENIZER, END_ID
    )
    stored_docs = token_files.read_token_documents(
        token_files.read_token_index(spark, token_dir)
    )
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )

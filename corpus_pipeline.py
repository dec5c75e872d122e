"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage processes the full output of the previous stage. All stages except the last preserve their input columns,
including any extra columns regardless of name. Empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ringtally import filesystem
from ringtally.llm import mixing, near_duplicates, quality, queries, secret_scan
from ringtally.scratch import create_temp_folder
from ringtally.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive or atypical of prose in their language.

    Rows with null or empty text are dropped. Rows with a null `lang` are evaluated against the closest language.
    Duplicate rows are either all kept or all dropped.
    """
    return quality.filter_quality(docs, quality.fit_references(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID in each group.

    Rows with the same ID are deduplicated to one row. Rows with a null ID or no words never match and are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and recompute `n_chars` for rows whose text changes.

    All rows are preserved, including duplicates. Null text remains null.
    """
    ledger = secret_scan.Ledger(spark, f"{create_temp_folder(spark)}/ledger")
    return secret_scan.redact_secrets(docs, ledger, derived={"n_chars": length})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source at the standard sampling rates. Copies retain the original document ID.

    A null source is treated as a separate source, and null text counts as zero words. Within a source, rows with
    the same ID get the same number of copies.
    """
    return mixing.mix_sources(docs, queries.standard_rates(docs, mixing.word_count()))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return byte-level token IDs for each row, with digests of the token IDs and the decoded text.

    Null or empty text produces no token IDs. Each copy of a document produces its own output row.
    """
    return queries.encode_with_digests(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table, writing each stage to a new directory `<output_dir>/<stage>-<id>`.

    An interrupted run resumes after the last completed stage, so use a new `output_dir` when the input changes.
    """
    output_dir = output_dir or create_temp_folder(spark)
    docs = queries.read_corpus_table(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        if success_markers := filesystem.glob(
            spark, f"{output_dir}/{stage_name}-*/_SUCCESS"
        ):
            stage_path = success_markers[0].removesuffix("/_SUCCESS")
        else:
            stage_path = f"{output_dir}/{stage_name}-{uuid.uuid4().hex[:8]}"
            stage_fn(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' results"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)

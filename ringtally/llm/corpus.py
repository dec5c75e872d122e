"""Helpers shared by all corpus operators: text selection, word splitting and vocabulary loading."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
)

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitised_text() -> Column:
    """Return the `text` column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the full sanitised text, pruning other columns to avoid extra reads and name collisions."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitised_text().alias("text")
    )


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Like `select_texts`, but cast `text` to binary for tasks that operate on bytes."""
    return select_texts(docs).withColumn("text", col("text").cast("binary"))


def words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid collisions with temporary columns. Unpack with `select("row.*")`."""
    return struct("*").alias("row")


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against $TOKENIZER_DIR. Only the driver needs the file."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()

"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "  leading and trailing  ",
    "It's we'll I'M they'd've ''s 'l",
    "line\n\nline\r\nline\n \nline\n",
    "no\u00a0break\u2003em\u0085next\x1cfile\u200bzero\ufeffmark",
    "ÀÉÎ İstanbul ΟΔΟΣ straße e\u0301 \u0301 ﬁ",
    "😀😀 𝒳 漢字かな 한글 \U0010fffd ▁marked▁▁",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b ~ a~",
    "nul\x00inside 12345 3.14 !!!???",
    "a" * 3000 + " " * 100 + "ab" * 700,
]
# Names of the intermediate columns that operators use internally.
_INTERNAL_COLUMN_NAMES = (
    "row salt range draw rate target source_size copies size count blob holder findings keys tokens class_counts "
    "carried kept n_words digest ids start chunk node signature component component_id n_shingles label score payload"
).split()


def generate_prose(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    rng = random.Random(seed)
    stop_words = "the of and to a in is that it for was on with as be by are this at from".split()

    def sample_word() -> str:
        if rng.random() < 0.35:
            return rng.choices(
                stop_words, [1 / (rank + 1) for rank in range(len(stop_words))]
            )[0]
        return "".join(
            "ba de ki lo mu na po ri su te".split()[int(digit)]
            for digit in str(rng.randrange(vocab_size))
        )

    sentences = [
        [sample_word() for _ in range(min(12, num_words - offset))]
        for offset in range(0, num_words, 12)
    ]
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def make_edge_case_documents(*extra_texts: str) -> list[tuple]:
    """Return (ID, text) rows: edge cases, a very long text, `extra_texts`, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 30_000), *extra_texts]))
    return [*rows, rows[-1], (4, "same id, other text"), (None, "no id")]


def documents(spark, rows: list[tuple], lang: str | None = "en") -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn(
        "lang", lit(lang).cast("string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in _INTERNAL_COLUMN_NAMES})


def as_multiset(rows) -> list[str]:
    """Convert a DataFrame or an iterable of rows to a sorted list for order-independent comparison."""
    return sorted(
        repr(tuple(row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def write_corpus(directory: Path, **tables: list[dict]) -> str:
    """Write all corpus tables to `directory`. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def query_corpus(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()

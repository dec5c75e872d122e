"""Tokenised documents stored as seekable Zstandard files, with random access to each document.

A store is a directory of `tokens-<n>.zst` files in ascending `doc_id` order, plus a Parquet `manifest`, written last,
that records each file's global token offset. Each document is one frame of little-endian unsigned token ids: two bytes
each if the vocabulary fits, otherwise four. Each file's metadata holds the id width and the `doc_id` of every frame.
"""

import json
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from ringtally import filesystem
from ringtally.llm.corpus import read_vocabulary, select_texts
from ringtally.llm.seekable import FrameReader, FrameWriter, compress_frame
from ringtally.llm.skew import with_exclusive_prefix_sums
from ringtally.llm.word_encoder import WordEncoder
from ringtally.scratch import materialize
from ringtally.session import spread
from ringtally.task_files import open_random_access, publishing
from ringtally.task_rows import map_rows, slice_batches

_TEXT_BYTES_PER_BATCH = 8 << 20
_FILE_STATS_SCHEMA = "file string, n_documents long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long"
_FRAME_SCHEMA = (
    "path string, offset long, frame_bytes long, checksum long, id_bytes long"
)


def _compute_file_boundaries(df: DataFrame, documents_per_file: int) -> np.ndarray:
    """Return the starting `doc_id` of every file except the first, reading only the id column."""
    ids = df.select("doc_id").dropna()
    n_files = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(ids.count() / documents_per_file),
    )
    starts = (
        ids.repartitionByRange(n_files, "doc_id")
        .groupBy(spark_partition_id())
        .agg(F.min("doc_id").alias("start"))
    )
    return np.sort(starts.toArrow()["start"].to_numpy())[1:]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    documents_per_file: int = 50_000,
) -> None:
    """Tokenise each text without truncation, append `end_id`, and write a token store to a new or empty folder.

    Texts are tokenised and compressed map-side, so only compressed token ids are shuffled and sorted.

    A null or empty text encodes to `end_id` alone. Every row becomes a document: null ids sort last, and duplicate ids
    are ordered shortest first. Other columns are ignored, and empty input produces a store with no token files.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    folder = filesystem.ensure_empty_folder(spark, folder)
    tokenizer_json = spark.sparkContext.broadcast(
        read_vocabulary(tokenizer_file).decode()
    )
    boundaries = spark.sparkContext.broadcast(
        _compute_file_boundaries(texts, documents_per_file)
    )
    id_bytes = WordEncoder(tokenizer_json.value, end_id).id_bytes
    last_file_id = len(boundaries.value)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compressor = None, zstandard.ZstdCompressor()
        for batch in slice_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            encoder, doc_ids = (
                encoder or WordEncoder(tokenizer_json.value, end_id),
                batch["doc_id"],
            )
            file_ids = boundaries.value.searchsorted(
                doc_ids.fill_null(np.iinfo(np.int64).max), "right"
            ).astype(np.int32)
            frames = zip(
                *(
                    compress_frame(token_ids, compressor)
                    for token_ids in encoder.encode(batch["text"])
                )
            )
            yield pa.record_batch(
                [file_ids, doc_ids, *frames],
                ["file", "doc_id", "frame", "content_bytes", "checksum"],
            )
        # Python workers are reused across tasks and would otherwise hold this memory while idle.
        pa.default_memory_pool().release_unused()

    def write_partition(frames: Iterator[tuple]) -> Iterator[tuple]:
        for file_id, file_frames in groupby(frames, itemgetter(0)):
            filename = f"tokens-{file_id:08d}.zst"
            doc_ids = []
            n_tokens = 0
            with publishing(f"{folder}/{filename}") as stream:
                writer = FrameWriter(stream)
                for _, doc_id, frame, content_bytes, checksum in file_frames:
                    writer.add(frame, content_bytes, checksum)
                    doc_ids.append(doc_id)
                    n_tokens += content_bytes // id_bytes
                writer.finish(
                    json.dumps({"id_bytes": id_bytes, "doc_ids": doc_ids}).encode()
                )
            yield filename, len(doc_ids), n_tokens

    encoded = texts.mapInArrow(
        encode_batches,
        "file int, doc_id long, frame binary, content_bytes long, checksum long",
    )
    sort_keys = [asc_nulls_last("doc_id"), "content_bytes", "frame"]
    file_stats = map_rows(
        encoded.repartitionById(last_file_id + 1, "file").sortWithinPartitions(
            sort_keys
        ),
        write_partition,
        _FILE_STATS_SCHEMA,
    )
    manifest = with_exclusive_prefix_sums(
        materialize(file_stats), [col("file")], start=col("n_tokens")
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document in a token store, reading the seek tables but no document frames.

    Each row has `doc_id`, `start` (the global token offset), `n_tokens` and the location of the document's frame.
    """
    folder = filesystem.qualify_path(spark, folder)

    def read_seek_tables(files: Iterator[tuple]) -> Iterator[tuple]:
        for filename, start in files:
            with open_random_access(path := f"{folder}/{filename}") as file:
                offsets, entries, metadata = FrameReader(file).table()
            id_bytes, doc_ids = itemgetter("id_bytes", "doc_ids")(json.loads(metadata))
            for doc_id, offset, entry in zip(
                doc_ids, offsets.tolist(), entries.tolist(), strict=True
            ):
                frame_bytes, content_bytes, checksum = entry
                yield doc_id, start, content_bytes // id_bytes, path, offset, frame_bytes, checksum, id_bytes
                start += content_bytes // id_bytes

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return map_rows(
        spread(manifest, "file"),
        read_seek_tables,
        f"{_DOCUMENT_SCHEMA}, {_FRAME_SCHEMA}",
    )


def read_token_documents(index: DataFrame) -> DataFrame:
    """Fetch, decompress and verify only the frames referenced by the given `read_token_index` rows.

    Returns `doc_id`, `start`, `n_tokens` and `ids` (token ids packed as little-endian uint32). A corrupt frame fails
    the job. The input is not shuffled, so reads are fastest when rows for the same file are adjacent in a partition.
    """

    def read_frames(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, file_rows in groupby(rows, itemgetter(0)):
            with open_random_access(path) as file:
                reader = FrameReader(file)
                for (
                    _,
                    offset,
                    frame_bytes,
                    checksum,
                    id_bytes,
                    *doc_fields,
                ) in file_rows:
                    token_ids = np.frombuffer(
                        reader.frame(offset, frame_bytes, checksum), f"<u{id_bytes}"
                    )
                    yield *doc_fields, token_ids.astype("<u4").tobytes()

    locations = index.select(
        "path",
        "offset",
        "frame_bytes",
        "checksum",
        "id_bytes",
        "doc_id",
        "start",
        "n_tokens",
    )
    return map_rows(locations, read_frames, f"{_DOCUMENT_SCHEMA}, ids binary")

"""Read WARC records directly from ZIP-packaged web archives, without extracting them.

Call `list_members`, `read_index` and `read_records` in order. Filter the index before the last step to fetch only
matching records. A corrupt archive fails the job with an error naming it; a folder without archives yields no rows.
"""

import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from gzip import BadGzipFile
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    from_json,
    lit,
    raise_error,
    regexp_extract,
    sequence,
    split_part,
    struct,
    substring_index,
    when,
)

from ringtally.llm import warc
from ringtally.llm.skew import salted_left_join
from ringtally.llm.zip_directory import (
    DEFLATED,
    STORED,
    BadArchiveError,
    inflate,
    read_blocks,
    read_members,
)
from ringtally.scratch import materialize
from ringtally.session import spread
from ringtally.task_files import open_random_access
from ringtally.task_rows import SLICE_BYTES, map_rows

SPLIT_BYTES = 32 << 20
# Records separated by at most this many bytes are coalesced into one read.
_MAX_COALESCE_GAP_BYTES = 64 << 10


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    try:
        with open_random_access(archive) as file:
            yield file
    except (BadArchiveError, BadGzipFile, EOFError, zlib.error) as error:
        raise BadArchiveError(f"{archive}: {error}") from error


def list_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the members of every `.wacz` or `.zip` file in `input_dir`, as `archive` plus the `Member` fields."""

    def read_zip_directories(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (archive,) in rows:
            with _open_archive(archive) as file:
                yield from ((archive, *member) for member in read_members(file))

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{wacz,zip}")
        .load(input_dir)
        .select("path")
    )
    schema = "archive string, name string, method int, offset long, stored_bytes long, content_bytes long"
    return materialize(map_rows(spread(archives, "path"), read_zip_directories, schema))


def _iter_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for block in blocks:
        *lines, remainder = (remainder + block).split(b"\n")
        yield from lines
    yield remainder


def _iter_split_lines(
    file: pa.NativeFile, start: int, stop: int, member_range: range
) -> Iterator[bytes]:
    """Yield lines that begin in the byte range (`start`, `stop`]. A member's first split also yields its first line."""
    offset = start
    for line in _iter_lines(read_blocks(file, start, member_range.stop)):
        if offset > stop:
            return
        if offset > start or start == member_range.start:
            yield line
        offset += len(line) + 1


def _read_index_lines(members: DataFrame, split_bytes: int) -> DataFrame:
    """Read the lines of the given index files. Uncompressed files are read in splits; compressed ones are streamed."""

    def read_splits(rows: Iterator[tuple]) -> Iterator[tuple]:
        for archive, is_deflated, is_gzip, offset, size, start in rows:
            with _open_archive(archive) as file:
                if is_deflated or is_gzip:
                    blocks = read_blocks(file, offset, offset + size)
                    blocks = inflate(blocks, gzip=False) if is_deflated else blocks
                    lines = _iter_lines(
                        inflate(blocks, gzip=True) if is_gzip else blocks
                    )
                else:
                    lines = _iter_split_lines(
                        file, start, start + split_bytes, range(offset, offset + size)
                    )
                entries = (
                    line for line in lines if line.strip() and not line.startswith(b"!")
                )
                yield from (
                    (archive, line.decode(errors="replace")) for line in entries
                )

    is_deflated = col("method") == DEFLATED
    is_gzip = col("name").endswith(".gz")
    offset = col("offset")
    last_start = when(is_deflated | is_gzip, offset).otherwise(
        offset + col("stored_bytes")
    )
    split_starts = explode(
        sequence(offset, last_start, lit(split_bytes).cast("long"))
    ).alias("start")
    splits = members.select(
        "archive", is_deflated, is_gzip, offset, "stored_bytes", split_starts
    )
    splits = splits.toDF("archive", "is_deflated", "is_gzip", "offset", "size", "start")
    return map_rows(
        spread(splits, "archive", "start"), read_splits, "archive string, line string"
    )


def read_index(members: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return one row per CDXJ index entry, with `archive`, `url`, `timestamp`, `mime`, `offset` and `length`.

    Offsets are relative to the start of the ZIP file. Fails if an archive contains WARC files but no index, or
    if an entry references a WARC file that is missing or ZIP-compressed.
    """
    name = col("name")
    indexes = members.filter(name.rlike(r"\.cdxj?(\.gz)?$"))
    warcs = members.filter(name.rlike(r"\.warc(\.gz)?$"))
    if unindexed := warcs.join(indexes, "archive", "left_anti").first():
        raise BadArchiveError(f"{unindexed.archive}: there is no CDXJ index")

    entry_schema = (
        "url string, mime string, filename string, offset string, length string"
    )
    entry = from_json(
        regexp_extract("line", r"(?s)^\S+ \S+ (\{.*)", 1), entry_schema
    ).alias("entry")
    entries = (
        _read_index_lines(indexes, split_bytes)
        .select("archive", "line", entry)
        .select("archive", "line", "entry.*")
    )
    entries = entries.withColumn("filename", substring_index("filename", "/", -1))
    stored_warcs = warcs.filter(col("method") == STORED).select(
        "archive",
        substring_index(name, "/", -1).alias("filename"),
        col("offset").alias("base"),
        "stored_bytes",
    )
    offset = col("offset").try_cast("long")
    length = col("length").try_cast("long")
    is_in_bounds = (
        (offset >= 0) & (length > 0) & (offset + length <= col("stored_bytes"))
    )
    entry_error = raise_error(
        concat("archive", lit(": no stored WARC file holds the entry "), "line")
    )
    return entries.join(stored_warcs, ["archive", "filename"], "left").select(
        "archive",
        "url",
        split_part("line", lit(" "), lit(2)).alias("timestamp"),
        "mime",
        when(is_in_bounds, col("base") + offset).otherwise(entry_error).alias("offset"),
        length.alias("length"),
    )


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges into batches of nearby ranges, each to be fetched in a single read."""
    batch = []
    for start, stop in ranges:
        if batch and (
            start - batch[-1][1] > _MAX_COALESCE_GAP_BYTES
            or stop - batch[0][0] > SLICE_BYTES
        ):
            yield batch
            batch = []
        batch.append((start, stop))
    yield batch


def read_records(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the `warc.Record` fields for the given `read_index` rows. Each task fetches a few archive byte ranges."""

    def fetch_records(rows: Iterator[tuple]) -> Iterator[warc.Record]:
        for archive, archive_rows in groupby(rows, itemgetter(0)):
            with _open_archive(archive) as file:
                for batch in _coalesce_ranges(
                    (offset, offset + length) for _, offset, length in archive_rows
                ):
                    base = batch[0][0]
                    data = file.read_at(max(stop for _, stop in batch) - base, base)
                    yield from (
                        warc.parse_record(data[start - base : stop - base])
                        for start, stop in batch
                    )

    entries = index.select(
        "archive", "offset", "length", floor(col("offset") / split_bytes).alias("split")
    )
    entries = (
        spread(entries, "archive", "split")
        .drop("split")
        .sortWithinPartitions("archive", "offset")
    )
    header_schema = ", ".join(
        f"{name} string" for name in warc.Record._fields if name != "payload"
    )
    return map_rows(entries, fetch_records, f"{header_schema}, payload binary")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add a `revisited` struct with `columns` from the response each record refers to, or null if there is none.

    `records` requires `record_type`, `record_id` and `refers_to`. It is materialized, so drop unused columns first.
    """
    records = materialize(records)
    responses = records.filter(
        col("record_id").isNotNull() & (col("record_type") == "response")
    )
    targets = responses.groupBy("record_id").agg(
        F.min(struct(*columns)).alias("revisited")
    )
    return salted_left_join(
        records,
        targets.withColumnRenamed("record_id", "refers_to"),
        "refers_to",
        spread_by="record_id",
    )

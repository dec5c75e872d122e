"""Write pages to ZIP-packaged web archives, deduplicating identical payloads."""

import hashlib
import json
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2

from ringtally import filesystem
from ringtally.llm import warc
from ringtally.llm.skew import salted_left_join
from ringtally.operators.joins import join_null_safe
from ringtally.scratch import materialize
from ringtally.task_files import publishing
from ringtally.task_rows import map_rows

_WARC_NAME = "data.warc.gz"


def _with_original_id(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`: the lowest id among pages with the same payload, or null if that is the page's own id."""
    join_keys = ["page_id", "digest"]
    digests = materialize(
        pages.filter(length("payload") >= min_revisit_bytes)
        .select(join_keys)
        .distinct()
    )
    digest_stats = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    )
    joined = salted_left_join(
        digests,
        digest_stats.filter("pages > 1").drop("pages"),
        "digest",
        spread_by="page_id",
    )
    revisits = joined.filter(
        col("original").isNotNull() & ~col("original").eqNullSafe(col("page_id"))
    )
    return join_null_safe(pages, materialize(revisits), join_keys, "left")


def _write_package(stream: BinaryIO, records: Iterable[tuple[warc.Record, int]]) -> int:
    """Stream records, their index and a manifest into a ZIP file, without ZIP compression to allow range reads."""
    index_lines, resources = [], []

    def serialize_and_index_records() -> Iterator[bytes]:
        offset = 0
        for record, payload_size in records:
            serialized = warc.format_record(record, payload_size)
            index_lines.append(
                warc.format_index_line(
                    record, _WARC_NAME, offset, len(serialized)
                ).encode()
            )
            offset += len(serialized)
            yield serialized

    def write_member(name: str, blocks: Iterable[bytes]) -> None:
        digest = hashlib.sha256()
        entry = zipfile.ZipInfo(name)
        with zip_file.open(entry, "w", force_zip64=True) as member:
            for block in blocks:
                member.write(block)
                digest.update(block)
        metadata = {
            "path": name,
            "hash": f"sha256:{digest.hexdigest()}",
            "bytes": entry.file_size,
        }
        resources.append({"name": name.rpartition("/")[2], **metadata})

    with zipfile.ZipFile(stream, "w") as zip_file:
        write_member(f"archive/{_WARC_NAME}", serialize_and_index_records())
        write_member("indexes/index.cdxj", sorted(index_lines))
        write_member(
            "datapackage.json",
            [json.dumps({"profile": "data-package", "resources": resources}).encode()],
        )
    return len(index_lines)


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 100
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new or empty folder and return the record count.

    Each task writes one `.wacz` file. The payload is the UTF-8 encoded HTML, and `captured_at` is in UTC. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes a response record
    and the others become revisit records. Null HTML becomes an empty payload, a null URL becomes `about:blank`, and
    null ids sort last. Duplicate rows produce identical records, and other columns are ignored. Empty input writes
    no files.
    """
    path, warc_date = (
        filesystem.ensure_empty_folder(pages.sparkSession, path),
        f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
    )

    def build_record(
        page_id, url, payload, digest, original_id
    ) -> tuple[warc.Record, int]:
        page = None if page_id is None else str(page_id)
        record_id = warc.record_id(page_id, digest)
        record = warc.Record(
            "response",
            record_id,
            None,
            page,
            warc.target_uri(url),
            warc_date,
            f"sha256:{digest}",
            payload,
        )
        if original_id is not None:
            record = record._replace(
                record_type="revisit",
                refers_to=warc.record_id(original_id, digest),
                payload=b"",
            )
        return record, len(payload)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if first_row := next(rows, None):
            with publishing(
                f"{path}/pages-{TaskContext.get().partitionId():08d}.wacz"
            ) as stream:
                record_count = _write_package(
                    stream, (build_record(*row) for row in chain([first_row], rows))
                )
            yield (record_count,)

    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    payloads = pages.select(
        "page_id", col("url").cast("string"), payload.alias("payload")
    )
    payloads = _with_original_id(
        payloads.withColumn("digest", sha2("payload", 256)), min_revisit_bytes
    )
    return (
        map_rows(payloads, write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )

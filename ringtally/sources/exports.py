"""One file per report: `<path>/report_date=<date>/<export_name>.csv`, `.parquet` or `.html`. Names may hold folders.

Tasks put their own files in place, and list and read them too, so no step handles all reports in turn.
A file appears whole or not at all. Exporting a report again replaces its own file and no other.
"""

import csv
import io
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    concat,
    explode,
    lit,
    substring_index,
)
from pyspark.sql.types import StructType

from ringtally import filesystem
from ringtally.functions.cells import csv_record, pad_cells
from ringtally.functions.text import as_text
from ringtally.operators.calls import filter_report_date
from ringtally.session import spread
from ringtally.task_files import list_file_sizes, open_random_access, publishing
from ringtally.task_rows import map_rows

EXPORT_KEYS = ("report_date", "export_name")
_EXPORT_KEY_SCHEMA = "report_date date, export_name string"


def _write_lines(pieces: Iterable[pa.RecordBatch], stream: pa.NativeFile) -> None:
    for batch in pieces:
        stream.write(
            "".join(
                f"{record}\n" for record in batch["record"].drop_null().to_pylist()
            ).encode()
        )


def _write_html(pieces: Iterable[pa.RecordBatch], stream: pa.NativeFile) -> None:
    for batch in pieces:
        stream.write("".join(batch["html"].to_pylist()).encode())


def _write_parquet(pieces: Iterator[pa.RecordBatch], stream: pa.NativeFile) -> None:
    first_batch = next(pieces)
    with pq.ParquetWriter(stream, first_batch.schema) as writer:
        for batch in chain([first_batch], pieces):
            writer.write_batch(batch)


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        content = batch.drop_columns("file")
        start = 0
        for file_path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield file_path, content[start:end]
            start = end


def _file(spark: SparkSession, path: str, suffix: str) -> Column:
    prefix = lit(f"{filesystem.qualify_path(spark, path)}/report_date=")
    return concat(
        prefix, "report_date", lit("/"), "export_name", lit(f".{suffix}")
    ).alias("file")


def _write_files(
    df: DataFrame, path: str, suffix: str = "csv", serialize: Callable = _write_lines
) -> None:
    """Write one file per export. Each export's rows must be sorted and contiguous within a single partition."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, file_batches in groupby(
            _split_batches_by_file(batches), itemgetter(0)
        ):
            with publishing(file_path) as stream:
                serialize((batch for _, batch in file_batches), stream)
        yield from ()

    with_file_path = df.select("*", _file(df.sparkSession, path, suffix)).drop(
        *EXPORT_KEYS
    )
    with_file_path.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()


def _repartition_and_sort(df: DataFrame, sort_column: str) -> DataFrame:
    return (
        spread(df, *EXPORT_KEYS)
        .sortWithinPartitions(*EXPORT_KEYS, sort_column)
        .drop(sort_column)
    )


def _padded_record(cells: Column) -> Column:
    return csv_record(pad_cells(cells, F.size("headers")))


def export_report(
    df: DataFrame, path: str, sort_column: str, file_format: str = "csv"
) -> None:
    """Write a 'csv' or 'parquet' file per export key, sorted by `sort_column` and containing the remaining columns."""
    sorted_df = _repartition_and_sort(df, sort_column)
    if file_format == "parquet":
        return _write_files(sorted_df, path, file_format, _write_parquet)
    if file_format != "csv":
        raise ValueError(f"exports are 'csv' or 'parquet', not {file_format!r}")
    columns = sorted_df.drop(*EXPORT_KEYS).columns
    csv.writer(header := io.StringIO(), lineterminator="\n").writerow(columns)

    def write_with_header(
        pieces: Iterator[pa.RecordBatch], stream: pa.NativeFile
    ) -> None:
        stream.write(header.getvalue().encode())
        _write_lines(pieces, stream)

    record = csv_record(array(*(as_text(col(f"`{name}`")) for name in columns)))
    _write_files(
        sorted_df.select(*EXPORT_KEYS, record.alias("record")),
        path,
        file_format,
        write_with_header,
    )


def export_tables(tables: DataFrame, rows: DataFrame, path: str) -> None:
    """Write each table as a CSV file with its own header, padding short rows.

    `tables` contains the export keys and `headers`; `rows` contains those columns plus `row_pos` and `cells`.
    """
    headers = tables.select(
        *EXPORT_KEYS,
        lit(None).alias("row_pos"),
        csv_record(col("headers")).alias("record"),
    )
    records = rows.select(
        *EXPORT_KEYS, "row_pos", _padded_record(col("cells")).alias("record")
    )
    _write_files(_repartition_and_sort(records.unionByName(headers), "row_pos"), path)


def export_nested_tables(tables: DataFrame, path: str) -> None:
    """Write tables whose rows are nested in `table_rows`. Like `export_tables`, but without a shuffle."""
    rows = tables.withColumn(
        "cells", explode(array_prepend("table_rows", col("headers")))
    )
    _write_files(
        rows.select(*EXPORT_KEYS, _padded_record(col("cells")).alias("record")), path
    )


def export_documents(reports: DataFrame, path: str) -> None:
    """Write the `html` column to one file per export key."""
    _write_files(reports.select(*EXPORT_KEYS, "html"), path, "html", _write_html)


def truncate_exports(exports: DataFrame, path: str, suffix: str = "csv") -> None:
    """Overwrite exports with empty files, which are treated as absent. Files from earlier runs are never deleted."""
    _write_files(
        exports.select(*EXPORT_KEYS, lit(None).cast("string").alias("record")),
        path,
        suffix,
    )


def list_exports(
    spark: SparkSession,
    path: str,
    start: date | None = None,
    end: date | None = None,
    suffix: str = "csv",
) -> DataFrame:
    """Return the keys of the non-empty exports from `start` through `end` (all dates by default)."""

    def list_export_keys(folders: Iterator[tuple]) -> Iterator[tuple]:
        for folder, report_date in folders:
            names = (
                name
                for name, size in list_file_sizes(folder).items()
                if size and name.endswith(f".{suffix}")
            )
            yield from (
                (report_date, name.removesuffix(f".{suffix}")) for name in names
            )

    folder_rows = [
        (folder,) for folder in filesystem.glob(spark, f"{path}/report_date=*")
    ]
    date_col = substring_index("folder", "=", -1).cast("date")
    # Use an RDD, which has no size estimate. With a local relation, Spark would use the size of the
    # folder list as its estimate for the file contents, and broadcast them.
    folders_df = spark.createDataFrame(
        spark.sparkContext.parallelize(folder_rows), "folder string"
    ).withColumn("report_date", date_col)
    return map_rows(
        filter_report_date(folders_df, start, end, "report_date"),
        list_export_keys,
        _EXPORT_KEY_SCHEMA,
    )


def _list_export_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    return spread(list_exports(spark, path, suffix=suffix), *EXPORT_KEYS).select(
        "*", _file(spark, path, suffix)
    )


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV exports record by record, returning the export keys, `record_no` (0 for the header) and `fields`."""

    def read_partition(files: Iterator[tuple]) -> Iterator[tuple]:
        csv.field_size_limit(2**31 - 1)
        for report_date, export_name, file_path in files:
            with io.TextIOWrapper(
                open_random_access(file_path), "utf-8", newline=""
            ) as lines:
                yield from (
                    (report_date, export_name, *record)
                    for record in enumerate(csv.reader(lines))
                )

    return map_rows(
        _list_export_files(spark, path, "csv"),
        read_partition,
        f"{_EXPORT_KEY_SCHEMA}, record_no int, fields array<string>",
    )


def read_typed_exports(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet exports, returning the export keys and the columns in `schema`."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *keys, file_path in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            with open_random_access(file_path.as_py()) as source:
                for file_batch in pq.ParquetFile(source).iter_batches(
                    columns=schema.names, use_threads=False
                ):
                    key_arrays = [pa.repeat(key, len(file_batch)) for key in keys]
                    yield pa.record_batch(
                        [*key_arrays, *file_batch.columns],
                        names=[*EXPORT_KEYS, *schema.names],
                    )

    return _list_export_files(spark, path, "parquet").mapInArrow(
        read_partition, StructType([*StructType.fromDDL(_EXPORT_KEY_SCHEMA), *schema])
    )

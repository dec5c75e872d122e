"""Incrementally load the HTML files saved by a capture tool into the captured pages table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, pmod, xxhash64

from ringtally.operators.scraped import REPORT_KEYS
from ringtally.operators.sequences import with_row_number
from ringtally.scratch import materialize
from ringtally.sources.stored import StoredTable
from ringtally.sources.tables import SCHEMAS, require_columns

_WHOLE_PAGES = {"wholetext": True, "pathGlobFilter": "*.html"}
_NUMBERING_BLOCKS = 4_096


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per UTF-8 file `<path>/client=<client>/kind=<kind>/report_date=<date>/<any name>.html`.

    `captured_at` is the file's modification time, on the clock of the session's time zone.
    """
    schema = "value string, client string, kind string, report_date date"
    return (
        spark.read.schema(schema)
        .text(path, **_WHOLE_PAGES)
        .select(
            *REPORT_KEYS,
            col("_metadata.file_name").alias("file_name"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("captured_at"),
            make_valid_utf8("value").alias("html"),
        )
    )


def load_page_files(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Add the files not yet loaded to `<output_dir>/report_pages.parquet`, and return that table.

    Each gets a `report_id` above all earlier ones. A file that was saved again is a further capture.
    """
    schema = f"{SCHEMAS['report_pages']}, file_name string"
    table = StoredTable(
        spark, f"{output_dir}/report_pages.parquet", schema, "report_date"
    )
    existing = table.read()
    source_files = spark.read.text(path, **_WHOLE_PAGES)
    if source_files.isEmpty():
        return existing
    require_columns(source_files, REPORT_KEYS, f"the folder layout of {path}")

    capture_keys = [*REPORT_KEYS, "file_name", "captured_at"]
    new_pages = materialize(
        read_page_files(spark, path).join(existing, capture_keys, "anti")
    )
    (max_id,) = existing.agg(coalesce(F.max("report_id"), lit(0))).first()
    block = pmod(xxhash64(*capture_keys), lit(_NUMBERING_BLOCKS))
    numbered = with_row_number(
        new_pages.select(*capture_keys), [], block, capture_keys, "place"
    )
    table.append(
        new_pages.join(
            numbered.withColumn("report_id", col("place") + max_id), capture_keys
        )
    )
    return table.read()

"""Ingest text dumps of the call log into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from ringtally.scratch import materialize, new_output_path
from ringtally.sources.dump import DUMP_FIELDS, parse_call_dump
from ringtally.sources.stored import StoredTable
from ringtally.sources.tables import CALL_RECORD_SCHEMA, SCHEMAS, read_table

# Malformed lines have no date to partition by, so the quarantine table is partitioned by file name hash instead.
QUARANTINE_BUCKETS = 16


def dumped_calls_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of calls parsed from dumps, partitioned by call date."""
    return StoredTable(
        spark,
        f"{output_dir}/dumped_calls",
        f"line_id bigint, {CALL_RECORD_SCHEMA}",
        "call_date",
    )


def rejected_lines_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the quarantine table of malformed lines, with their file name, raw text and status."""
    schema = f"{SCHEMAS['call_dump']}, status string, bucket int"
    return StoredTable(spark, f"{output_dir}/rejected_lines", schema, "bucket")


def ingest_call_dump(lines: DataFrame, output_dir: str) -> DataFrame:
    """Store valid lines as calls, quarantine malformed lines, and return all parsed lines.

    Inserts are keyed on `line_id`, so reloading is idempotent. Header and blank lines are
    neither stored nor quarantined.
    """
    spark = lines.sparkSession
    parsed = materialize(parse_call_dump(lines))
    dumped_calls_table(spark, output_dir).insert_new(
        parsed.filter(col("status") == "ok"), ["call_date", "line_id"]
    )
    malformed = parsed.filter(~col("status").isin("ok", "header", "blank"))
    bucket = pmod(F.hash("file_name"), lit(QUARANTINE_BUCKETS))
    rejected_lines_table(spark, output_dir).insert_new(
        malformed.withColumn("bucket", bucket), ["bucket", "line_id"]
    )
    return parsed


def run_ingest_call_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the text dumps, and return every line's status and typed fields."""
    parsed = ingest_call_dump(
        read_table(spark, data_dir, "call_dump"),
        output_dir or new_output_path(spark, "dump"),
    )
    return parsed.select("line_id", "client", "status", *DUMP_FIELDS)

"""Keep the stored call table in sync with its source by merging the change data capture (CDC) log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from ringtally.functions.clock import week_start
from ringtally.operators.changes import (
    apply_changes,
    deciding_changes,
    rejection_reason,
    rows_of_calls,
)
from ringtally.scratch import materialize, new_output_path
from ringtally.sources.stored import StoredTable
from ringtally.sources.tables import SCHEMAS, read_tables


def call_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the call table, partitioned by call date; `origin` marks rows as loaded ('base') or merged ('change')."""
    return StoredTable(
        spark,
        f"{output_dir}/merged_calls",
        f"{SCHEMAS['calls']}, origin string",
        "call_date",
    )


def change_log_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of accepted changes, partitioned by week of change."""
    return StoredTable(
        spark,
        f"{output_dir}/accepted_changes",
        f"{SCHEMAS['call_changes']}, week date",
        "week",
    )


def rejected_changes_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of rejected changes with their `reason`, partitioned by week of change."""
    schema = f"{SCHEMAS['call_changes']}, reason string, week date"
    return StoredTable(spark, f"{output_dir}/rejected_changes", schema, "week")


def store_calls(calls: DataFrame, output_dir: str) -> None:
    """Overwrite the call table with the base snapshot that changes will be merged into."""
    call_table(calls.sparkSession, output_dir).replace(
        calls.withColumn("origin", lit("base"))
    )


def merge_call_changes(changes: DataFrame, output_dir: str) -> None:
    """Apply inserts, updates and deletes, rewriting only the old and new date partitions of the affected calls.

    Each call is resolved from its full history of accepted changes, so a late-arriving change cannot
    overwrite a newer one, and an interrupted or completed merge is safe to rerun.
    """
    spark = changes.sparkSession
    target = call_table(spark, output_dir)
    change_log = change_log_table(spark, output_dir)
    derived_columns = {
        "reason": rejection_reason(),
        "week": week_start(col("changed_at").cast("date")),
    }
    validated = materialize(changes.distinct().withColumns(derived_columns))
    accepted = validated.filter(col("reason").isNull())
    keys = ["week", "change_id"]
    rejected_changes_table(spark, output_dir).insert_new(
        validated.filter(col("reason").isNotNull()), keys
    )
    change_log.insert_new(accepted, keys)

    latest_changes = materialize(
        deciding_changes(rows_of_calls(change_log.read(), accepted))
    )
    target.recover()
    old_dates = rows_of_calls(target.read(), latest_changes).select("call_date")
    new_dates = latest_changes.filter(lower("op") != "delete").select("call_date")
    target.rewrite(
        target.partitions_of(old_dates.union(new_dates)),
        lambda existing: apply_changes(existing, latest_changes),
    )


def run_merge_call_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the call log, merge all its changes, and return the merged table."""
    output_dir = output_dir or new_output_path(spark, "merge")
    calls, changes = read_tables(spark, data_dir, "calls", "call_changes")
    store_calls(calls, output_dir)
    merge_call_changes(changes, output_dir)
    return call_table(spark, output_dir).read()

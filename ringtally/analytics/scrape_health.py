"""Health checks for scraped dashboards: missing reports, stale pages, header drift and call log reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_xor,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    lower,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_subtract,
    try_sum,
    when,
    xxhash64,
)

from ringtally.functions.clock import HOUR, explode_date_range, seconds_between
from ringtally.functions.numbers import strict_sum, integer_divide
from ringtally.functions.text import as_text, fingerprint
from ringtally.layouts import INSURANCE
from ringtally.operators.calls import CLIENT_DAY_KEYS, filter_report_date, having
from ringtally.operators.joins import with_group_aggregates
from ringtally.operators.scraped import (
    DASHBOARD_KEYS,
    REPORT_KEYS,
    parse_scorecard_rows,
    build_typed_scorecard,
    join_runs,
)
from ringtally.operators.sequences import with_row_number, with_lag_and_lead
from ringtally.scratch import materialize
from ringtally.sources.tables import read_calls, read_scraped, read_table, read_tables

_CAPTURE_ORDER = ("captured_at", "report_id")
_ROWS_PER_BLOCK = 4_096


def header_drift(runs: DataFrame) -> DataFrame:
    """Return the runs whose headers differ from the dashboard's previous run, with the type of drift."""
    cleaned = runs.select(
        *DASHBOARD_KEYS, *_CAPTURE_ORDER, transform("headers", as_text).alias("headers")
    )
    current_headers = col("headers")
    previous_headers = col("previous.headers")
    has_added = size("added") > 0
    has_removed = size("removed") > 0
    drift = (
        when(has_added & has_removed, "replaced")
        .when(has_added, "added")
        .when(has_removed, "removed")
        .otherwise("rearranged")
    )
    return (
        with_lag_and_lead(
            cleaned,
            DASHBOARD_KEYS,
            col("captured_at").cast("date"),
            _CAPTURE_ORDER,
            ["report_id", "headers"],
        )
        .filter(current_headers != previous_headers)
        .select(
            *("report_id", *DASHBOARD_KEYS),
            col("previous.report_id").alias("previous_id"),
            sort_array(array_except(current_headers, previous_headers)).alias("added"),
            sort_array(array_except(previous_headers, current_headers)).alias(
                "removed"
            ),
        )
        .withColumn("drift", drift)
    )


def missing_reports(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the date ranges in which a dashboard was not captured, with the number of calls logged in each.

    A dashboard is expected daily from its first run through the latest date of any run.
    """
    captured_dates = runs.select(*REPORT_KEYS).distinct()
    next_run_date = lead("report_date").over(
        Window.partitionBy(*DASHBOARD_KEYS).orderBy("report_date")
    )
    gaps = (
        captured_dates.withColumn("horizon", runs.agg(F.max("report_date")).scalar())
        .withColumn("gap_start", date_add("report_date", 1))
        .withColumn("gap_end", coalesce(date_sub(next_run_date, 1), "horizon"))
        .filter(col("gap_start") <= col("gap_end"))
        .select(
            *(*DASHBOARD_KEYS, "gap_start", "gap_end"),
            datediff("gap_end", "report_date").alias("missing_days"),
            (col("gap_end") == col("horizon")).alias("ongoing"),
        )
    )
    return (
        gaps.withColumn(
            "call_date", explode_date_range(col("gap_start"), col("gap_end"))
        )
        .join(
            filter_report_date(calls).groupBy(*CLIENT_DAY_KEYS).count(),
            CLIENT_DAY_KEYS,
            "left",
        )
        .groupBy(*gaps.columns)
        .agg(coalesce(F.sum("count"), lit(0)).alias("logged_calls"))
    )


def rerun_deltas(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the agents whose call counts changed between consecutive captures of the same day's dashboard."""
    run_window = Window.partitionBy(*REPORT_KEYS).orderBy(*_CAPTURE_ORDER)

    def build_run_pair(earlier_col: str, later_col: str) -> Column:
        return struct(
            col(earlier_col).alias("previous_id"), col(later_col).alias("later_id")
        )

    # A run belongs to up to two pairs; exploding them lets one scan of its rows serve both.
    run_pairs = array(
        build_run_pair("before", "report_id"), build_run_pair("report_id", "after")
    )
    paired_runs = (
        runs.withColumns(
            {
                "before": lag("report_id").over(run_window),
                "after": lead("report_id").over(run_window),
            }
        )
        .select("report_id", "kind", "headers", inline(run_pairs))
        .transform(having, "previous_id", "later_id")
    )

    def sum_run_calls(run_id_col: str) -> Column:
        return try_sum(when(col("report_id") == col(run_id_col), col("calls")))

    before = col("calls_before")
    after = col("calls_after")
    change_type = (
        when(before.isNull(), "appeared")
        .when(after.isNull(), "vanished")
        .when(after > before, "rose")
    )
    return (
        having(parse_scorecard_rows(join_runs(rows, paired_runs)), "agent_key", "calls")
        .groupBy("later_id", "agent_key", "previous_id")
        .agg(
            sum_run_calls("previous_id").alias("calls_before"),
            sum_run_calls("later_id").alias("calls_after"),
        )
        .filter(~before.eqNullSafe(after))
        .withColumn("movement", change_type.otherwise("fell"))
        .withColumnRenamed("later_id", "report_id")
    )


def stale_reports(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the runs whose table is identical to an earlier day's, each with the first run that captured it.

    Tables are compared by a 128-bit digest that combines independent hashes of each row and its position.
    This avoids collecting tables or comparing runs pairwise, however many runs are identical.
    """
    seeds = {"digest_high": 1, "digest_low": 2}
    hash_inputs = (col("cells"), transform("cells", lambda cell: cell.isNull()))
    hashed = rows.withColumns(
        {name: fingerprint(*hash_inputs, seed=seed) for name, seed in seeds.items()}
    )
    block = integer_divide(col("row_pos"), _ROWS_PER_BLOCK)
    digests = (
        with_row_number(hashed, ["report_id"], block, ["row_pos"], "place")
        .groupBy("report_id")
        .agg(
            count("*").alias("row_count"),
            *(bit_xor(xxhash64(name, "place")).alias(name) for name in seeds),
        )
    )
    run_digests = materialize(runs.join(digests, "report_id"))
    table_keys = [*seeds, "row_count", *DASHBOARD_KEYS, "headers"]
    return (
        with_group_aggregates(
            run_digests,
            table_keys,
            F.min(struct("report_date", *_CAPTURE_ORDER)).alias("original"),
        )
        .withColumn("age_days", datediff("report_date", "original.report_date"))
        .filter(col("age_days") > 0)
        .select(
            "report_id",
            *REPORT_KEYS,
            col("original.report_id").alias("original_id"),
            "age_days",
            "row_count",
        )
    )


def _hour_slot(timestamp: Column) -> Column:
    """Return a timestamp's hour bucket relative to the start of the report date, clamped to the range 0 to 24."""
    hours = integer_divide(
        seconds_between(col("report_date").cast("timestamp_ntz"), timestamp), HOUR
    )
    return least(greatest(hours, lit(0)), lit(24))


def _calls_as_of_capture(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Count the report date's calls recorded as of capture time (`log_calls`), per run and agent.

    Each call is counted once, in the first run captured at or after `recorded_at`; later runs use running sums.
    The hour bucket is part of the join key to reduce skew on busy days and limit fan-out from reruns.
    """
    day_keys = ["client", "report_date"]
    run_window = Window.partitionBy(*day_keys).orderBy(*_CAPTURE_ORDER)
    numbered_runs = runs.select(
        *(*day_keys, *_CAPTURE_ORDER),
        row_number().over(run_window).alias("run_no"),
        count("*").over(Window.partitionBy(*day_keys)).cast("int").alias("last_run_no"),
        lag("captured_at").over(run_window).alias("since"),
    )
    hour_buckets = sequence(_hour_slot(col("since")), _hour_slot(col("captured_at")))
    run_buckets = numbered_runs.withColumn("slot", explode(hour_buckets))
    recorded_at = col("recorded_at")
    agent_window = Window.partitionBy(*day_keys, "agent_key").orderBy("run_no")
    unchanged_until = coalesce(lead("run_no").over(agent_window) - 1, "last_run_no")
    return (
        calls.filter(col("agent") != "")
        .withColumnRenamed("call_date", "report_date")
        .withColumn("slot", _hour_slot(recorded_at))
        .join(run_buckets, [*day_keys, "slot"])
        .filter(
            (recorded_at <= col("captured_at"))
            & (col("since").isNull() | (recorded_at > col("since")))
        )
        .groupBy(*day_keys, lower("agent").alias("agent_key"), "run_no", "last_run_no")
        .count()
        .withColumns(
            {"log_calls": F.sum("count").over(agent_window), "until": unchanged_until}
        )
        .withColumn("run_no", explode(sequence("run_no", "until")))
        .join(numbered_runs, [*day_keys, "run_no"])
        .select("report_id", "agent_key", "log_calls")
    )


def scrape_call_reconciliation(
    runs: DataFrame, rows: DataFrame, calls: DataFrame
) -> DataFrame:
    """Reconcile each agent's call count on every insurance dashboard with the call log as of capture time."""
    runs = runs.filter(col("kind") == INSURANCE.kind)
    page_totals = (
        having(build_typed_scorecard(runs, rows), "agent_key")
        .groupBy("report_id", "agent_key")
        .agg(strict_sum("calls").alias("page_calls"), count("*").alias("page_rows"))
    )
    status = (
        when(col("page_rows").isNull(), "log_only")
        .when(col("page_calls").isNull(), "bad_metric")
        .when(col("difference") == 0, "match")
        .when(col("log_calls") == 0, "page_only")
        .otherwise("mismatch")
    )
    return (
        page_totals.join(
            _calls_as_of_capture(runs, calls), ["report_id", "agent_key"], "full"
        )
        .fillna(0, "log_calls")
        .withColumn("difference", try_subtract("page_calls", "log_calls"))
        .withColumn("status", status)
        .drop("page_rows")
    )


def run_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs in which a dashboard's columns were added, removed or reordered."""
    return header_drift(read_table(spark, data_dir, "scraped_reports"))


def run_missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a client's dashboard has neither a saved page nor a scraped report."""
    pages, scraped, calls = read_tables(
        spark, data_dir, "report_pages", "scraped_reports", "calls"
    )
    return missing_reports(
        pages.select(*REPORT_KEYS).union(scraped.select(*REPORT_KEYS)), calls
    )


def run_rerun_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in each agent's call count between consecutive captures of the same day."""
    return rerun_deltas(*read_scraped(spark, data_dir))


def run_stale_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs that captured a stale dashboard."""
    return stale_reports(*read_scraped(spark, data_dir))


def run_scrape_call_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each agent's call count on the scraped dashboard with the call log."""
    return scrape_call_reconciliation(
        *read_scraped(spark, data_dir), read_calls(spark, data_dir)
    )

"""Streaming jobs for the call log: deduplicated ingestion, and daily totals maintained from CDC events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    from_json,
    inline,
    lit,
    lower,
    max_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from ringtally import filesystem
from ringtally.functions.text import fingerprint
from ringtally.operators.calls import (
    AGENT_DAY_KEYS,
    call_and_contact_aggregates,
    get_dated_calls,
    having,
    normalize_calls,
    filter_call_dates,
)
from ringtally.operators.changes import CALL, rejection_reason
from ringtally.operators.joins import join_null_safe, join_skew_safe
from ringtally.scratch import materialize, new_output_path
from ringtally.session import ROWS_PER_TASK, spread
from ringtally.sources.change_log import ChangeLog
from ringtally.sources.stored import StoredTable
from ringtally.sources.tables import (
    CALL_DETAIL_FIELDS,
    CALL_RECORD_SCHEMA,
    SCHEMAS,
    read_calls,
)
from ringtally.streaming.live import LiveTable, StatefulTable
from ringtally.streaming.replay import replay

_RECORD_COLUMNS = [*CALL, *CALL_DETAIL_FIELDS]
_CALL_AGENT_DAY_KEYS = ["call_id", *AGENT_DAY_KEYS]
_OUTCOME_COLUMNS = ["is_contact", "contacted_lead"]
_COUNTED_CALL_SCHEMA = "call_id bigint, client string, agent_key string, call_date date, is_contact boolean, contacted_lead bigint"
_CALL_STATE_SCHEMA = f"{_COUNTED_CALL_SCHEMA}, is_here boolean"


class StreamingCallLanding(LiveTable):
    """Deduplicated call records with their earliest arrival time. Rows with a null date go to `<folder>/quarantine`.

    Batches are deduplicated against the stored date partitions, so duplicates are detected however late they arrive.
    New records are appended; a partition is rewritten only when a duplicate predates the stored record.
    """

    schema = f"{CALL_RECORD_SCHEMA}, first_recorded_at timestamp_ntz"
    partition = "call_date"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = self.side_table("quarantine", SCHEMAS["calls"])

    def _perhaps_redelivered(self, incoming: DataFrame, dates: set[str]) -> DataFrame:
        """Return stored records on `dates` whose hash matches an incoming record. Only hashes are compared."""
        existing = self.table.read(dates)
        digest = fingerprint(*map(col, _RECORD_COLUMNS)).alias("digest")
        if not dates:
            return existing
        matching_digests = (
            filter_call_dates(incoming, dates)
            .select(digest)
            .intersect(existing.select(digest))
        )
        matching_digests = materialize(matching_digests, f"{self.workspace}/digests")
        candidates = (
            existing.select("*", digest)
            .join(matching_digests, "digest", "semi")
            .drop("digest")
        )
        return materialize(candidates, f"{self.workspace}/candidates")

    def _move_forward(self, incoming: DataFrame, existing: DataFrame) -> None:
        """Update `first_recorded_at` for existing records that have an incoming duplicate with an earlier timestamp."""
        earlier = join_null_safe(incoming, existing, _RECORD_COLUMNS).filter(
            col("recorded_at") < col("landed_at")
        )
        updates = earlier.groupBy(*_RECORD_COLUMNS).agg(
            F.min("recorded_at").alias("first_recorded_at")
        )
        updates = materialize(updates, f"{self.workspace}/overtaken")
        if dates := self.table.partitions_of(updates):
            self.table.upsert(updates, _RECORD_COLUMNS, partitions=dates)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.replace(
            batch.filter(col("call_date").isNull()).withColumn(
                "batch_id", lit(batch_id)
            )
        )
        self.table.recover()
        incoming = having(batch, "call_date")
        min_recorded_at = F.min("recorded_at")
        date_stats = incoming.groupBy("call_date").agg(
            count("*"), min_recorded_at.cast("string")
        )
        if not (
            date_stats := date_stats.withColumn(
                "call_date", col("call_date").cast("string")
            ).collect()
        ):
            return
        dates, row_counts, first_arrivals = zip(*date_stats)
        existing = self._perhaps_redelivered(
            incoming, self.table.partitions().intersection(dates)
        )
        existing = existing.withColumnRenamed(
            "first_recorded_at", "landed_at"
        ).withColumn("is_landed", lit(True))
        # Only records ingested out of order can need an earlier `first_recorded_at`.
        out_of_order = existing.filter(
            col("landed_at")
            > array_min(lit(list(first_arrivals)).cast("array<timestamp_ntz>"))
        )
        if not out_of_order.isEmpty():
            self._move_forward(incoming, out_of_order)
        # A single shuffle both co-locates duplicates and limits each date to a few output files.
        bucket = pmod(
            xxhash64(*_RECORD_COLUMNS), lit(max(row_counts) // ROWS_PER_TASK + 1)
        )
        combined = incoming.unionByName(existing, allowMissingColumns=True).withColumn(
            "part", bucket
        )
        deduplicated = (
            spread(combined, "call_date", "part", size=sum(row_counts))
            .groupBy(*_RECORD_COLUMNS, "part")
            .agg(
                min_recorded_at.alias("first_recorded_at"),
                count("is_landed").alias("landed_rows"),
            )
        )
        self.table.append(deduplicated.filter(col("landed_rows") == 0), rebalance=False)


def compute_daily_totals(dated_calls: DataFrame) -> DataFrame:
    """Count calls, contacts and distinct contacted leads per agent and day."""
    unique_contacts = count_distinct("contacted_lead").alias("unique_contacts")
    return dated_calls.groupBy(*AGENT_DAY_KEYS).agg(
        *call_and_contact_aggregates(), unique_contacts
    )


class StreamingCorrectedTotals(StatefulTable):
    """Daily agent totals over a static call log, `base`, updated as CDC events insert, move and delete calls.

    A call's state is its latest change in source order, so stale or duplicate changes cannot revert it.
    The state is stored under every agent-day the call has ever belonged to, and a batch recomputes only those.
    On first start, the log's required columns are stored partitioned by date, so batches can prune other dates.
    """

    sources = ("call_changes",)
    schema = "client string, call_date date, agent_key string, calls bigint, contacts bigint, unique_contacts bigint"
    partition = "call_date"
    keys = (*AGENT_DAY_KEYS,)

    def __init__(self, spark: SparkSession, folder: str, base: DataFrame):
        super().__init__(spark, folder)
        self.base = base
        self.by_date = StoredTable(
            spark, f"{folder}/base", _COUNTED_CALL_SCHEMA, "call_date"
        )
        self.decisions = ChangeLog(
            spark,
            f"{folder}/decisions",
            _CALL_STATE_SCHEMA,
            "call_date",
            _CALL_AGENT_DAY_KEYS,
        )
        self._id_spans = f"{folder}/id_spans.json"

    def start(
        self, input_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if not self.table.batches():
            self.by_date.replace(get_dated_calls(self.base))
            id_bounds = F.min("call_id").alias("lowest"), F.max("call_id").alias(
                "highest"
            )
            id_ranges = (
                self.by_date.read()
                .groupBy("call_date")
                .agg(*id_bounds)
                .agg(to_json(collect_list(struct("*"))))
            )
            filesystem.write_text(self.spark, self._id_spans, id_ranges.first()[0])
            self.table.add(compute_daily_totals(self.by_date.read()), 0)
        return super().start(input_dir, trigger_interval)

    def _base_around(self, calls: DataFrame) -> DataFrame:
        """Read the base partitions whose ID range covers any of `calls`. Mostly sequential IDs make this prune well."""
        id_ranges_json = lit(filesystem.read_text(self.spark, self._id_spans))
        id_ranges = from_json(
            id_ranges_json,
            "array<struct<call_date: date, lowest: bigint, highest: bigint>>",
        )
        matching_ranges = F.filter(
            id_ranges,
            lambda id_range: col("call_id").between(id_range.lowest, id_range.highest),
        )
        return self.by_date.read(
            self.by_date.partitions_of(calls.select(inline(matching_ranges)))
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        agent_day = struct("agent_key", "call_date")
        version = struct(
            when(lower("op") != "delete", agent_day).alias("place"), *_OUTCOME_COLUMNS
        )
        changes_by_call = normalize_calls(
            stream.filter(rejection_reason().isNull())
        ).groupBy(*CALL)
        return changes_by_call.agg(
            max_by(version, "change_id").alias("deciding"),
            collect_set(agent_day).alias("places"),
        )

    def _decided(self, batch: DataFrame) -> DataFrame:
        changed_calls = materialize(batch, f"{self.workspace}/changed")
        change_keys = having(changed_calls.select(*CALL, inline("places")), "call_date")
        base_calls = join_skew_safe(
            self._base_around(changed_calls), changed_calls.select(*CALL), CALL, "semi"
        )
        affected_keys = (
            base_calls.select(*_CALL_AGENT_DAY_KEYS).unionByName(change_keys).distinct()
        )
        is_current = (
            struct("agent_key", "call_date")
            .eqNullSafe(col("deciding.place"))
            .alias("is_here")
        )
        state_updates = affected_keys.join(changed_calls, CALL).select(
            *_CALL_AGENT_DAY_KEYS,
            is_current,
            *(f"deciding.{name}" for name in _OUTCOME_COLUMNS),
        )
        return materialize(state_updates, f"{self.workspace}/decided")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state_updates = self._decided(batch)
        self.decisions.add(state_updates, batch_id)
        affected_days = state_updates.select(*AGENT_DAY_KEYS).distinct()
        dates = self.by_date.partitions_of(affected_days)

        def filter_affected_days(df: DataFrame) -> DataFrame:
            return join_null_safe(
                filter_call_dates(df, dates), affected_days, AGENT_DAY_KEYS, "semi"
            )

        call_states = self.decisions.read(filter_affected_days)
        unchanged = join_null_safe(
            filter_affected_days(self.by_date.read(dates)),
            call_states,
            _CALL_AGENT_DAY_KEYS,
            "anti",
        )
        totals = compute_daily_totals(
            unchanged.unionByName(call_states.filter("is_here").drop("is_here"))
        )
        # An agent-day with no remaining calls gets null totals, which act as a tombstone for its earlier totals.
        self.table.add(
            join_null_safe(affected_days, totals, AGENT_DAY_KEYS, "left"), batch_id + 1
        )

    def result(self) -> DataFrame:
        return having(self.table.read(), "calls")


def run_stream_call_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the call log as a stream into a deduplicated landing table."""
    return replay(
        StreamingCallLanding(spark, output_dir or new_output_path(spark, "live-calls")),
        data_dir,
    )


def run_stream_corrected_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the call log's daily agent totals, then update them by replaying its corrections as a stream."""
    folder = output_dir or new_output_path(spark, "live-totals")
    return replay(
        StreamingCorrectedTotals(spark, folder, read_calls(spark, data_dir)), data_dir
    )

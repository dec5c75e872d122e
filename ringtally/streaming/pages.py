"""Leaderboards updated from a stream of dashboard captures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from ringtally.layouts import is_known_kind
from ringtally.operators.captures import (
    leaderboard_row_positions,
    page_cell,
    page_metric,
    page_status,
)
from ringtally.operators.ranking import BOARDS
from ringtally.operators.scraped import REPORT_KEYS
from ringtally.plans.page_history import upsert_latest_captures
from ringtally.scratch import new_output_path
from ringtally.session import ensure_min_partitions
from ringtally.sources.pages import parse_pages, materialize_parsed_pages
from ringtally.sources.tables import RUN_SCHEMA
from ringtally.streaming.live import LiveTable
from ringtally.streaming.replay import replay

_LEADERBOARD_ENTRY_SCHEMA = (
    "board string, position int, row_pos int, agent string, fresh_bookings bigint"
)


def _leaderboard_entries(board: str) -> Column:
    def build_entry(row_pos: Column, index: Column) -> Column:
        cells = get("table_rows", row_pos)
        return struct(
            lit(board).alias("board"),
            (index + 1).alias("position"),
            row_pos.alias("row_pos"),
            page_cell("agent", cells).alias("agent"),
            page_metric("fresh_bookings", cells).alias("fresh_bookings"),
        )

    return transform(leaderboard_row_positions(board), build_entry)


class StreamingLeaderboards(LiveTable):
    """Top and bottom leaderboards from each day's latest valid capture. Invalid pages go to `<folder>/quarantine`.

    A day's leaderboards are stored in a single row, so a later capture replaces them entirely.
    """

    sources = ("report_pages",)
    schema = f"{RUN_SCHEMA}, places array<struct<{_LEADERBOARD_ENTRY_SCHEMA}>>"
    partition = "report_date"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = self.side_table("quarantine", f"{RUN_SCHEMA}, reason string")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_known_kind())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = col("reason") == "ok"
        parsed_pages = materialize_parsed_pages(
            parse_pages(ensure_min_partitions(batch, "report_id"))
            .withColumn("reason", page_status("fresh_bookings"))
            .withColumn(
                "reason",
                when(is_valid & (size("table_rows") == 0), "no_rows").otherwise(
                    col("reason")
                ),
            )
            .withColumn(
                "places", when(is_valid, concat(*map(_leaderboard_entries, BOARDS)))
            )
            .select(*self.table.schema.names, "reason"),
            self.workspace,
        )
        self.quarantine.replace(
            parsed_pages.filter(~is_valid).withColumn("batch_id", lit(batch_id))
        )
        upsert_latest_captures(self.table, parsed_pages.filter(is_valid))

    def result(self) -> DataFrame:
        entries = self.table.read().select(*REPORT_KEYS, "report_id", inline("places"))
        return entries.select(
            *REPORT_KEYS,
            "board",
            "position",
            "report_id",
            "row_pos",
            "agent",
            "fresh_bookings",
        )


def run_stream_page_leaderboards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the captured pages as a stream to maintain each day's top-ten and bottom-ten leaderboards."""
    return replay(
        StreamingLeaderboards(
            spark, output_dir or new_output_path(spark, "live-boards")
        ),
        data_dir,
    )

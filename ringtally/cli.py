"""Call-centre reports on Spark. Every command except 'query' is safe to rerun after an interruption."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from ringtally import catalog
from ringtally.plans.landing import load_calls_from_database
from ringtally.plans.merge import merge_call_changes, store_calls
from ringtally.plans.page_files import load_page_files
from ringtally.plans.report_files import write_report_files
from ringtally.plans.reports import run_daily_report_run
from ringtally.plans.scorecards import (
    backfill_scorecard,
    publish_scorecard,
    refresh_scorecard,
)
from ringtally.session import build_session
from ringtally.sources.tables import read_table, read_tables
from ringtally.streaming.agents import LiveIdleGaps, LiveScorecard, LiveWallboard
from ringtally.streaming.calls import StreamingCallLanding, StreamingCorrectedTotals
from ringtally.streaming.leads import StreamingAssignmentResponse, StreamingRetryQueue
from ringtally.streaming.pages import StreamingLeaderboards

# Maps each live table to its class and the static tables it needs in addition to its streaming sources.
LIVE_TABLES = {
    "scorecard": (LiveScorecard, ["brand_model"]),
    "wallboard": (LiveWallboard, []),
    "idle-gaps": (LiveIdleGaps, []),
    "call-landing": (StreamingCallLanding, []),
    "corrected-totals": (StreamingCorrectedTotals, ["calls"]),
    "retry-queue": (StreamingRetryQueue, []),
    "assignment-response": (StreamingAssignmentResponse, []),
    "leaderboards": (StreamingLeaderboards, []),
}


def _publish_daily_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish all three report types for every client on one date."""
    manifest = run_daily_report_run(spark, args.input, args.output, args.date)
    manifest.groupBy("report", "published", "status").count().orderBy(
        "report", "published", "status"
    ).show(100, False)


def _write_report_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each report in a date range (default: all dates) as dated HTML and CSV files."""
    inputs = read_tables(spark, args.input, "calls", "brand_model", "report_pages")
    print(
        f"wrote {write_report_files(*inputs, args.output, args.start, args.end).count()} report(s)"
    )


def _publish_scorecard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the scorecard table for a date range (default: all dates)."""
    publish_scorecard(
        *read_tables(spark, args.input, "calls", "brand_model"),
        args.output,
        args.start,
        args.end,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the scorecard, skipping dates completed by an earlier backfill."""
    days = backfill_scorecard(
        *read_tables(spark, args.input, "calls", "brand_model"),
        args.output,
        args.stop_after,
    )
    print(f"published {len(days)} date(s)")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the published scorecard for each client and date with new or late-arriving calls."""
    client_days = refresh_scorecard(
        *read_tables(spark, args.input, "calls", "brand_model"), args.output, args.since
    )
    print(f"redid {client_days.count()} client day(s)")


def _load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the call log and the brand lookup from a database over JDBC."""
    options, column_mapping = (
        file and json.loads(file.read_text())
        for file in (args.options_file, args.columns_file)
    )
    source_args = (args.calls_table, args.lookup_table, args.split_by, args.connections)
    load_calls_from_database(
        spark,
        args.url,
        args.output,
        options,
        *source_args,
        column_mapping,
        args.start,
        args.end,
    )


def _load_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add newly saved HTML files to the table of captured pages."""
    load_page_files(spark, args.files, args.output)


def _merge_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge inserts, updates and deletes into the stored call table."""
    if args.load_calls:
        store_calls(read_table(spark, args.input, "calls"), args.output)
    merge_call_changes(read_table(spark, args.input, "call_changes"), args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a live table by streaming new Parquet files from the input folder."""
    table_cls, static_tables = LIVE_TABLES[args.table]
    live_table = table_cls(
        spark, args.output, *read_tables(spark, args.input, *static_tables)
    )
    live_table.start(args.input, args.every).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query by name and show the result, or write it as Parquet to the new folder <output>/result."""
    query = catalog.queries()[args.name]
    options = {"output_dir": args.output, "cutoff": args.cutoff}
    params = inspect.signature(query).parameters
    result = query(
        spark,
        args.input,
        **{name: value for name, value in options.items() if value and name in params},
    )
    if args.output:
        result.write.parquet(f"{args.output}/result")
    else:
        result.show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ringtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, action: Callable, needs_input: bool = True, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if needs_input:
            subparser.add_argument(
                "--input", required=True, help="the folder that holds <table>.parquet"
            )
        subparser.add_argument(
            "--output", required=needs_output, help="the folder to write to"
        )
        return subparser

    add_command("daily-run", _publish_daily_reports).add_argument(
        "--date", required=True, type=date.fromisoformat
    )
    for command in (
        add_command("report-files", _write_report_files),
        add_command("scorecard", _publish_scorecard),
    ):
        command.add_argument("--start", type=date.fromisoformat, help="the first date")
        command.add_argument("--end", type=date.fromisoformat, help="the last date")
    add_command("backfill", _backfill).add_argument(
        "--stop-after", type=date.fromisoformat, help="the last date to do now"
    )
    refresh = add_command("refresh", _refresh)
    refresh.add_argument(
        "--since",
        required=True,
        type=datetime.fromisoformat,
        help="the earliest new recorded_at",
    )

    database = add_command("load-database", _load_database, needs_input=False)
    database.add_argument("--url", required=True, help="the JDBC URL")
    database.add_argument(
        "--options-file",
        type=Path,
        help="a JSON object of JDBC options, such as user and password",
    )
    database.add_argument(
        "--calls-table", default="calls", help="a table, or '(SELECT ...) alias'"
    )
    database.add_argument("--lookup-table", default="brand_model")
    database.add_argument(
        "--split-by",
        default="call_id",
        help="an integer column to divide the reading by",
    )
    database.add_argument("--connections", type=int, default=8)
    database.add_argument(
        "--columns-file",
        type=Path,
        help="a JSON object from the database's column names to ours",
    )
    database.add_argument(
        "--start", type=date.fromisoformat, help="the first call date to load"
    )
    database.add_argument(
        "--end", type=date.fromisoformat, help="the last call date to load"
    )

    pages = add_command("load-pages", _load_pages, needs_input=False)
    pages.add_argument(
        "--files",
        required=True,
        help="the folder that holds client=*/kind=*/report_date=*/*.html",
    )
    merge = add_command("merge-changes", _merge_changes)
    merge.add_argument(
        "--load-calls",
        action="store_true",
        help="first store the calls; for the first merge only",
    )
    stream = add_command("stream", _stream)
    stream.add_argument("table", choices=LIVE_TABLES)
    stream.add_argument(
        "--every",
        help="an interval like '1 minute'; without it, the job stops when it has caught up",
    )
    query = add_command("query", _run_query, needs_output=False)
    query.add_argument(
        "name",
        choices=catalog.queries(),
        metavar="NAME",
        help="one of those that 'list' shows",
    )
    query.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="for a learned model, the first date not to train on",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(catalog.queries().items()):
            print(f"{name:30}{query.__doc__}")
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("ringtally").setLevel(logging.INFO)
        args.action(build_session(), args)

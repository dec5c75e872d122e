"""End-to-end tests of the call, insurance and booking reports against a Python reference implementation."""

import csv
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pytest

from ringtally import catalog
from ringtally.cli import main
from ringtally.operators import scraped_queries
from ringtally.operators.dashboard import KPI_LABELS
from ringtally.plans import report_files, reports
from tests.support.pages import (
    HtmlTreeBuilder,
    make_dashboard_page,
    get_latest_pages,
    read_pages,
    parse_html_tables,
)
from tests.support.tables import (
    DEFAULT_DATE,
    assert_same_rows,
    get_data_file_mtimes,
    frame,
    records,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

METRIC_HEADERS = ["Calls", "Contacts", "Fresh Appt", "Cancel", "Re-Appt"]


def read_exported_csv(output_dir: str, report: dict) -> list[list[str]]:
    path = Path(
        output_dir,
        "exports",
        f"report_date={report['report_date']}",
        f"{report['export_name']}.csv",
    )
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def expected_insurance_status(page) -> str:
    if page.tile is None or page.fault():
        return "bad_page"
    if not {"creName", *METRIC_HEADERS} <= set(page.headers):
        return "missing_column"
    if not page.rows:
        return "no_rows"
    return page.fault(*METRIC_HEADERS) or (
        "ok" if sum(page.numbers("Calls")) else "zero_calls"
    )


def expected_report(page) -> dict:
    """Return a page's expected status, title, KPIs and leaderboards. Leaderboards are null if it is unpublished."""
    label = f"{page['client']} - {page['report_date']:%d-%m-%Y}"
    if page["kind"] == "booking":
        report = {
            "status": page.fault("Calls", "FreshBookings") or "ok",
            "title": f"Call Report - {label}",
        }
        published = report["status"] == "ok"
    else:
        report = {
            "status": expected_insurance_status(page),
            "title": f"Call Report(INS) - {label}",
            **dict.fromkeys(KPI_LABELS),
        }
        published = report["status"] != "bad_page" and not page.fault("Fresh Appt")
        if report["status"] == "ok":
            calls, contacts, *other_totals = (
                sum(page.numbers(header)) for header in METRIC_HEADERS
            )
            agents = sum(name is not None for name in page.column("creName"))
            calls_per_agent = round(calls / agents) if agents else None
            contact_pct = round(contacts / calls * 100)
            report |= zip(
                KPI_LABELS,
                [
                    agents,
                    page.tile,
                    calls,
                    calls_per_agent,
                    contacts,
                    contact_pct,
                    *other_totals,
                ],
            )
    leaderboards = {
        f"{board}_rows": page.board(board) if published else None
        for board in ("top", "bottom")
    }
    return {"report_id": page["report_id"], **report, **leaderboards}


def expected_dashboard_table(kpis: dict) -> list[list[str]]:
    return [
        list(KPI_LABELS.values()),
        ["" if kpis[name] is None else str(kpis[name]) for name in KPI_LABELS],
    ]


def check_page_reports(spark, data_dir, output_dir, kind, run_report):
    pages = {
        page["report_id"]: page for page in read_pages(data_dir) if page["kind"] == kind
    }
    result = run_report(spark, data_dir, output_dir)
    assert_same_rows(
        result.drop("html"), [expected_report(page) for page in pages.values()]
    )
    for report in records(result):
        assert (report["html"] is None) == (report["top_rows"] is None)
        if report["html"]:
            leaderboards = [
                pages[report["report_id"]].padded(report[column])
                for column in ("top_rows", "bottom_rows")
            ]
            assert (
                parse_html_tables(report["html"])
                == ([expected_dashboard_table(report)] if kind == "insurance" else [])
                + leaderboards
            )

    manifest = reports.manifest_table(spark, output_dir).read()
    documents = reports.document_table(spark, output_dir).read()
    assert to_sorted_tuples(manifest, "report_id", "status") == to_sorted_tuples(
        result, "report_id", "status"
    )
    assert to_sorted_tuples(documents, "report_id", "html") == to_sorted_tuples(
        result.dropna(subset="html"), "report_id", "html"
    )
    assert len(get_data_file_mtimes(f"{output_dir}/exports")) == documents.count() > 0
    for report in records(manifest.filter("published")):
        page = pages[report["report_id"]]
        assert read_exported_csv(output_dir, report) == page.padded(
            range(len(page.rows))
        )


def test_insurance_report(spark, data_dir, output_dir):
    check_page_reports(
        spark, data_dir, output_dir, "insurance", reports.run_insurance_report
    )


def test_booking_report(spark, data_dir, output_dir):
    check_page_reports(
        spark, data_dir, output_dir, "booking", reports.run_booking_report
    )


def expected_scorecard_tables(data_dir) -> dict[tuple, list[list[str]]]:
    tables = defaultdict(list)
    specification = catalog.specifications()["export_call_scorecards"]
    for record in records(run_sql(data_dir, specification).sort_by("record_no")):
        tables[record["client"], record["report_date"]].append(record["fields"])
    return tables


def test_call_report(spark, data_dir, output_dir):
    expected = expected_scorecard_tables(data_dir)
    result = records(reports.run_call_report(spark, data_dir, output_dir))
    assert {
        (row["client"], row["report_date"]): [row["headers"], *row["table_rows"]]
        for row in result
    } == expected
    documents = records(reports.document_table(spark, output_dir).read())
    assert sorted(document["html"] for document in documents) == sorted(
        row["html"] for row in result
    )
    for document in documents:
        client = document["client"]
        day = document["report_date"]
        assert document["title"] == f"Call Report - {client} - {day}"
        assert str(day) in document["export_name"]
        assert (
            parse_html_tables(document["html"])
            == [expected[client, day]]
            == [read_exported_csv(output_dir, document)]
        )
    for tag, style in {"table": "width:100%", "th": "#A3C1DA", "td": "#FFFFFF"}.items():
        assert all(
            style in node.attributes["style"]
            for node in HtmlTreeBuilder(documents[0]["html"]).root.all(tag)
        )


def test_daily_manifest_lists_all_reports_for_date(spark, data_dir):
    expected = [
        (
            client,
            "calls",
            None,
            "ok",
            f"Call Report - {client} - {day}",
            True,
            len(table) - 1,
        )
        for (client, day), table in expected_scorecard_tables(data_dir).items()
        if day == DEFAULT_DATE
    ]
    for page in get_latest_pages(
        page
        for page in read_pages(data_dir)
        if page.layout and page["report_date"] == DEFAULT_DATE
    ):
        report = expected_report(page)
        published = report["top_rows"] is not None
        outcome = (
            report["status"],
            report["title"],
            published,
            len(page.rows) * published,
        )
        expected.append((page["client"], page["kind"], page["report_id"], *outcome))
    manifest = reports.run_daily_report_run(spark, data_dir, report_date=DEFAULT_DATE)
    assert_same_rows(manifest, [dict(zip(manifest.columns, row)) for row in expected])


def test_daily_rerun_overwrites_only_its_date_and_unpublishes_failed_reports(
    spark, output_dir
):
    next_day = date(2024, 1, 16)
    calls = frame(spark, "calls", [{}, {"call_date": next_day}])
    lookup = frame(spark, "brand_model", [])
    pages = [
        make_dashboard_page([["Ana", 1, 1]], report_id=1),
        make_dashboard_page([["Bo", 1, 1]], report_id=2, client="South"),
    ]
    for day in (DEFAULT_DATE, next_day):
        reports.publish_daily_reports(
            calls, lookup, frame(spark, "report_pages", pages), output_dir, day
        )
    mtimes_before = get_data_file_mtimes(output_dir)

    later_capture = {"captured_at": datetime(2024, 1, 15, 23)}
    pages.append(make_dashboard_page([["Ana", 2, "n/a"]], report_id=3, **later_capture))
    pages.append(
        make_dashboard_page(
            [["Bo", 2, 2]], report_id=4, client="South", **later_capture
        )
    )
    manifest = reports.publish_daily_reports(
        calls, lookup, frame(spark, "report_pages", pages), output_dir, DEFAULT_DATE
    )
    assert to_sorted_tuples(manifest, "report_id", "status") == [
        (None, "ok"),
        (3, "bad_metric"),
        (4, "ok"),
    ]
    documents = reports.document_table(spark, output_dir).read([str(DEFAULT_DATE)])
    assert to_sorted_tuples(documents, "report_id") == [(None,), (4,)]
    assert read_exported_csv(output_dir, records(documents.filter("report_id = 4"))[0])[
        1:
    ] == [["Bo", "2", "2"]]
    assert (
        read_exported_csv(output_dir, records(manifest.filter("report_id = 3"))[0])
        == []
    )
    assert {
        name: mtime for name, mtime in mtimes_before.items() if str(next_day) in name
    }.items() <= get_data_file_mtimes(output_dir).items()


@pytest.fixture(scope="module")
def changing_input(tmp_path_factory):
    """Write before and after snapshots of the input tables and return their directories.

    In the second, a call changes date, a client is removed, a page becomes invalid and one date has no input.
    """

    def make_pages(report_id, bookings, **overrides):
        insurance = make_dashboard_page(
            [["Ana", 2, 1, bookings, 0, 0]],
            ["creName", *METRIC_HEADERS],
            "insurance",
            **overrides,
        )
        booking = make_dashboard_page([["Ana", 2, bookings]], **overrides)
        return [
            insurance | {"report_id": report_id},
            booking | {"report_id": report_id + 10},
        ]

    base_dir = tmp_path_factory.mktemp("changing")
    next_day = date(2024, 1, 16)
    unchanged = make_pages(4, 1, client="West")
    before = {
        "calls": [{}, {"call_date": next_day}, {"client": "South"}],
        "report_pages": make_pages(1, 1)
        + make_pages(2, 1, client="South")
        + make_pages(3, 1, report_date=next_day)
        + unchanged,
    }
    after = {"calls": [{}, {}], "report_pages": make_pages(1, "n/a") + unchanged}
    return write_tables(base_dir / "before", **before), write_tables(
        base_dir / "after", **after
    )


@pytest.mark.parametrize(
    "job", ["call_report", "insurance_report", "booking_report", "daily_report_run"]
)
def test_rerun_on_changed_input_matches_fresh_run(spark, changing_input, tmp_path, job):
    def run_job(data_dir, output_name):
        output_dir = str(tmp_path / output_name)
        result = catalog.queries()[job](spark, data_dir, output_dir)
        tables = [
            result,
            reports.manifest_table(spark, output_dir).read(),
            reports.document_table(spark, output_dir).read(),
        ]
        exports = {
            path.name: content
            for path in Path(output_dir).rglob("*.csv")
            if (content := path.read_text())
        }
        return exports, [sorted(map(repr, table.collect())) for table in tables]

    before, after = changing_input
    first = run_job(before, "reused")
    rerun = run_job(after, "reused")
    fresh = run_job(after, "fresh")
    assert rerun == fresh
    assert len(first[0]) > len(fresh[0]) > 0


def test_run_preserves_other_report_kinds_and_dates(spark, changing_input, output_dir):
    before, _ = changing_input
    reports.run_booking_report(spark, before, output_dir)
    empty_pages = frame(spark, "report_pages", [])
    export_mtimes = get_data_file_mtimes(f"{output_dir}/exports")
    reports.publish_insurance_reports(empty_pages, output_dir)
    assert get_data_file_mtimes(f"{output_dir}/exports") == export_mtimes
    reports.publish_booking_reports(empty_pages, output_dir, end=DEFAULT_DATE)
    (remaining_report,) = records(reports.manifest_table(spark, output_dir).read())
    assert remaining_report["report_id"] == 13 and read_exported_csv(
        output_dir, remaining_report
    )


def test_published_reports_have_dated_html_and_csv_in_client_directory(
    spark, data_dir, output_dir
):
    tables = {
        (client, "calls", day): table
        for (client, day), table in expected_scorecard_tables(data_dir).items()
    }
    for page in get_latest_pages(page for page in read_pages(data_dir) if page.layout):
        if expected_report(page)["top_rows"] is not None:
            table = [list(cells) for cells in page.padded(range(len(page.rows)))]
            for header in (
                ["Fresh Appt"]
                if page["kind"] == "insurance"
                else ["FreshBookings", "Calls"]
            ):
                for cells, value in zip(table[1:], page.numbers(header)):
                    cells[page.headers.index(header)] = str(value)
            tables[page["client"], page["kind"], page["report_date"]] = table
    result = report_files.run_dated_report_files(spark, data_dir, output_dir)
    expected = [
        dict(
            zip(
                result.columns,
                (client, kind, day, record_no, f"{kind}-{day}.csv", fields),
            )
        )
        for (client, kind, day), table in tables.items()
        for record_no, fields in enumerate(table)
    ]
    assert_same_rows(result, expected)

    documents = list(Path(output_dir).rglob("*.html"))
    assert (
        len(get_data_file_mtimes(output_dir)) == 2 * len(documents) == 2 * len(tables)
    )
    assert len({path.parent for path in documents}) == len(
        {(client, day) for client, _, day in tables}
    )
    for path in Path(output_dir).rglob("calls-*.html"):
        with path.with_suffix(".csv").open(newline="", encoding="utf-8") as csv_file:
            assert parse_html_tables(path.read_bytes().decode()) == [
                list(csv.reader(csv_file))
            ]


def test_report_files_are_overwritten_and_unpublished_only_within_date_range(
    spark, changing_input, tmp_path
):
    def run_export(data_dir, name, *date_args):
        main(
            [
                "report-files",
                "--input",
                data_dir,
                "--output",
                str(tmp_path / name),
                *date_args,
            ]
        )
        return {
            file: text
            for file in get_data_file_mtimes(tmp_path / name)
            if (text := (tmp_path / name / file).read_text())
        }

    before, after = changing_input
    first = run_export(before, "reused")
    fresh = run_export(after, "fresh")
    next_day_files = {
        file: text for file, text in first.items() if "2024-01-16" in file
    }
    assert (len(first), len(fresh), len(next_day_files)) == (22, 6, 6)
    assert (
        run_export(after, "reused", "--end", str(DEFAULT_DATE))
        == fresh | next_day_files
    )


def test_styled_dashboards_render_expected_kpis(spark, awkward_dir):
    kpis = records(run_sql(awkward_dir, catalog.specifications()["kpi_dashboard"]))
    styled = dict(scraped_queries.run_style_html(spark, awkward_dir).collect())
    expected = {row["report_id"]: [expected_dashboard_table(row)] for row in kpis}
    assert {key: parse_html_tables(html) for key, html in styled.items()} == expected
    assert not any("<td>" in html or "<th>" in html for html in styled.values())

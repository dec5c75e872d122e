import pytest

from ringtally import catalog
from ringtally.cli import main
from ringtally.sources.pages import run_extract_table_rows
from ringtally.sources.tables import read_pages
from tests.support.pages import make_dashboard_page
from tests.support.tables import frame, to_sorted_tuples, write_tables


@pytest.fixture
def folders(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path / "input",
        calls=[{"call_id": 1, "agent": "Ana"}, {"call_id": 2, "agent": "Bo"}],
        call_changes=[{"change_id": 1, "op": "delete", "call_id": 1}],
        report_pages=[make_dashboard_page([["Ana", 1, "x"]], report_id=1)],
    )
    return ["--input", data_dir, "--output", output_dir]


def test_daily_run_prints_its_outcome(spark, folders, output_dir, capsys):
    main(["daily-run", "--date", "2024-01-15", *folders])
    assert "bad_metric" in capsys.readouterr().out
    assert to_sorted_tuples(spark.read.parquet(f"{output_dir}/documents"), "title") == [
        ("Call Report - North - 2024-01-15",)
    ]


@pytest.mark.parametrize(
    "command",
    [
        ["scorecard", "--start", "2024-01-15"],
        ["backfill"],
        ["refresh", "--since", "2024-01-15T12:00"],
    ],
)
def test_scorecard_commands(spark, folders, output_dir, command):
    main([*command, *folders])
    assert to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/scorecard"), "position", "agent"
    ) == [(1, "Ana"), (2, "Bo")]


def test_load_pages_ingests_each_page_once(spark, tmp_path, output_dir):
    def save_and_load(client, filename, content):
        partition_dir = (
            tmp_path
            / "saved"
            / f"client={client}"
            / "kind=booking"
            / "report_date=2024-01-15"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / filename).write_bytes(content)
        main(["load-pages", "--files", str(tmp_path / "saved"), "--output", output_dir])

    html = make_dashboard_page([["Zoé", 1, 1]])["html"]
    save_and_load("007", "evening.html", html.encode())
    save_and_load("007", "notes.txt", b"no page")
    # Synthetic case: a wrong encoding must corrupt only the characters that cannot be decoded.
    save_and_load("North", "evening.html", html.encode("latin-1"))
    assert to_sorted_tuples(read_pages(spark, output_dir), "report_id", "client") == [
        (1, "007"),
        (2, "North"),
    ]
    names = [
        cells[0]
        for _, cells in to_sorted_tuples(
            run_extract_table_rows(spark, output_dir), "report_id", "cells"
        )
    ]
    assert names == ["Zoé", "Zo\ufffd"]


def test_load_pages_accepts_empty_input_but_rejects_invalid_layout(
    spark, tmp_path, output_dir
):
    command = ["load-pages", "--files", str(tmp_path), "--output", output_dir]
    main(command)
    (tmp_path / "stray.html").write_text("<p>")
    with pytest.raises(ValueError, match="folder layout .* client, kind, report_date"):
        main(command)


def test_merge_changes(spark, folders, output_dir):
    main(["merge-changes", "--load-calls", *folders])
    assert to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/merged_calls"), "call_id"
    ) == [(2,)]


def test_stream_processes_available_input_and_stops(spark, tmp_path, output_dir):
    frame(spark, "calls", [{"call_id": 1}, {"call_id": 1}]).write.parquet(
        str(tmp_path / "inbox" / "calls.parquet")
    )
    main(
        [
            "stream",
            "call-landing",
            "--input",
            str(tmp_path / "inbox"),
            "--output",
            output_dir,
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(f"{output_dir}/table"), "call_id") == [
        (1,)
    ]


def test_query_writes_its_result(spark, folders, output_dir):
    main(["query", "call_log_dashboard", *folders])
    assert to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/result"), "agents", "calls"
    ) == [(2, 2)]


def test_list_describes_every_query_in_one_line(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(catalog.queries())
    assert all(line.endswith(".") for line in lines)

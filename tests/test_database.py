"""Tests for JDBC loading, using an embedded in-memory Derby database that needs no server."""

import uuid
from datetime import date

import pytest

from ringtally.cli import main
from ringtally.sources.tables import read_tables
from tests.support.tables import frame


def create_database(**tables) -> str:
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.toDF(*map(str.upper, df.columns)).coalesce(1).write.jdbc(
            f"{url};create=true", name
        )
    return url


@pytest.fixture
def small_database(spark):
    calls = frame(
        spark,
        "calls",
        [
            {"call_id": 1, "model": "Alto"},
            {"call_id": 1, "model": "Alto"},
            {"agent": "Ana"},
        ],
    )
    return create_database(
        calls=calls,
        brand_model=frame(spark, "brand_model", [{"model": "ALTO"}, {"model": "alto"}]),
    )


def test_load_database_reads_jdbc_options_from_file(
    spark, small_database, tmp_path, output_dir
):
    options_file = tmp_path / "options.json"
    options_file.write_text('{"fetchsize": "2"}')
    main(
        [
            "load-database",
            "--url",
            small_database,
            "--options-file",
            str(options_file),
            "--output",
            output_dir,
        ]
    )
    assert [
        table.count()
        for table in read_tables(spark, output_dir, "calls", "brand_model")
    ] == [3, 2]

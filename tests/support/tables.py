"""Helpers for building small input tables and comparing results."""

import math
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ringtally.catalog import prepend_shared_definitions
from ringtally.sources.tables import SCHEMAS

DEFAULT_DATE = date(2024, 1, 15)
DEFAULT_TIMESTAMP = datetime(2024, 1, 15, 20)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_DEFAULTS = {
    "client": "North",
    "kind": "insurance",
    "call_date": DEFAULT_DATE,
    "report_date": DEFAULT_DATE,
    "recorded_at": DEFAULT_TIMESTAMP,
    "captured_at": DEFAULT_TIMESTAMP,
    "changed_at": DEFAULT_TIMESTAMP,
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an input table. Omitted columns take their value from `_DEFAULTS`, or are null if they have no default."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    return pa.Table.from_pylist([_DEFAULTS | row for row in rows], schema)


def frame(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement with the specifications' shared definitions prepended, and return its rows."""
    return run_sql(data_dir, prepend_shared_definitions(statement)).to_pylist()


def group_rows(rows, *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in records(rows):
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def records(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(rows, DataFrame):
        return [row.asDict(recursive=True) for row in rows.collect()]
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted in ascending order with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows in any order, comparing doubles with a relative tolerance."""

    def get_non_float_key(row: dict) -> str:
        return repr(
            [
                (column, row[column])
                for column in sorted(row)
                if not isinstance(row[column], float)
            ]
        )

    actual, expected = (
        sorted(records(rows), key=get_non_float_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert get_non_float_key(actual_row) == get_non_float_key(expected_row)
        for column, value in expected_row.items():
            if isinstance(value, float):
                assert math.isclose(
                    actual_row[column], value, rel_tol=tolerance, abs_tol=1e-12
                ), (column, actual_row, expected_row)
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, as `explain` would print it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_data_file_mtimes(data_dir) -> dict[str, int]:
    """Map each data file under a directory to its modification time, to detect which files a job changed."""
    files = (
        path
        for path in Path(data_dir).rglob("[!._]*")
        if path.is_file() and "_journal" not in path.parts
    )
    return {str(path.relative_to(data_dir)): path.stat().st_mtime_ns for path in files}

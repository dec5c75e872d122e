"""Check that every query with a SQL specification matches the result of running that SQL in DuckDB."""

import re

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from ringtally import catalog
from tests.support.running import started_queries
from tests.support.tables import assert_same_rows, get_physical_plan, run_sql

SPECIFICATIONS = catalog.specifications()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    with started_queries(request, spark, data_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", SPECIFICATIONS)
def test_query_matches_its_specification(results, data_dir, name):
    (result_df, rows), expected = results[name].result(), run_sql(
        data_dir, SPECIFICATIONS[name]
    )
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == expected_schema.simpleString()
    assert expected.num_rows > 0
    assert_same_rows(rows, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )

"""Tests that block-partitioned window operations match a single window partitioned by key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lag,
    lead,
    lit,
    nullif,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from ringtally.operators.sequences import with_row_number, with_lag_and_lead
from tests.support.tables import assert_same_rows


@pytest.fixture
def rows(spark):
    sampled = spark.range(-200, 200).filter(F.hash("id") % 3 == 0)
    return sampled.withColumn("key", nullif(pmod(xxhash64("id"), lit(3)), lit(0)))


@pytest.fixture(params=[1, 10, 40, 1_000])
def block(request, spark):
    return floor((col("id") + 200) / request.param)


def test_with_row_number_matches_single_window(rows, block):
    expected = rows.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(with_row_number(rows, ["key"], block, ["id"], "place"), expected)


def test_with_lag_and_lead_matches_single_window(rows, block):
    window = Window.partitionBy("key").orderBy("id")
    value = struct("id")
    expected = rows.withColumns(
        {"previous": lag(value).over(window), "next": lead(value).over(window)}
    )
    assert_same_rows(with_lag_and_lead(rows, ["key"], block, ["id"], ["id"]), expected)

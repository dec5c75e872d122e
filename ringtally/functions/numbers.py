"""Strict integer parsing, aggregation helpers, and the two rounding modes used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    exp,
    get,
    lit,
    nullif,
    rint,
    size,
    sort_array,
    trim,
    try_sum,
    when,
)


def parse_integer(text: Column, data_type: str = "long") -> Column:
    """Parse ASCII digits with an optional sign. Return null for any other input or on overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def parse_metric(cell: Column) -> Column:
    """Parse a dashboard cell as an integer: ' 12 ', '+3' and '007' are valid; '', '1,234' and '3.0' return null."""
    return parse_integer(trim(cell))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def percent_half_up(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage rounded half up, or null if the denominator is 0.

    Integer arithmetic avoids floating-point error: 23 of 40 is 58, where doubles would give 57.
    """
    return integer_divide(
        numerator * 200 + denominator, nullif(denominator, lit(0)) * 2
    )


def round_half_even(value: Column) -> Column:
    """Round a double to the nearest integer, with ties to even (banker's rounding)."""
    return rint(value).try_cast("long")


def percent_label(percent: Column) -> Column:
    """Format a percentage as a string like '58%', preserving nulls."""
    return concat(percent.cast("string"), lit("%"))


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match `condition`, returning 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def strict_sum(column: str) -> Column:
    """Sum a column, returning null if any value is null or the sum overflows."""
    return when(F.count(column) == F.count("*"), try_sum(column))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def array_median(values: Column) -> Column:
    """Return the median of a numeric array, averaging the two middle values if its length is even."""
    sorted_values = sort_array(values)
    count = size(values)
    lower, upper = (integer_divide(n, 2).cast("int") for n in (count - 1, count))
    return (get(sorted_values, lower) + get(sorted_values, upper)) / 2


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))

"""Column expressions for report table rows, stored as string arrays whose positions correspond to the headers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_repeat,
    concat,
    get,
    lit,
    replace,
    size,
    transform,
    when,
)

from ringtally.functions.text import as_text


def get_cell_by_header(header: Column, headers: Column, cells: Column) -> Column:
    """Return the cell at the first exact match of `header`, or null if the header or the cell is missing."""
    return get(cells, array_position(headers, header).cast("int") - 1)


def pad_cells(cells: Column, width: Column) -> Column:
    """Right-pad a row to `width` with empty strings. Longer rows are not truncated."""
    return concat(cells, array_repeat(lit(""), width - size(cells)))


def csv_record(fields: Column) -> Column:
    """Serialize a string array as one CSV record, quoting fields only when necessary."""

    def quote_if_needed(field: Column) -> Column:
        escaped = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[",\r\n]'), escaped).otherwise(as_text(field))

    record = array_join(transform(fields, quote_if_needed), ",")
    # Quote a single empty field, because CSV readers skip blank lines.
    return when((size(fields) == 1) & (as_text(get(fields, 0)) == ""), '""').otherwise(
        record
    )

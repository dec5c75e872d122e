"""Render display tables and HTML documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    sort_array,
    struct,
)

from ringtally.functions.markup import html_element, escape_html, html_table
from ringtally.functions.text import as_text

# Format arguments: the title, then the sections.
DOCUMENT_TEMPLATE = (
    '<!DOCTYPE html><html><head><meta charset="utf-8"><title>%1$s</title><style>'
    "body { font: 14px system-ui, sans-serif; margin: 2em; } "
    "h1 { font-size: 1.4em; } h2 { font-size: 1.1em; margin-top: 2em; } "
    "td, th { border-bottom: 1px solid #d0d4da; padding: 0.3em 0.9em; text-align: left; }"
    "</style></head><body><h1>%1$s</h1>%2$s<p>The export of this report holds the complete table.</p></body></html>"
)


def project_labels(
    df: DataFrame, labels: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, followed by the columns in `labels` aliased to their display labels."""
    return df.select(
        *keep, *(col(column).alias(label) for column, label in labels.items())
    )


def display_cells(labels: Mapping[str, str]) -> Column:
    """Return the columns in `labels` as an array of display strings."""
    return array(*(as_text(col(column)) for column in labels))


def display_headers(labels: Mapping[str, str]) -> Column:
    """Return the display labels as an array of headers."""
    return lit(list(labels.values()))


def collect_table_rows(
    rows: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Collect the `cells` of each key's rows into one ordered array, `table_rows`.

    Intended for outputs with one document per key, where the array holds no more data than the document itself.
    """
    return rows.groupBy(*keys).agg(
        sort_array(collect_list(struct(order_col, "cells")))["cells"].alias(
            "table_rows"
        )
    )


def render_html_table(
    tables: DataFrame,
    rows: DataFrame,
    keys: Sequence[str] = ("report_id",),
    order_col: str = "row_pos",
) -> DataFrame:
    """Add an `html` column to `tables`, rendered from each table's `headers` and row `cells`, escaped and padded."""
    return (
        tables.join(collect_table_rows(rows, keys, order_col), list(keys), "left")
        .withColumn("html", html_table(col("headers"), coalesce("table_rows", array())))
        .drop("table_rows")
    )


def compose_report(
    title: Column, sections: Mapping[str, Column], template: str = DOCUMENT_TEMPLATE
) -> Column:
    """Build an HTML document with each section's markup under its heading, omitting null sections."""
    body = (
        concat(html_element("h2", escape_html(lit(heading))), markup)
        for heading, markup in sections.items()
    )
    return format_string(template, escape_html(title), concat_ws("", *body))

"""Extract the agent table's headers and cells, and the KPI tile, from captured dashboard pages.

Parsing is the only step that needs Python. It runs once per page, in the task that reads the page, and only
the extracted text is passed on to native Spark operators.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ringtally.layouts import get_layout_value
from ringtally.scratch import materialize
from ringtally.session import cap_size_settings, configured
from ringtally.sources.page_outline import PageOutline
from ringtally.sources.tables import read_pages
from ringtally.task_rows import slice_batches

_INPUT_COLUMNS = ["html", "table_id", "tile_id"]
# Keep batches small: as Python objects, pages and their cells take many times more memory than the raw HTML.
_HTML_BATCH_BYTES = 1 << 20
_PARSED_PAGE_SCHEMA = pa.schema(
    {
        "header_status": pa.string(),
        "headers": pa.list_(pa.string()),
        "table_rows": pa.list_(pa.list_(pa.string())),
        "data_avail": pa.string(),
    }
)


def parse_page(html: str | None, table_id: str | None, tile_id: str | None) -> dict:
    """Parse one page into the fields described in `parse_pages`, omitting any that are missing."""
    page = PageOutline(html or "", {table_id, tile_id} - {None})
    table = page.by_id.get(table_id)
    tile = page.by_id.get(tile_id)
    parsed = {"header_status": "no_table"}
    if tile:
        parsed["data_avail"] = page.text(tile)
    if table:
        rows = page.within(table, "tbody", "tr")
        parsed["table_rows"] = [
            [page.text(cell) for cell in page.within(row, "td")] for row in rows
        ]
        header_divs = [
            page.within(header, "div") for header in page.within(table, "thead", "th")
        ]
        parsed["header_status"] = "ok" if all(header_divs) else "no_header_div"
        if all(header_divs):
            parsed["headers"] = [page.text(divs[0]) for divs in header_divs]
    return parsed


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html", _HTML_BATCH_BYTES):
        parsed = [
            parse_page(*page)
            for page in zip(*(batch[name].to_pylist() for name in _INPUT_COLUMNS))
        ]
        passthrough = batch.drop_columns(_INPUT_COLUMNS)
        extracted = pa.RecordBatch.from_pylist(parsed, schema=_PARSED_PAGE_SCHEMA)
        yield pa.RecordBatch.from_arrays(
            passthrough.columns + extracted.columns,
            passthrough.schema.names + _PARSED_PAGE_SCHEMA.names,
        )


def parse_pages(
    pages: DataFrame,
    table_id: str | None = None,
    tile_id: str | None = None,
    tile_only: bool = False,
) -> DataFrame:
    """Replace each page's `html` with the parsed columns below. Element ids default to the layout for its `kind`.

    - `header_status`: 'no_table', 'no_header_div' (a header cell has no label div) or 'ok'.
    - `headers`: the text of the first div in each header cell; null unless the status is 'ok'.
    - `table_rows`: the cell text of each body row, neither padded nor validated; null if there is no table.
    - `data_avail`: the text of the KPI tile, never cast to a number; null if there is no tile.
    """
    schema = StructType(
        pages.drop(*_INPUT_COLUMNS).schema.fields
        + from_arrow_schema(_PARSED_PAGE_SCHEMA).fields
    )
    id_columns = {
        "table_id": (
            lit(table_id)
            if table_id
            else get_layout_value(lambda layout: layout.table_id)
        ),
        "tile_id": (
            lit(tile_id) if tile_id else get_layout_value(lambda layout: layout.tile_id)
        ),
    }
    if tile_only:
        id_columns["table_id"] = lit(None).cast("string")
    return pages.withColumns(id_columns).mapInArrow(_parse_batches, schema)


def materialize_parsed_pages(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame derived from `parse_pages`, using small Arrow batches to limit Python worker memory.

    By default, Spark sends a worker up to 10,000 pages per batch, and sends the next before the previous is freed.
    Batch size is a session setting, so it must be overridden while the action runs.
    """
    spark = df.sparkSession
    with configured(
        spark,
        cap_size_settings(
            spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _HTML_BATCH_BYTES}
        ),
    ):
        return materialize(df, folder)


def explode_table_rows(parsed_pages: DataFrame, *columns: str) -> DataFrame:
    """Explode `table_rows` into one row per body row, with `columns`, a zero-based `row_pos` and `cells`."""
    return parsed_pages.select(
        *columns, posexplode("table_rows").alias("row_pos", "cells")
    )


def extract_table_headers(pages: DataFrame, table_id: str | None = None) -> DataFrame:
    """Extract the column headers of each page's agent table, with a status that explains missing headers."""
    parsed_pages = parse_pages(pages.select("report_id", "kind", "html"), table_id)
    return materialize_parsed_pages(
        parsed_pages.select(
            "report_id", col("header_status").alias("status"), "headers"
        )
    )


def extract_table_rows(pages: DataFrame, table_id: str | None = None) -> DataFrame:
    """Extract every body row of each page's agent table as an array of cell strings."""
    parsed_pages = parse_pages(pages.select("report_id", "kind", "html"), table_id)
    return materialize_parsed_pages(explode_table_rows(parsed_pages, "report_id"))


def extract_kpi_tile(pages: DataFrame, tile_id: str | None = None) -> DataFrame:
    """Extract the text of each page's KPI tile, which shows the leads available to call."""
    parsed_pages = parse_pages(
        pages.select("report_id", "kind", "html"), tile_id=tile_id, tile_only=True
    )
    return materialize_parsed_pages(parsed_pages.select("report_id", "data_avail"))


def run_extract_table_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured pages and extract the agent table's column headers from each."""
    return extract_table_headers(read_pages(spark, data_dir))


def run_extract_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured pages and extract the agent table's body rows from each."""
    return extract_table_rows(read_pages(spark, data_dir))


def run_extract_kpi_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured pages and extract the available-leads KPI tile from each."""
    return extract_kpi_tile(read_pages(spark, data_dir))

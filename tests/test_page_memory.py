"""Tests that pages are parsed in small batches regardless of input batch size. All HTML is synthetic."""

from unittest.mock import patch

import pytest

from ringtally import catalog
from ringtally.sources import pages
from tests.support.tables import write_tables

LARGE_PAGE_HTML = (
    f"<!--{'x' * 200_000}--><b id=BoxInsuranceLiveDataAvail>7</b><table id=tblInsuranceCRECallLive>"
    "<thead><tr><th><div>Fresh Appt</div></thead><tr><td>1</table>"
)
PAGE_COUNT = 30
QUERIES = [
    "extract_table_headers",
    "extract_table_rows",
    "insurance_report",
    "extract_kpi_tile",
]


@pytest.mark.parametrize("name", QUERIES)
def test_large_page_batch_is_parsed_in_small_chunks(spark, tmp_path, name):
    parse = pages._parse_batches

    def parse_with_size_check(batches):
        for parsed_batch in parse(batches):
            if len(parsed_batch) > 6:
                raise MemoryError(f"{len(parsed_batch)} pages were held at once")
            yield parsed_batch

    count = PAGE_COUNT * spark.sparkContext.defaultParallelism
    data_dir = write_tables(
        tmp_path,
        report_pages=[{"report_id": i, "html": LARGE_PAGE_HTML} for i in range(count)],
    )
    with patch.object(pages, "_parse_batches", parse_with_size_check):
        assert len(catalog.queries()[name](spark, data_dir).collect()) == count


@pytest.mark.parametrize(
    "name",
    [
        "extract_table_headers",
        "extract_table_rows",
        "insurance_report",
        "extract_kpi_tile",
    ],
)
def test_arrow_input_batches_stay_within_byte_limit(spark, tmp_path, name):
    parse = pages._parse_batches
    max_bytes = 7 * len(LARGE_PAGE_HTML)

    def check_batch_size(batch):
        if batch.nbytes > max_bytes:
            raise MemoryError(f"{batch.nbytes} bytes were handed over at once")
        return batch

    count = PAGE_COUNT * spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    rows = [
        {"report_id": i, "client": f"Client {i}", "html": LARGE_PAGE_HTML}
        for i in range(count)
    ]
    data_dir = write_tables(tmp_path, report_pages=rows)
    with patch.object(
        pages, "_parse_batches", lambda batches: parse(map(check_batch_size, batches))
    ):
        assert len(catalog.queries()[name](spark, data_dir).collect()) == count
    assert spark.conf.getAll == original_conf

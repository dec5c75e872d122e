"""Every query handles empty input without failing."""

import pytest

from ringtally import catalog
from tests.support.running import started_queries
from tests.support.tables import write_tables


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    with started_queries(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", catalog.queries())
def test_empty_input_returns_no_rows(results, name):
    _, table = results[name].result()
    assert table.num_rows == 0

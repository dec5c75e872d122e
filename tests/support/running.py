"""Run many small queries concurrently, since each spends most of its time waiting for the scheduler."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from ringtally import catalog


@contextmanager
def started_queries(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Submit the query for each selected test in the requesting module; futures return (DataFrame, Arrow table)."""
    queries = catalog.queries()

    def run_query(name: str):
        result_df = queries[name](spark, data_dir)
        return result_df, result_df.toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)

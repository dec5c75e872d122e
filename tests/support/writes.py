"""Count the intermediate tables that a job materializes."""

from unittest.mock import patch

from pyspark.sql import DataFrameWriter


def count_parquet_writes():
    """Return a context manager yielding a mock whose `call_count` is the number of Parquet writes in the block."""
    return patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    )

"""Fault injection helpers that interrupt a job in the middle of a partition overwrite."""

from contextlib import contextmanager
from unittest.mock import patch
from ringtally.sources.stored import StoredTable


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_while_swapping(path: str):
    """Interrupt the table's next rewrite after the old partitions are deleted but before the new ones are written."""
    original_overwrite = StoredTable._overwrite

    def interrupt_overwrite(table, df, covering):
        if table.path != path or not covering:
            return original_overwrite(table, df, covering)
        original_overwrite(table, df.limit(0), covering)
        raise Stopped

    with patch.object(StoredTable, "_overwrite", interrupt_overwrite):
        yield

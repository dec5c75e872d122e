"""Partitioned Parquet tables that support partition overwrites and incremental updates."""

import logging
import secrets
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DateType, IntegralType, StructType

from ringtally import filesystem
from ringtally.operators.joins import join_null_safe

log = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Sentinel line that marks the list of pending partitions as fully written.
_END_OF_LIST = "end"


class StoredTable:
    """A plain, single-writer Parquet table, partitioned by one date or integer column.

    Partitions are identified by their value as a string. Every write can be retried after an interruption,
    and leaves unrelated partitions untouched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_column: str,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition = partition_column
        self._journal = f"{path}/_journal/rows"
        self._pending = f"{path}/_journal/pending"
        if not isinstance(
            self.schema[partition_column].dataType, (DateType, IntegralType)
        ):
            raise TypeError(
                f"the partition column {partition_column} must be a date or an integer"
            )

    def partitions(self, batch: int | None = None) -> set[str]:
        """Return the existing partitions, optionally only those that contain `batch`."""
        suffix = "" if batch is None else f"/batch={batch}"
        folders = filesystem.glob(self.spark, self._folder("*") + suffix)
        return {folder.removesuffix(suffix).rpartition("=")[2] for folder in folders}

    def partitions_between(self, start: date | None, end: date | None) -> set[str]:
        """Return the existing date partitions from `start` through `end`.

        A missing bound is open-ended. The null partition is included only if both bounds are missing.
        """
        if start is None and end is None:
            return self.partitions()
        date_partitions = self.partitions() - {NULL_PARTITION}
        return {
            day
            for day in date_partitions
            if str(start or date.min) <= day <= str(end or date.max)
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`. The collect is small: only dates or a few integers."""
        partition_values = df.select(
            coalesce(col(self.partition).cast("string"), lit(NULL_PARTITION))
        )
        return {value for (value,) in partition_values.distinct().collect()}

    def read(
        self, partitions: Iterable[str] | None = None, batch: int | None = None
    ) -> DataFrame:
        """Read the table's current rows, optionally restricted to the given `partitions` or `batch`."""
        selected = self.partitions(batch)
        if partitions is not None:
            selected &= set(partitions)
        if not selected:
            return self.spark.createDataFrame([], self.schema).limit(0)
        suffix = "" if batch is None else f"/batch={batch}"
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *(self._folder(value) + suffix for value in sorted(selected))
        ).select(*self.schema.names)

    def replace(self, df: DataFrame, target_partitions: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in `df`, and truncate any `target_partitions` that receive no rows."""
        self.recover()
        self._overwrite(df, set(target_partitions))

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows without deduplicating. The caller must ensure that they are not already in the table.

        Pass `rebalance=False` to skip the shuffle if `df` is already distributed by the partition column.
        """
        self.recover()
        self._write(df, mode="append", rebalance=rebalance)

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows with new keys, without rewriting any data. `keys` must include the partition column."""
        self.recover()
        if self.partitions():
            df = join_null_safe(
                df, self.read(self.partitions_of(df)).select(*keys), keys, "anti"
            )
        self.append(df)

    def add_batch(self, df: DataFrame, batch: int) -> None:
        """Append rows under a batch number. Adding the same batch again overwrites it."""
        self._write(df, batch=batch)

    def rewrite(
        self, partitions: Iterable[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite `partitions` by applying `transform` to their rows. The output must stay within those partitions.

        The new rows are staged in a journal first. If the job is interrupted while the partitions are being
        overwritten, the next write replays the journal, so existing rows are never lost.
        """
        self.recover()
        existing_partitions = self.partitions() & set(partitions)
        df = transform(self.read(existing_partitions)).select(*self.schema.names)
        if not existing_partitions:
            self._write(df)
            return
        df.write.mode("overwrite").parquet(self._journal)
        filesystem.write_text(
            self.spark,
            self._pending,
            "\n".join([*sorted(existing_partitions), _END_OF_LIST]),
        )
        self.recover()

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        scope: DataFrame | None = None,
        partitions: set[str] | None = None,
    ) -> None:
        """Upsert `df` on `keys`, which must include the partition column.

        If given, `scope` must contain every key in `df`, and rows matching its other keys are deleted.
        Pass the `partitions` of the affected keys, if known, to avoid an extra scan.
        """
        self.recover()
        affected_keys = (df if scope is None else scope).select(*keys)
        if partitions is None:
            partitions = (
                self.partitions_of(affected_keys) if self.partitions() else set()
            )
        df = df.select(*self.schema.names)
        self.rewrite(
            partitions,
            lambda existing: join_null_safe(
                existing, affected_keys, keys, "anti"
            ).unionByName(df),
        )

    def recover(self) -> None:
        """Replay the journal to complete a rewrite that was staged but may not have been committed."""
        lines = filesystem.read_text(self.spark, self._pending).split("\n")
        if lines.pop() == _END_OF_LIST:
            log.info("%s: swapping in %d partition(s)", self.path, len(lines))
            self._overwrite(
                self.spark.read.schema(self.schema).parquet(self._journal), set(lines)
            )
            filesystem.write_text(self.spark, self._pending, "")

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partition}={partition}"

    def _overwrite(self, df: DataFrame, target_partitions: set[str]) -> None:
        existing_partitions = target_partitions & self.partitions()
        partitions_to_truncate = (
            existing_partitions - self.partitions_of(df) if existing_partitions else ()
        )
        self._write(df)
        for partition in sorted(partitions_to_truncate):
            self.read([]).drop(self.partition).write.mode("overwrite").parquet(
                self._folder(partition)
            )

    def _write(
        self,
        df: DataFrame,
        mode: str = "overwrite",
        batch: int | None = None,
        rebalance: bool = True,
    ) -> None:
        df = df.select(*self.schema.names)
        partition_columns = [self.partition]
        if batch is not None:
            df = df.withColumn("batch", lit(batch))
            partition_columns = [*partition_columns, "batch"]
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        writer = (
            df.hint("rebalance", self.partition) if rebalance else df
        ).write.partitionBy(*partition_columns)
        # Hadoop commits all output under the job's attempt ID, so a killed job's ID must not be reused.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.option("partitionOverwriteMode", "dynamic").mode(mode).parquet(self.path)

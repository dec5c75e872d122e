"""Spark session setup for the CLI, and parallelism helpers. The library works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state on disk: rows may arrive arbitrarily late, so state is never evicted.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ROWS_PER_TASK = 250_000
# These limits are in compressed bytes. The data takes many times more memory when sorted or grouped.
_TASK_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SETTINGS` and the `settings` overrides; the rest is left to spark-submit."""
    builder = SparkSession.builder.appName("ringtally").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Override SQL settings for the actions in a `with` block, and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def cap_size_settings(spark: SparkSession, limits: Mapping[str, int]) -> dict[str, int]:
    """Return the session's value for each size setting in `limits`, in bytes and capped at its limit."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        name: min(limit, parse_bytes(spark.conf.get(name)))
        for name, limit in limits.items()
    }


def _compute_task_count(spark: SparkSession, size: int) -> int:
    min_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(min_tasks, size // ROWS_PER_TASK + 1)


def scaled_parallelism(spark: SparkSession, size: int) -> AbstractContextManager[None]:
    """Scale parallelism to `size` rows for the actions in a `with` block, keeping task sizes bounded.

    Unlike `spread`, this also applies to scans and join shuffles, and skewed keys can still be split.
    """
    return configured(
        spark,
        {
            "spark.sql.shuffle.partitions": _compute_task_count(spark, size),
            **cap_size_settings(spark, _TASK_SIZE_LIMITS),
        },
    )


def spread(df: DataFrame, *keys: str, size: int = 0) -> DataFrame:
    """Repartition by `keys` into at least one partition per core.

    Use this for small inputs that are expensive to process, such as files to create or systems to solve,
    which AQE would otherwise coalesce into a few tasks. Pass the row count as `size` to scale the
    partition count, so that each task sorts or groups at most about `ROWS_PER_TASK` rows.
    """
    return df.repartition(_compute_task_count(df.sparkSession, size), *keys)


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` if it has fewer partitions than the cluster has cores; otherwise skip the shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores, key)
    )

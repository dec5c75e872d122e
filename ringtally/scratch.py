"""Scratch space on shared storage, where intermediate results survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from ringtally import filesystem


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}/ringtally-{sc.applicationId}"


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary path for a job with no output location. It lasts until the application exits."""
    return f"{create_temp_folder(spark)}/{name}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the checkpoint root. It lasts until the application exits."""
    return filesystem.make_temporary_folder(spark, get_checkpoint_root(spark))


def alternating_folders(spark: SparkSession) -> Iterator[str]:
    """Alternate between two temporary folders, so that a loop stores only its current and previous state."""
    return cycle([create_temp_folder(spark), create_temp_folder(spark)])


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back.

    The result has no upstream lineage, survives executor loss and gives the optimizer accurate size
    statistics, which determine whether it can be broadcast.
    """
    spark = df.sparkSession
    path = f"{folder or create_temp_folder(spark)}/rows"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

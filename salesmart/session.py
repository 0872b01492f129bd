"""Session helpers: the shared checkpoint folder and fresh work folders under it.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can
reach.  Jobs that cut lineage, keep streaming progress or publish tables put
their files below it, never in a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Size of the row groups, before compression, of files that several tasks read in parts.
ROW_GROUP_BYTES = 8 * 1024 * 1024


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when the session names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    folder = configured or current
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    if not current:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def configure_checkpoint_dir(spark: SparkSession, folder: str) -> str:
    """Use ``folder`` only when the session has no checkpoint folder yet (for tests and local runs)."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_dir(spark)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the shared checkpoint folder (not created yet)."""
    return f"{checkpoint_dir(spark)}/salesmart/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a table to the shared checkpoint folder and read back.

    This cuts the lineage: later steps read the files, also when executors are lost.
    """
    folder = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def open_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Tasks that write to folders by a column's values keep up to ``count`` files open, instead of sorting for one at a time."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    former = spark.conf.get(name)
    spark.conf.set(name, max(count, int(former)))
    try:
        yield
    finally:
        spark.conf.set(name, former)


def write_divided(lines: DataFrame, column: str, folder: str, values: int, **options: str) -> None:
    """Writes lines to a folder for each value of a column, from the tasks that read them: nothing is exchanged or sorted.

    A task keeps a file open for each value, and these hold no more than what the task reads.
    A file is later divided among tasks by whole row groups, so these are kept small.  ``options`` are the Parquet writer's.
    """
    with open_files(lines.sparkSession, values):
        writer = lines.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).options(**options)
        writer.partitionBy(column).parquet(folder)

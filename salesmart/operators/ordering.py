"""Global order without a single-task window.

``Window.orderBy`` with no partition key pulls every row into one task.  For
relations whose size grows with the data (customers, invoices) this module
numbers rows in a global order the distributed way: range-partition and sort,
persist the rows with their partition and place in it (so the numbering is
fixed even if an executor is lost), then add each partition's offset -- a table
with one row per partition, which is what gets broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() holds the partition above this bit and the row's place in it, from 0, below.
PLACE_BITS = 33


def global_order(df: DataFrame, order: list[Column], position: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1, 2, 3... in ``order``).

    ``order`` must make rows unique (end with a key column) for the numbering
    to be deterministic.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_row", PLACE_BITS))
    )
    # One row per partition: bounded by the partition count, so it is broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    place = F.col("_row").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1
    return placed.join(F.broadcast(offsets), "_part").select(*df.columns, (F.col("_offset") + place).alias(position))

"""Shards of near-equal bytes by histogram sort.

Every row gets a sort key.  The exact bytes of all rows are counted between candidate boundaries; the cells in which a
wanted boundary falls are divided and counted again, until each boundary lies within the tolerance.  Only these counts
reach the driver: at most 128 per boundary and round.  Then the rows are exchanged once, straight to their shards.

A large shard is divided into key ranges, each one task's work.  The rows of a range are numbered on from the count of
rows in the shard's ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import saved

KEY_BITS, STEP_BITS = 63, 7
RANGE_SIZE = 1 << 28


def _sort_key(row_id: Column, number: Column) -> Column:
    """39 bits from the row's id, then 24 from its number, which part the rows of an id that many rows share."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(row_id), 25), 24).bitwiseOR(F.pmod(F.xxhash64(number), F.lit(1 << 24)))


def find_boundaries(keyed: DataFrame, total: int, parts: int, tolerance: float) -> list[int]:
    """`parts` - 1 ascending keys that cut the table's column `_key` into ranges of equal sums of `_size`, `total` in all.

    Each lies within `tolerance` times a range's size of its ideal place, or else next to the one key that holds it.
    """
    wanted = {k: total * k / parts for k in range(1, parts)}
    open_cells = {k: (0, 0) for k in wanted}  # boundary: the cell that it falls in, and the size below this cell
    found = {}
    for bits in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        cells = sorted({cell for cell, _ in open_cells.values()})
        inside = F.shiftright("_key", bits + STEP_BITS).isin(cells)
        counts = keyed.where(inside).groupBy(F.shiftright("_key", bits).alias("cell")).agg(F.sum("_size").alias("size"))
        parted: dict[int, list[tuple[int, int]]] = {}
        for cell, size in sorted(counts.collect()):
            parted.setdefault(cell >> STEP_BITS, []).append((cell, size))
        for k, (cell, below) in list(open_cells.items()):
            for part, size in parted.get(cell, []):
                if below + size >= wanted[k]:
                    break
                below += size
            else:
                part, size = ((cell + 1) << STEP_BITS) - 1, 0
            before, after = wanted[k] - below, below + size - wanted[k]
            if min(before, after) <= tolerance * total / parts or not bits:
                found[k] = (part + (after < before)) << bits
                del open_cells[k]
            else:
                open_cells[k] = (part, below)
        if not open_cells:
            break
    return [found[k] for k in sorted(found)]


def shard_by_bytes(
    rows: DataFrame, size: Column, shards: int, id_column: str = "doc_id", tolerance: float = 0.001, range_size: int = RANGE_SIZE
) -> DataFrame:
    """Deal all rows into `shards` shards of near-equal total `size`; adds the columns `shard` and `slot`.

    `slot` numbers the rows of a shard from 0, in an order that mixes neighbouring ids.  A task handles a range of about
    `range_size` of one shard.  Boundaries fall between rows, so a shard may differ from the mean by a row's size.  Rows
    that share an id, or have none, may go to several shards.  Columns of the input that are called `shard` or `slot`
    are replaced; all others are kept, whatever their names.
    """
    own = F.struct(*(F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")))
    numbered = rows.select(
        own.alias("row"), F.col(id_column).alias("_id"), size.cast("long").alias("_size"), F.monotonically_increasing_id().alias("_number")
    )
    keyed = saved(numbered.withColumn("_key", _sort_key(F.col("_id"), F.col("_number"))).drop("_id"), "keyed-rows")
    total = keyed.agg(F.sum("_size")).first()[0] or 0
    limits = F.array(*map(F.lit, [0, *find_boundaries(keyed, total, shards, tolerance), 2**KEY_BITS - 1])).cast("array<long>")
    ranges = max(1, -(-total // (shards * range_size)))

    # Keys are hashes, so equal steps of the key hold near-equal shares of a shard.
    shard = F.size(F.filter(limits, lambda limit: limit <= F.col("_key"))) - 1
    dealt = keyed.withColumn("shard", F.least(shard, F.lit(shards - 1)))
    first, end = F.get(limits, F.col("shard")), F.get(limits, F.col("shard") + 1)
    step = F.floor((F.col("_key") - first) / F.greatest(end - first, F.lit(1)) * ranges)
    dealt = dealt.withColumn("_range", (F.col("shard") * ranges + F.least(step, F.lit(ranges - 1))).cast("int"))

    counts = dealt.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_key", "_number")) - 1
    placed = dealt.repartitionById(shards * ranges, F.col("_range")).withColumn("place", place)
    # One row for each range: some 400,000 for 100 TB.
    return placed.join(F.broadcast(starts), "_range").select("row.*", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot"))

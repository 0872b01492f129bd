"""Streaming jobs: clean-line ingest, live boards, daily revenue with late lines, dedup, feed volume.

Exactly-once comes from Spark's own machinery: the offset and commit logs in
each job's checkpoint folder, the state store for aggregations, the file
sink's metadata log for appends, and idempotent ``foreachBatch`` writes (a
replayed batch replaces what it wrote before).
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators import reports as rp
from salesmart.operators.asof import daily_totals, market_answers
from salesmart.operators.cleaning import clean_lines
from salesmart.operators.quality import is_late, landing_volume
from salesmart.schema import (
    CLEAN_COLUMNS,
    LATE_AFTER_HOURS,
    LINE_IDENTITY,
    MONEY_SUM_TYPE,
    RAW_LINE_SCHEMA,
    TOP_PRODUCTS_K,
)
from salesmart.session import saved
from salesmart.sources.csv import is_missing_path

# One entry for each board that was published; the last one names the current board.
PUBLISHED_SCHEMA = "batch bigint, published_at bigint, version string"


def landed_lines(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Invoice lines as a stream of the Parquet files dropped into ``landing_dir`` (oldest files first)."""
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer


def run(query: StreamingQuery) -> None:
    """Wait for a query started with ``available_now`` to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _publish_board(table_dir: str, shape: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """Writes each batch's complete board to a folder of its own, then the entry that makes it the current one."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = uuid.uuid4().hex
        shape(batch).write.parquet(f"{table_dir}/boards/{version}")
        entry = batch.sparkSession.createDataFrame([(batch_id, time.time_ns(), version)], PUBLISHED_SCHEMA)
        entry.coalesce(1).write.mode("append").json(f"{table_dir}/published")

    return publish


def read_board(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest complete board.  It stays readable while the next ones are written."""
    published = spark.read.schema(PUBLISHED_SCHEMA).json(f"{table_dir}/published")
    latest = published.orderBy(F.desc("batch"), F.desc("published_at")).first()
    return spark.read.parquet(f"{table_dir}/boards/{latest.version}")


def clean_lines_stream(lines: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append clean lines (same rules and columns as the batch query) to a Parquet table."""
    clean = clean_lines(lines).select(*CLEAN_COLUMNS)
    writer = clean.writeStream.format("parquet").outputMode("append").option("path", table_dir)
    return _start(writer, checkpoint, available_now).start()


def country_stats_stream(lines: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Revenue and line count per country, republished after every batch.

    State holds one row per country value; each batch publishes the complete
    (small) table, so a replayed batch simply republishes it.
    """
    stats = rp.country_totals(rp.measures(clean_lines(lines)))
    writer = stats.writeStream.outputMode("complete").foreachBatch(_publish_board(table_dir))
    return _start(writer, checkpoint, available_now).start()


def top_products_stream(
    lines: DataFrame, table_dir: str, checkpoint: str, k: int = TOP_PRODUCTS_K, available_now: bool = True
) -> StreamingQuery:
    """Units per country and product kept in state; each batch re-ranks and republishes the top k.

    A product that falls out of the top k disappears from the published table
    because every batch replaces it whole.
    """
    units = rp.units_by_product(rp.measures(clean_lines(lines)))

    top = lambda batch: rp.product_rank(batch).where(F.col("rank") <= F.lit(k))
    writer = units.writeStream.outputMode("complete").foreachBatch(_publish_board(table_dir, top))
    return _start(writer, checkpoint, available_now).start()


def _timed_clean(lines: DataFrame, hours: int) -> DataFrame:
    clean = clean_lines(lines, with_time=True).where(F.col("invoice_time").isNotNull())
    return clean.withColumn("late", is_late(hours))


def late_lines_stream(
    lines: DataFrame, table_dir: str, checkpoint: str, hours: int = LATE_AFTER_HOURS, available_now: bool = True
) -> StreamingQuery:
    """Append clean lines that landed more than ``hours`` after their invoice time to a late-lines table."""
    late = _timed_clean(lines, hours).where(F.col("late")).drop("late")
    writer = late.writeStream.format("parquet").outputMode("append").option("path", table_dir)
    return _start(writer, checkpoint, available_now).start()


def daily_revenue_stream(
    lines: DataFrame, table_dir: str, checkpoint: str, hours: int = LATE_AFTER_HOURS, available_now: bool = True
) -> StreamingQuery:
    """Per invoice day: revenue and lines that landed on time, and the count of late lines.

    A day is closed for revenue ``hours`` after its invoice times: a line
    landing later than that never adds to revenue, only to ``late_lines``
    (and to the late-lines table of :func:`late_lines_stream`).  State holds
    one row per calendar day.
    """
    timed = _timed_clean(lines, hours)
    per_day = timed.groupBy("invoice_day").agg(
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("amount"))), F.lit(0)).cast(MONEY_SUM_TYPE).alias("revenue"),
        F.count_if(~F.col("late")).alias("lines"),
        F.count_if(F.col("late")).alias("late_lines"),
    )
    writer = per_day.writeStream.outputMode("complete").foreachBatch(_publish_board(table_dir))
    return _start(writer, checkpoint, available_now).start()


def dedup_lines_stream(lines: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct line (all columns but ingested_at) on once, with its first landing time.

    The lines passed on are themselves the memory of the job, so no line is held
    in executors between batches.  Each is stored with a hash.  A batch exchanges
    only the hashes of its lines and of earlier ones.  Lines whose hash no other
    line has are passed on as they are read; only the others are compared in
    full, with those of the earlier batches that hold their hashes, however late
    they land.  Each batch is written to a folder of its own, so a replayed batch
    rewrites the same rows.  Input must arrive in ingested_at order for
    ``first_ingested_at`` to be the earliest landing.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Adding 0.0 makes a price of -0.0 equal to 0.0 in the result, as it is in comparisons.
        landed = batch.withColumn("price", F.col("price") + F.lit(0.0)).withColumnRenamed("ingested_at", "first_ingested_at")
        landed = landed.select(*LINE_IDENTITY, "first_ingested_at", F.xxhash64(*LINE_IDENTITY).alias("line_hash"))
        earlier = _passed_on(batch.sparkSession, table_dir).where(F.col("batch") < batch_id)
        hashes = landed.groupBy("line_hash").agg(F.count(F.lit(1)).alias("lines"))
        found = hashes.join(earlier.select("line_hash", "batch"), "line_hash", "left")
        shared = saved(found.where("lines > 1 OR batch IS NOT NULL").select("line_hash", "batch"), "shared-hashes")
        holders = [row.batch for row in shared.where("batch IS NOT NULL").select("batch").distinct().collect()]
        known = earlier.where(F.col("batch").isin(holders)).withColumn("is_known", F.lit(True)).drop("batch")
        compared = landed.withColumn("is_known", F.lit(False)).unionByName(known).join(shared, "line_hash", "left_semi")
        first = compared.groupBy(*LINE_IDENTITY, "line_hash").agg(
            F.min("first_ingested_at").alias("first_ingested_at"), F.max("is_known").alias("is_known")
        )
        new = landed.join(shared, "line_hash", "left_anti").unionByName(first.where(~F.col("is_known")).drop("is_known"))
        new.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    return _start(lines.writeStream.foreachBatch(publish), checkpoint, available_now).start()


def _passed_on(spark: SparkSession, table_dir: str) -> DataFrame:
    identity = [field for field in RAW_LINE_SCHEMA.fields if field.name in LINE_IDENTITY]
    schema = T.StructType(identity).add("first_ingested_at", T.TimestampNTZType())
    schema = schema.add("line_hash", T.LongType()).add("batch", T.LongType())
    return _stored(spark, table_dir, schema)


def read_dedup_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).drop("batch", "line_hash")


def landing_volume_stream(
    lines: DataFrame, table_dir: str, checkpoint: str, hours: int = LATE_AFTER_HOURS, available_now: bool = True
) -> StreamingQuery:
    """Rows landed per hour of ingested_at with clean and late counts, republished after every batch.

    State holds one row per hour of feed history (under 9,000 a year).
    """
    per_hour = landing_volume(lines, hours)
    writer = per_hour.writeStream.outputMode("complete").foreachBatch(_publish_board(table_dir))
    return _start(writer, checkpoint, available_now).start()


__all__ = [
    "clean_lines_stream",
    "country_stats_stream",
    "daily_revenue_stream",
    "dedup_lines_stream",
    "landed_lines",
    "landed_picks",
    "landing_volume_stream",
    "market_answers_stream",
    "late_lines_stream",
    "read_board",
    "read_dedup_lines",
    "run",
    "top_products_stream",
]


def landed_picks(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Dashboard selections as a stream of Parquet files (pick_id, picked_at, market)."""
    reader = spark.readStream.schema("pick_id bigint, picked_at timestamp_ntz, market string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def market_answers_stream(
    picks: DataFrame, clean_table: str, table_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Answer each micro-batch of selections from the clean-lines table kept by :func:`clean_lines_stream`.

    A pick's figures use the clean lines landed at or before its ``picked_at``
    (see :func:`salesmart.operators.asof.market_answers`); the ingest job must
    have caught up with the picks' times.  Each batch writes its answers to a
    folder of its own, so a replayed batch rewrites the same rows.

    Days before a batch's first pick are complete.  They are summed once, and
    their totals are kept beside the answers.  So a batch reads the lines landed
    since its first pick's day, and those of days not summed yet.
    """
    spark = picks.sparkSession
    totals_dir = f"{table_dir}/_daily_totals"  # readers of the answers pass over names with an underscore

    def answer(batch: DataFrame, batch_id: int) -> None:
        clean, day = spark.read.parquet(clean_table), F.to_date("picked_at")
        first, last = batch.agg(F.min(day), F.max("picked_at")).first()
        if first is None:
            return
        landed = F.col("ingested_at")
        start = F.lit(first).cast("timestamp_ntz")
        kept = _stored_totals(spark, totals_dir).where(F.col("batch") < batch_id)
        summed = kept.agg(F.max("day")).first()[0]
        due = clean.where(landed < start)
        if summed is not None:
            due = due.where(landed >= F.lit(summed + dt.timedelta(days=1)).cast("timestamp_ntz"))
        daily_totals(due).write.mode("overwrite").parquet(f"{totals_dir}/batch={batch_id}")
        earlier = _stored_totals(spark, totals_dir).where((F.col("batch") <= batch_id) & (F.col("day") < F.lit(first)))
        recent = clean.where((landed >= start) & (landed <= F.lit(last)))
        market_answers(batch, recent, earlier=earlier).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    writer = picks.writeStream.foreachBatch(answer)
    return _start(writer, checkpoint, available_now).start()


def _stored_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, "country string, day date, revenue decimal(38,3), transactions bigint, batch bigint")


def _stored(spark: SparkSession, folder: str, schema: str | T.StructType) -> DataFrame:
    """The rows that batches wrote below ``folder``; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except Exception as error:
        if is_missing_path(error):
            return spark.createDataFrame([], schema)
        raise

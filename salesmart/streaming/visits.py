"""Dashboard visits from the stream of market selections.

Each micro-batch joins its selections to the visits that were still open after the one before.  Visits that can no longer
go on are published; the others are kept as the open visits of this batch.  Both go to folders named by the batch, so a
batch that is repeated after a stop replaces what it wrote, and starts from the same open visits as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.sources.csv import is_missing_path
from salesmart.streaming.jobs import _start

GAP_MINUTES = 30
OF_VIEWER = "viewer_id IS NOT NULL"
VISIT_SCHEMA = "viewer_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, selections bigint, markets array<string>"


def landed_views(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Selections by known viewers as a stream of Parquet files, oldest files first."""
    reader = spark.readStream.schema("view_id bigint, viewer_id bigint, viewed_at timestamp_ntz, market string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def merge_visits(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join visits, or single selections in the same form, that lie no more than the gap apart."""
    by_start = Window.partitionBy("viewer_id").orderBy("visit_start", "visit_end")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    begins = F.coalesce(F.col("visit_start") > F.max("visit_end").over(before) + gap, F.lit(True))
    numbered = parts.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(by_start))
    return numbered.groupBy("viewer_id", "visit").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("selections").alias("selections"),
        F.array_distinct(F.flatten(F.collect_set("markets"))).alias("markets"),
    ).drop("visit")


def dashboard_visits_stream(
    views: DataFrame, table_dir: str, checkpoint: str, gap_minutes: int = GAP_MINUTES, available_now: bool = True
) -> StreamingQuery:
    """Publish each viewer's visits once they have ended.

    Selections without a viewer are left out.  They must arrive in the order of ``viewed_at``: a visit has ended when
    the latest selection of any viewer is more than the gap later.  :func:`read_visits` gives the visits.
    """
    spark = views.sparkSession

    def advance(batch: DataFrame, batch_id: int) -> None:
        market = F.when(F.col("market").isNull(), F.array().cast("array<string>")).otherwise(F.array("market"))
        new = batch.where(OF_VIEWER).select(
            "viewer_id", F.col("viewed_at").alias("visit_start"), F.col("viewed_at").alias("visit_end"),
            F.lit(1).cast("bigint").alias("selections"), market.alias("markets"),
        )
        still_open = _visits(spark, table_dir, "open")
        latest = still_open.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
        parts = new if latest is None else new.unionByName(still_open.where(OF_VIEWER).where(F.col("batch") == latest).drop("batch"))
        now = batch.agg(F.max("viewed_at")).first()[0]
        ended = F.coalesce(F.col("visit_end") + F.expr(f"INTERVAL {gap_minutes} MINUTES") < F.lit(now).cast("timestamp_ntz"), F.lit(False))
        merged = merge_visits(parts, gap_minutes).persist()
        merged.where(ended).write.mode("overwrite").parquet(f"{table_dir}/ended/batch={batch_id}")
        # The row without a viewer marks a batch that left no visit open.
        mark = spark.createDataFrame([(None,) * 5], VISIT_SCHEMA)
        merged.where(~ended).unionByName(mark).write.mode("overwrite").parquet(f"{table_dir}/open/batch={batch_id}")
        merged.unpersist()

    return _start(views.writeStream.foreachBatch(advance), checkpoint, available_now).start()


def _visits(spark: SparkSession, table_dir: str, state: str) -> DataFrame:
    try:
        return spark.read.schema(f"{VISIT_SCHEMA}, batch bigint").parquet(f"{table_dir}/{state}")
    except Exception as error:
        if is_missing_path(error):
            return spark.createDataFrame([], f"{VISIT_SCHEMA}, batch bigint")
        raise


def read_visits(spark: SparkSession, table_dir: str, with_open: bool = False) -> DataFrame:
    """The published visits, with their number of distinct markets.

    ``with_open`` adds those that had not ended when the stream stopped, as at the end of all input.
    """
    visits = _visits(spark, table_dir, "ended")
    if with_open:
        still_open = _visits(spark, table_dir, "open")
        latest = still_open.agg(F.max("batch")).first()[0]
        visits = visits.unionByName(still_open.where(OF_VIEWER).where(F.col("batch") == latest))
    return visits.select("viewer_id", "visit_start", "visit_end", "selections", F.size("markets").cast("bigint").alias("markets"))

"""Returns of the web shop checked against the sales they name, as they arrive.

Each micro-batch stores its sales and then its verdicts, in folders named by the batch.  A return is compared with the sales of
this and earlier batches, and with the refunds granted before.  A batch that is repeated after a stop replaces what it wrote
and looks at earlier batches only, so no return is refunded twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.money import line_amount, price_3dp
from salesmart.sources.csv import is_missing_path
from salesmart.streaming.jobs import _start

RETURN_DAYS = 30
WEB_LINE_SCHEMA = (
    "line_id bigint, order_id bigint, customer_id bigint, stock_code string, quantity int, unit_price double, "
    "ordered_at timestamp_ntz, reverses_line_id bigint"
)
SALE_SCHEMA = "sale_id bigint, sold int, price decimal(18,3), sold_at timestamp_ntz"
VERDICT_SCHEMA = "line_id bigint, ordered_at timestamp_ntz, reverses_line_id bigint, verdict string, refund decimal(29,3), units int"


def landed_web_lines(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Web order lines as a stream of Parquet files, oldest files first."""
    reader = spark.readStream.schema(WEB_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _judge(returns: Column, sold: Column, refunded: Column, deadline: Column) -> Column:
    """Verdicts of one sale's returns in order: each is granted if it is in time and the units still suffice."""

    def step(state: Column, r: Column) -> Column:
        used = state["used"] + r["units"]
        verdict = F.when(r["ordered_at"] > deadline, "too_late").when(used > sold, "too_many").otherwise("ok")
        judged = F.struct(r["line_id"].alias("line_id"), r["ordered_at"].alias("ordered_at"), r["units"].alias("units"), verdict.alias("verdict"))
        return F.struct(
            F.when(verdict == "ok", used).otherwise(state["used"]).alias("used"), F.concat(state["judged"], F.array(judged)).alias("judged")
        )

    none = F.array().cast("array<struct<line_id:bigint,ordered_at:timestamp_ntz,units:int,verdict:string>>")
    return F.aggregate(returns, F.struct(refunded.alias("used"), none.alias("judged")), step, lambda state: state["judged"])


def check_returns(returns: DataFrame, sales: DataFrame, granted: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Verdict and refund of each return, given the sales so far and the refunds granted before.

    The verdict is the first that applies: ``no_sale``, ``too_late``, ``too_many`` or ``ok``.
    """
    sale_first = (F.col("sold_at") < F.col("ordered_at")) | (F.col("sold_at") == F.col("ordered_at")) & (F.col("sale_id") < F.col("line_id"))
    named = returns.join(sales, (F.col("reverses_line_id") == F.col("sale_id")) & sale_first, "left")
    before = granted.where("verdict = 'ok'").groupBy(F.col("reverses_line_id").alias("of_sale")).agg(F.sum("units").alias("refunded"))
    by_sale = (
        named.where("sale_id IS NOT NULL")
        .groupBy("sale_id", "sold", "price", "sold_at")
        .agg(F.array_sort(F.collect_list(F.struct("ordered_at", "line_id", "units"))).alias("returns"))
        .join(before, F.col("sale_id") == F.col("of_sale"), "left")
    )
    refunded = F.coalesce("refunded", F.lit(0)).cast("bigint")
    deadline = F.col("sold_at") + F.expr(f"INTERVAL {24 * days} HOURS")
    judged = by_sale.select("sale_id", "price", F.explode(_judge(F.col("returns"), F.col("sold"), refunded, deadline)).alias("r"))
    zero = F.lit(0).cast("decimal(29,3)")
    return judged.select(
        "r.line_id", "r.ordered_at", F.col("sale_id").alias("reverses_line_id"), "r.verdict",
        F.when(F.col("r.verdict") == "ok", line_amount("r.units", "price")).otherwise(zero).alias("refund"), "r.units",
    ).unionByName(
        named.where("sale_id IS NULL").select("line_id", "ordered_at", "reverses_line_id", F.lit("no_sale").alias("verdict"), zero.alias("refund"), "units")
    )


def refund_checks_stream(
    web_lines: DataFrame, table_dir: str, checkpoint: str, days: int = RETURN_DAYS, available_now: bool = True
) -> StreamingQuery:
    """Publish a verdict for each return.  Lines must arrive in the order of ``ordered_at``, then ``line_id``."""
    spark = web_lines.sparkSession

    def check(batch: DataFrame, batch_id: int) -> None:
        batch.where("quantity > 0").select(
            F.col("line_id").alias("sale_id"), F.col("quantity").alias("sold"), price_3dp("unit_price").alias("price"), F.col("ordered_at").alias("sold_at")
        ).write.mode("overwrite").parquet(f"{table_dir}/sales/batch={batch_id}")
        returns = batch.where("quantity < 0").select("line_id", "ordered_at", "reverses_line_id", (-F.col("quantity")).alias("units"))
        # Ids grow with time, so the range of the sales named passes over most files of earlier batches.
        first, last = returns.agg(F.min("reverses_line_id"), F.max("reverses_line_id")).first()
        within = lambda column: F.col(column).between(F.lit(first).cast("bigint"), F.lit(last).cast("bigint"))
        sales = _stored(spark, f"{table_dir}/sales", SALE_SCHEMA).where((F.col("batch") <= batch_id) & within("sale_id")).drop("batch")
        granted = read_refund_checks(spark, table_dir).where((F.col("batch") < batch_id) & within("reverses_line_id"))
        check_returns(returns, sales, granted, days).write.mode("overwrite").parquet(f"{table_dir}/verdicts/batch={batch_id}")

    return _start(web_lines.writeStream.foreachBatch(check), checkpoint, available_now).start()


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(f"{schema}, batch bigint").parquet(folder)
    except Exception as error:
        if is_missing_path(error):
            return spark.createDataFrame([], f"{schema}, batch bigint")
        raise


def read_refund_checks(spark: SparkSession, table_dir: str) -> DataFrame:
    """All verdicts so far, with the units returned and the batch that judged them."""
    return _stored(spark, f"{table_dir}/verdicts", VERDICT_SCHEMA)

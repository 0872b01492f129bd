"""Learned scores: cancellation risk per customer and product, and product recommendations.

Both train Spark ML estimators on aggregates of the lines -- one row per
customer and product -- so model fitting is distributed and its input grows
with the number of relationships, not the number of lines.  Integer ids for
ALS are assigned with a distributed global numbering (range partitioning plus
per-partition offsets), not by collecting the distinct ids to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import invoice_day
from salesmart.functions.rules import is_cancellation, not_cancelled, positive_quantity
from salesmart.operators.ordering import global_order
from salesmart.schema import CANCEL_PREFIX
from salesmart.session import saved

# Prior weight (in pairs) that pulls a customer's or product's cancellation rate toward the overall rate.
PRIOR_PAIRS = 10.0
# Customers and products that one task scores against each other, and scores that it holds at once.
CUSTOMER_BLOCK = 1 << 13
PRODUCT_BLOCK = 1 << 16
SCORES_AT_ONCE = 1 << 22
FEATURES = ["customer_rate", "product_rate", "log_units", "log_lines", "price_ratio"]


def customer_product_history(lines: DataFrame, catalog: DataFrame, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """One row per (customer, stock code) sold: sales, first sale day and whether a credit note followed."""
    named = lines.where(F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull())
    day = invoice_day("invoice_date", strict=False)
    sale = not_cancelled(prefix) & positive_quantity()
    pairs = named.groupBy("customer_id", "stock_code").agg(
        F.count_if(sale).alias("sale_lines"),
        F.sum(F.when(sale, F.col("quantity"))).alias("units"),
        F.min(F.when(sale, day)).alias("first_sale_day"),
        F.avg(F.when(sale, F.col("price"))).alias("avg_price"),
        F.max(F.when(is_cancellation(prefix), day)).alias("last_cancel_day"),
    )
    return (
        pairs.where(F.col("sale_lines") > 0)
        .join(catalog.select("stock_code", "list_price"), "stock_code", "left")
        .select(
            "customer_id",
            "stock_code",
            "sale_lines",
            "units",
            "first_sale_day",
            F.coalesce(
                F.col("last_cancel_day") >= F.col("first_sale_day"),
                F.col("last_cancel_day").isNotNull() & F.col("first_sale_day").isNull(),
            ).alias("cancelled"),
            F.coalesce(
                F.when(F.col("list_price") > 0, F.col("avg_price") / F.col("list_price")), F.lit(1.0)
            ).alias("price_ratio"),
        )
    )


def _with_features(history: DataFrame) -> DataFrame:
    """Smoothed cancellation rates of the pair's customer and product, plus volume features.

    The rates come from the pairs marked ``in_training`` alone, and each of
    those is left out of its own rates, so no pair's features depend on its own
    outcome or on that of a later pair.  Per-customer and per-product aggregates
    are joined back to the pairs, so a product bought by very many customers is
    one aggregate row, not one large window partition.
    """
    y = F.col("cancelled").cast("double")
    training = history.where("in_training")
    overall = F.coalesce(training.select(F.avg(y)).scalar(), F.lit(0.0))
    own = F.col("in_training").cast("int")

    def totals(key: str, prefix: str) -> DataFrame:
        return training.groupBy(key).agg(F.count(F.lit(1)).alias(f"{prefix}_pairs"), F.sum(y).alias(f"{prefix}_hits"))

    def rate(prefix: str) -> F.Column:
        others = F.coalesce(f"{prefix}_pairs", F.lit(0)) - own
        hits = F.coalesce(f"{prefix}_hits", F.lit(0.0)) - own * y
        return (hits + overall * F.lit(PRIOR_PAIRS)) / (others + F.lit(PRIOR_PAIRS))

    joined = history.join(totals("customer_id", "c"), "customer_id", "left").join(
        totals("stock_code", "p"), "stock_code", "left"
    )
    return joined.select(
        *history.columns,
        rate("c").alias("customer_rate"),
        rate("p").alias("product_rate"),
        F.log1p("units").alias("log_units"),
        F.log1p("sale_lines").alias("log_lines"),
        y.alias("label"),
    )


def cancellation_model(train: DataFrame) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr]).fit(train)


def cancellation_risk(lines: DataFrame, catalog: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Probability that a customer's purchases of a product end in a credit note, per pair.

    The model is fitted on pairs whose first sale falls in the earliest
    ``train_share`` of the sales period and scores every pair; ``in_training``
    marks the pairs it learned from, so later pairs serve as held-out data.
    """
    history = saved(customer_product_history(lines, catalog), "customer-products")
    span = history.agg(F.min("first_sale_day").alias("lo"), F.max("first_sale_day").alias("hi"))
    cutoff = span.select(
        F.date_add("lo", (F.datediff("hi", "lo") * F.lit(train_share)).cast("int"))
    ).scalar()
    dated = history.withColumn("in_training", F.coalesce(F.col("first_sale_day") <= cutoff, F.lit(False)))
    labelled = saved(_with_features(saved(dated, "customer-products")), "cancellation-features")
    scored = cancellation_model(labelled.where("in_training")).transform(labelled)
    out = scored.select(
        "customer_id",
        "stock_code",
        "sale_lines",
        "units",
        "cancelled",
        "in_training",
        vector_to_array("probability")[1].alias("risk"),
    )
    return out


def purchase_strength(sold: DataFrame) -> DataFrame:
    """Implicit feedback per (customer_id, item): log of the number of lines buying it.

    Line counts measure how often a product is bought; units are dominated by
    a few bulk lines and predicted held-out purchases less well.
    """
    return sold.groupBy("customer_id", "item").agg(F.log1p(F.count(F.lit(1))).cast("float").alias("strength"))


def _numbered(df: DataFrame, col: str, name: str) -> DataFrame:
    ids = df.select(col).distinct()
    return saved(global_order(ids, [F.asc(col)], position=name).select(col, F.col(name).cast("int").alias(name)), f"{name}-numbers")


def product_recommendations(clean: DataFrame, k: int = 10, rank: int = 4, iterations: int = 15) -> DataFrame:
    """Top-k products per customer from implicit-feedback ALS, excluding products already bought.

    ALS learns customer and product factors from who bought what.  Purchases are
    kept as one row per customer with the numbers of the products, so neither
    they nor the candidates are exchanged one by one.  Every customer with at
    least k codes left to buy gets k.
    """
    sold = clean.where(F.col("stock_code").isNotNull()).select("customer_id", "stock_code")
    users, items = _numbered(sold, "customer_id", "user"), _numbered(sold, "stock_code", "item")
    strength = purchase_strength(sold.join(items, "stock_code"))
    history = strength.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("item", "strength"))).alias("bought"))
    history = saved(history.join(users, "customer_id"), "purchase-histories")
    if history.isEmpty():
        return clean.sparkSession.createDataFrame([], "customer_id string, rank int, stock_code string, score float")
    als = ALS(
        userCol="user",
        itemCol="item",
        ratingCol="strength",
        implicitPrefs=True,
        rank=rank,
        maxIter=iterations,
        regParam=0.01,
        alpha=1.0,
        coldStartStrategy="drop",
        checkpointInterval=5,
        seed=7,
    )
    model = als.fit(history.select("user", F.inline("bought")))
    known = history.select("customer_id", F.col("user").alias("id"), F.col("bought.item").alias("bought"))
    best = _best_unbought(model.userFactors.join(known, "id"), model.itemFactors, history.count(), items.count(), k)
    w = Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code")
    ranked = best.join(items, "item").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return saved(ranked.select("customer_id", "rank", "stock_code", "score"), "recommendations")


def _best_unbought(customers: DataFrame, products: DataFrame, n_customers: int, n_products: int, k: int) -> DataFrame:
    """The k products with the highest scores among those that a customer has not bought, from each block of products.

    A task scores a block of customers against a block of products, so it holds no more than one of each.
    """
    groups, blocks = n_customers // CUSTOMER_BLOCK + 1, n_products // PRODUCT_BLOCK + 1
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    customers = customers.withColumn("customers", F.col("id") % groups).withColumn("products", each(blocks))
    products = products.withColumn("products", F.col("id") % blocks).withColumn("customers", each(groups))

    def best(customers, products):
        import numpy as np
        import pyarrow as pa

        matrix = lambda table: table["features"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        ids = products["id"].to_numpy()
        order = np.argsort(ids)
        ids, factors, wanted = ids[order], matrix(products)[order].T if len(ids) else None, matrix(customers)
        rows, items, scores = [], [], []
        step = max(1, SCORES_AT_ONCE // max(1, len(ids)))
        for start in range(0, customers.num_rows if len(ids) else 0, step):
            score = wanted[start : start + step] @ factors
            bought = customers["bought"].slice(start, step).combine_chunks()
            row, item = np.repeat(np.arange(len(bought)), bought.value_lengths().to_numpy()), bought.flatten().to_numpy()
            place = np.minimum(np.searchsorted(ids, item), len(ids) - 1)
            here = ids[place] == item
            score[row[here], place[here]] = -np.inf
            least = np.partition(score, -k, axis=1)[:, -k, None] if k < len(ids) else -np.inf
            row, place = np.nonzero((score >= least) & (score > -np.inf))  # more than k where scores are equal
            rows.append(row + start)
            items.append(ids[place])
            scores.append(score[row, place])
        joined = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
        customer = customers["customer_id"].combine_chunks().take(pa.array(joined(rows, "int64")))
        return pa.table({"customer_id": customer, "item": joined(items, "int32"), "score": joined(scores, "float32")})

    keys = ("customers", "products")
    return customers.groupBy(*keys).cogroup(products.groupBy(*keys)).applyInArrow(best, "customer_id string, item int, score float")

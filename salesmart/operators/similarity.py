"""Near-duplicate product descriptions by word-set Jaccard similarity.

Exact set-similarity join with prefix filtering: order every word by its
global frequency (rarest first); two word sets with Jaccard >= t must share a
word among the first |x| - ceil(t |x|) + 1 words of each.  Only those prefix
words are joined, so frequent words never pair up every text that contains
them; candidate pairs are then verified exactly.  Texts with the same word set
(differing only in case, spacing or Unicode form) are grouped first and paired
within the group, since all of them are true pairs.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

THRESHOLD = 0.8


@F.pandas_udf(T.ArrayType(T.StringType()))
def word_set(texts: pd.Series) -> pd.Series:
    """Distinct words of each text: NFC form, lower case, split on runs of white space; sorted."""
    return texts.map(lambda s: sorted(set(unicodedata.normalize("NFC", s).lower().split())))


def description_texts(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct non-null description texts from the catalog and the raw lines."""
    texts = catalog.select("description").unionByName(lines.select("description"))
    return texts.where(F.col("description").isNotNull()).distinct()


def similar_descriptions(texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of different texts a < b whose word sets have Jaccard >= ``threshold``, with the exact value."""
    with_words = texts.select("description", word_set("description").alias("words")).where(F.size("words") > 0)
    sets = with_words.groupBy("words").agg(F.collect_list("description").alias("texts")).withColumn(
        "set_id", F.xxhash64("words")
    ).checkpoint(eager=True)

    # Texts sharing one word set: every pair among them has Jaccard 1.
    members = sets.select("set_id", F.explode("texts").alias("description"))
    same = (
        members.alias("a")
        .join(members.alias("b"), "set_id")
        .where(F.col("a.description") < F.col("b.description"))
        .select(F.col("a.description").alias("description_a"), F.col("b.description").alias("description_b"),
                F.lit(1.0).alias("jaccard"))
    )

    # Distinct word sets: prefix-filtered candidates, verified exactly.
    words = sets.select("set_id", "words", F.size("words").alias("n"))
    exploded = words.select("set_id", "n", F.explode("words").alias("word"))
    freq = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    ranked = exploded.join(freq, "word").withColumn(
        "pos", F.row_number().over(Window.partitionBy("set_id").orderBy("df", "word"))
    )
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold)).cast("int") + 1
    prefixes = ranked.where(F.col("pos") <= prefix_len).select("set_id", "n", "word")
    candidates = (
        prefixes.alias("x")
        .join(prefixes.alias("y"), "word")
        .where(
            (F.col("x.set_id") < F.col("y.set_id"))
            & (F.col("y.n") >= F.col("x.n") * F.lit(threshold))
            & (F.col("x.n") >= F.col("y.n") * F.lit(threshold))
        )
        .select(F.col("x.set_id").alias("sx"), F.col("y.set_id").alias("sy"))
        .distinct()
    )
    wx = words.select(F.col("set_id").alias("sx"), F.col("words").alias("wx"))
    wy = words.select(F.col("set_id").alias("sy"), F.col("words").alias("wy"))
    inter = F.size(F.array_intersect("wx", "wy"))
    union = F.size(F.array_union("wx", "wy"))
    similar = (
        candidates.join(wx, "sx")
        .join(wy, "sy")
        .select("sx", "sy", (inter / union).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    tx = sets.select(F.col("set_id").alias("sx"), F.explode("texts").alias("tx"))
    ty = sets.select(F.col("set_id").alias("sy"), F.explode("texts").alias("ty"))
    across = similar.join(tx, "sx").join(ty, "sy").select(
        F.least("tx", "ty").alias("description_a"), F.greatest("tx", "ty").alias("description_b"), "jaccard"
    )
    return same.unionByName(across)

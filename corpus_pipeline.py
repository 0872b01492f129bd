"""From raw documents to packed training sequences, in stages that each read what the one before has written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, language, near_duplicates, packing, secrets
from salesmart.llm.queries import tokenizer_file
from salesmart.operators.ordering import global_order
from salesmart.session import saved
from salesmart.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that the labelled ones are in, or have no letter.

    If no document is labelled there is nothing to learn from, and all documents with letters stay.
    """
    model = language.train_language_model(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("text", F.struct(*others).alias("document"))
    known = language.identify_languages(rows, model).where(~F.col("foreign"))
    return known.select(*("text" if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that is similar by 80 per cent or more: the one with the smallest id.

    Rows are judged singly, also those that share an id or have none.
    """
    total, named = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if named == total:
        rows = docs.withColumn("_row", F.col("doc_id"))
    else:
        rows = saved(global_order(docs, [F.col("doc_id").asc_nulls_last(), F.col("text")], "_row"), "numbered-documents")
    copies = near_duplicates.near_duplicates(rows, id_column="_row", percent=80).where(~F.col("kept")).select("_row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.remove_contamination(found).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts.  All documents stay."""
    masked = secrets.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end=1)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmark", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)

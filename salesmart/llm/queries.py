"""The corpus operators over the tables of a data folder, with the parameters they are run with in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    decontamination,
    filter_audit,
    html_text,
    language,
    near_duplicates,
    packing,
    quality,
    repeated_text,
    secrets,
    sharding,
    token_files,
    top_k,
    whitening,
)
from salesmart.session import fresh_dir
from salesmart.sources.tables import read_table

SHARDS = 40


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names; executors have it too."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of one another, and which one of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document.  A quarter of the documents is held out of the training, to measure it."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train_language_model(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify_languages(rows, model).drop("text")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, with what is needed to check a written shard."""
    docs = read_table(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    dealt = sharding.shard_by_bytes(docs.select("doc_id", "text"), size, SHARDS)
    return dealt.select(
        "doc_id",
        size.cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is taken from benchmark items, and from which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    hit = decontamination.n_hit(F.col("hits"))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials: counts of the known kinds, and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.PATTERNS),
        F.sha2(secrets.span_list(F.col("known")), 256).alias("base_sha256"),
        secrets.span_list(F.concat("known", "random")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end=1)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that stand earlier in the corpus."""
    kept = repeated_text.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_k.top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as files of token ids, decoded again: each one's place, length and checksum."""
    folder = fresh_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end=2)
    return token_files.read_token_digest(spark.read.parquet(folder))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's eight leading components, uncorrelated and of variance 1.

    `deviation` is null where it does not fit a long; `deviation_exact` always has it.
    """
    white = whitening.whiten_vectors(read_table(spark, data_dir, "embeddings"), components=8)
    exact = F.col("deviation")
    fits = exact <= F.lit((1 << 63) - 1).cast("decimal(38,0)")
    return white.select(
        "vec_id", "component", "n", F.when(fits, exact).cast("long").alias("deviation"), "whitened", "explained", "identity_error",
        exact.alias("deviation_exact"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are fit for training, with the statistics behind the verdict."""
    judged = quality.judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five document filters removes in every order, by language."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return filter_audit.audit_filters(docs, labels, F.coalesce("lang", F.lit("")))

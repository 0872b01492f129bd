"""The columns that the corpus queries derive, against plain Python, and the pipeline from end to end."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import queries


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Short documents with odd ones among them, and benchmark items that some of them quote."""
    rng = random.Random(11)
    text = lambda n: " ".join(rng.choices(["red", "Blue", "é", "x1"], k=n))
    items = [text(n) for n in (3, 10, 12, 30)] + [None, ""]
    texts = [None, "", "  \n", *(text(rng.randint(1, 60)) for _ in range(60)), items[3] + " " + items[2], "long " * 30_000]
    texts += texts[-3:]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items, 5)), "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items


def test_shards_carry_sizes_and_checksums(spark, corpus):
    folder, texts, _ = corpus
    rows = queries.balanced_shards(spark, folder).collect()
    raw = [(t or "").encode() for t in texts]
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {k: (len(t) + 16, zlib.crc32(t)) for k, t in enumerate(raw)}
    assert len(rows) == len(texts) and {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
    assert all(0 <= r["shard"] < queries.SHARDS for r in rows)


def test_repeated_passages_leave_the_first(spark, corpus):
    folder, texts, _ = corpus
    seen, want = set(), {}
    for k, t in enumerate(texts):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(raw[p : p + 100])
        kept = bytes(c for c, x in zip(raw, gone) if not x)
        want[k] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in queries.repeated_passages(spark, folder).collect()} == want


def test_the_pipeline_drops_what_it_should_and_packs_the_rest(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    bench = spark.read.parquet(f"{data}/benchmark.parquet")
    passage = bench.where(F.size(F.split("text", " ")) >= 12).orderBy("item_id").first()["text"]
    sample = docs.where(F.col("lang") == "en").orderBy(F.desc(F.length("text"))).first()
    rng, words = random.Random(2), sorted(set(re.findall("[a-z]+", sample["text"].lower())))
    fresh = lambda: " ".join(rng.choices(words, k=80))
    secret = "password = 'hunter2hunter2'"  # made up for the test
    planted = {
        "copy": sample["text"] + " indeed",
        "benchmark": f"{fresh()} {passage} {fresh()}",
        "foreign": "Сегодня утром мы долго гуляли по берегу реки и говорили о новых книгах. " * 4,
        "no letters": "12 34 !?",
        "secret": f"{fresh()} {secret} {fresh()}",
        "clean": fresh(),
    }
    first = docs.agg(F.max("doc_id")).first()[0] + 1
    rows = spark.createDataFrame([(first + k, t) for k, t in enumerate(planted.values())], "doc_id long, text string")
    docs.unionByName(rows, allowMissingColumns=True).write.parquet(str(tmp_path / "documents.parquet"))
    bench.write.parquet(str(tmp_path / "benchmark.parquet"))

    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = {name for k, name in enumerate(planted) if first + k in set(packed.doc_id)}
    assert kept == {"secret", "clean"}
    filled = packed.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 4096 and len(filled) <= 1.1 * filled.sum() / 4096 + 1

    masked = corpus_pipeline.without_secrets(spark, docs.limit(0).unionByName(rows, allowMissingColumns=True), str(tmp_path))
    texts = {r.doc_id - first: r.text for r in masked.collect()}
    assert texts[4] == planted["secret"].replace("password = 'hunter2hunter2", "[secret]") and texts[5] == planted["clean"]

"""Secret scans on strings of any length, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm import queries, secrets
from tests.conftest import data_dir

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def entropy(string, window=secrets.WINDOW):
    parts = (Counter(string[i : i + window]) for i in range(len(string) - window + 1))
    return max(-sum(n / window * math.log2(n / window) for n in part.values()) for part in parts)


def test_window_entropy_is_exact(spark):
    draw = random.Random(3)
    strings = ["".join(draw.choices(LETTERS[: draw.choice([1, 2, 5, 20, 64])], k=draw.choice([20, 21, 39, 40, 41, 200]))) for _ in range(60)]
    rows = spark.createDataFrame([(s,) for s in strings], "s string").select("s", secrets.window_entropy(F.col("s")).alias("e")).collect()
    for row in rows:
        assert row.e == pytest.approx(entropy(row.s), abs=1e-9)


def test_very_long_strings_take_seconds(spark):
    # Made up for the test: a path, a random string such as an embedded image, and long runs of one character.
    noise = "".join(random.Random(4).choices(LETTERS, k=100_000))
    texts = ["ab/12/" * 3000, "ab/12/" * 3000 + "x9Q" * 7, noise, "0" * 100_000, "password=" + "k" * 100_000, "-" * 100_000, "/" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    started = time.monotonic()
    found = {r.doc_id: ([s.kind for s in r.known], [(s.start, s.end) for s in r.random]) for r in secrets.find_secrets(docs).collect()}
    masked = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert time.monotonic() - started < 60
    assert found[0] == ([], []) and found[2][1] == [(0, 100_000)]
    assert found[3] == (["hex"], []) and found[4] == (["assign"], []) and found[5] == found[6] == ([], [])
    assert masked[2] == "[secret]" and masked[0] == texts[0]


def test_paths_of_plain_words_are_allowed(spark):
    strings = ["/usr/local/share/2024/reports", "a-b_c/1234/word", "plainwords", "/12345/abc", "abc//def", "abc/def/", "ab1/def"]
    old = re.compile(r"^/?(?:[A-Za-z]+|[0-9]{1,4})(?:[/_-](?:[A-Za-z]+|[0-9]{1,4}))+/?$")
    rows = spark.createDataFrame([(s,) for s in strings], "s string").select("s", secrets.is_plain_path(F.col("s")).alias("plain")).collect()
    assert {r.s: r.plain for r in rows} == {s: bool(old.match(s)) for s in strings}


def plain_known(text):
    """The spans of the known patterns: start, kind, end."""
    found = []
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, pattern, group, least) in enumerate([("assign", assign, 1, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def test_digests_of_a_data_folder(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    rows = queries.secret_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        known = plain_known(texts[row.doc_id])
        joined = ",".join(f"{kind}:{start}:{end}" for start, kind, end in known)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        kinds = Counter(kind for _, kind, _ in known)
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])

"""Whitening, quality rules and the filter audit against plain versions of the same rules."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import queries
from salesmart.llm.boosted_trees import fit_boosted_trees
from salesmart.llm.filter_audit import FILTERS, audit_filters
from salesmart.llm.quality import judge_quality, text_statistics
from salesmart.llm.whitening import whiten_vectors
from tests.conftest import data_dir

# Made up for the test: rows as they should not be, among ordinary ones.
ODD_TEXTS = [
    None, "", " \t\n", "one", "a b c a b c", "a b c a b", "x\nx\nx\n\n \n x", "é É é É é É", "#$%&*|<>", "A" * 50, "a a a a a",
    "line one\r\nline one\r\nline one", "  lead and trail  ", "z " * 3000, "w" * 20000, "one", "Δ δ\x0bΔ δ\x0cΔ δ",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated_words(found):
    runs = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    return len({i + k for i in range(len(found) - 2) if runs[tuple(found[i : i + 3])] > 1 for k in range(3)})


def repeated_lines(text):
    lines = [line for line in (text or "").split("\n") if words(line)]
    return len(lines) - len(set(lines))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "en" if i % 3 else None) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)


def test_statistics_count_words_lines_and_symbols(spark, odd_docs):
    more = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select(F.col("doc_id") + 1000, "text", "lang")
    docs = odd_docs.union(more)
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = text_statistics(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        own = words(text)
        assert row.n_words == len(own)
        assert row.word_chars == sum(map(len, own))
        assert row.n_chars == len(text)
        assert row.n_distinct_words == len(set(own))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_repeat_words == repeated_words(own)
        assert row.n_dup_lines == repeated_lines(text)


def test_trees_learn_and_keep_to_their_constraints():
    random = np.random.default_rng(1)
    x = random.uniform(size=(3000, 3))
    y = ((x[:, 0] > 0.3) & (x[:, 1] < 0.6) ^ (random.uniform(size=3000) < 0.05)).astype(float)
    model = fit_boosted_trees(x, y, np.array([1, -1, 0]))
    fresh = random.uniform(size=(2000, 3))
    right = (model.probability(fresh) > 0.5) == ((fresh[:, 0] > 0.3) & (fresh[:, 1] < 0.6))
    assert right.mean() > 0.95
    for feature, way in ((0, 1), (1, -1)):
        line = np.repeat(fresh[:50], 40, axis=0)
        line[:, feature] = np.tile(np.linspace(-1, 2, 40), 50)
        assert (way * np.diff(model.margin(line).reshape(50, 40), axis=1) >= -1e-12).all()


def test_constraints_hold_against_the_labels():
    x = np.linspace(0, 1, 500)[:, None]
    model = fit_boosted_trees(x, (x[:, 0] > 0.5).astype(float), np.array([-1]))
    assert np.ptp(model.margin(x)) == 0


def test_quality_verdict_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    judged = judge_quality(docs, labels.where(~held_out)).where("NOT base_failed").join(labels.where(held_out), "doc_id")
    found = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    good = found.get((1, True), 0) / (found.get((1, True), 0) + found.get((1, False), 0))
    poor = found.get((0, False), 0) / (found.get((0, True), 0) + found.get((0, False), 0))
    assert good > 0.98 and poor > 0.9


def test_quality_of_odd_texts(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judged = {r.doc_id: r for r in judge_quality(odd_docs, labels).collect()}
    assert len(judged) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        own = words(text)
        failed = len(own) < 50 or 100 * repeated_words(own) > 50 * len(own)
        assert (judged[i].base_failed, judged[i].kept) == (failed, not failed)
    assert judge_quality(odd_docs.limit(0), labels).count() == 0


def plain_audit(docs, labels):
    """Every order applied to the documents one by one."""
    first = {}
    for i, text, _ in sorted(docs):
        first.setdefault(text or "", i)
    parts = {}
    for i, text, lang in docs:
        own, text = words(text), text or ""
        fails = {
            "A": len(own) < 100,
            "B": 100 * len(set(own)) < 80 * len(own),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < i,
        }
        parts.setdefault(lang or "", []).append((fails, *labels.get(i, (0, 0))))
    out, shapley = {}, Counter()
    for part, rows in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [r for r in left if r[0][name]]
                left = [r for r in left if not r[0][name]]
                failing = sum(r[0][name] for r in rows)
                only = sum(r[0][name] and sum(r[0].values()) == 1 for r in rows)
                shapley[part, name] += len(removed)
                out[part, order, step] = (len(left), len(removed), failing - len(removed), only, sum(r[1] for r in removed), sum(r[2] for r in removed))
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def audited(frame):
    return {
        (r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
        for r in frame.collect()
    }


def test_audit_matches_every_order_applied_in_turn(spark, odd_docs):
    long_text = " ".join(f"w{i}" for i in range(150))
    copies = [(100 + i, long_text + (" x" if i % 7 == 0 else ""), "de") for i in range(40)]
    docs = odd_docs.union(spark.createDataFrame(copies, odd_docs.schema)).repartition(5)
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 140, 2)}
    labelled = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    found = audited(audit_filters(docs, labelled, F.coalesce("lang", F.lit(""))))
    assert found == plain_audit([tuple(r) for r in docs.collect()], labels)
    assert len(found) == 3 * 120 * len(FILTERS)
    assert not audited(audit_filters(docs.limit(0), labelled, F.col("lang")))


def test_audit_of_a_data_folder(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert audited(queries.filter_interactions(spark, folder)) == plain_audit([tuple(r) for r in docs], labels)


def test_whitening_against_exact_fractions(spark):
    random = np.random.default_rng(2)
    mixed = random.normal(size=(300, 5)) @ random.normal(size=(5, 5)) + 1000
    vectors = [v.astype(np.float32).tolist() for v in mixed]
    rows = [*enumerate(vectors), (900, vectors[0]), (901, None), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 5), (904, [float("inf")] * 5), (905, [1.0]), (906, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({"x": F.lit("clash"), "n": F.lit(1)})
    found = whiten_vectors(frame.repartition(4), components=3).collect()
    x = {i: [int(np.floor(1024 * float(c))) + 100_000 for c in v] for i, v in rows[:301]}
    assert {(r.vec_id, r.component) for r in found} == {(i, k) for i in x for k in (1, 2, 3)}
    n, sums = len(x), np.array(list(x.values())).sum(axis=0).tolist()
    exact = [[sum(Fraction(n * r[i] - sums[i], n) * Fraction(n * r[j] - sums[j], n) for r in x.values()) / n for j in range(5)] for i in range(5)]
    values, axes = np.linalg.eigh(np.array(exact, float))
    values, axes = values[::-1], axes[:, ::-1]
    signs = {}
    for r in sorted(found, key=lambda r: r.vec_id):
        k = r.component - 1
        assert r.n == n and int(r.deviation) == sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums))
        want = float((np.array(x[r.vec_id]) - np.array(sums) / n) @ axes[:, k] / np.sqrt(values[k]))
        sign = signs.setdefault(k, 1 if want * r.whitened > 0 else -1)
        assert sign * r.whitened == pytest.approx(want, abs=1e-6)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_whitening_of_few_equal_and_huge_vectors(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert whiten_vectors(frame([])).count() == 0
    assert whiten_vectors(frame([(1, None)])).count() == 0
    equal = whiten_vectors(frame([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r.whitened, r.deviation, r.explained) for r in equal] == [(None, 0, 0.0)] * 4
    huge = whiten_vectors(frame([(1, [1e300, 0.0]), (2, [-1e300, 1.0]), (3, [0.0, 3.0])])).collect()
    assert len(huge) == 6 and all(r.whitened is not None for r in huge if r.component == 1)


def test_whitened_vectors_of_a_data_folder(spark):
    rows = queries.whitened_vectors(spark, data_dir("sf0.001")).toPandas()
    white = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert white.shape[1] == 8
    assert np.abs(np.cov(white.T, bias=True) - np.eye(8)).max() < 1e-6
    assert (rows.deviation == rows.deviation_exact.astype(int)).all()

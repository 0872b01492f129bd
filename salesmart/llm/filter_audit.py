"""How document filters interact: what each removes alone, in every order, and which good documents that costs.

Each document becomes a mask of the filters that it fails.  Counts of documents by mask add up, so every order of the
filters is answered from one small table, and the documents are read once.

The filter for repeated texts needs to know all texts.  A counting Bloom filter spares most of that work: each task
counts its own texts in a sketch, the sketches are added, and a text with a cell of its own is unique.  Only the others
are exchanged, and compared in full.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.text_statistics import text_counts
from salesmart.llm.textbytes import mix, slices
from salesmart.session import saved

# The filters, in the order of their bits in a mask.
FILTERS = {
    "A": "fewer than 100 words",
    "B": "fewer than 80 distinct words in 100",
    "C": "more than 10 capitals A-Z in 100 characters",
    "D": "any of # $ % & * |",
    "E": "the text of a document with a smaller id",
}
# Cells of a sketch for each document, and at most: one bit for each is sent to all tasks.  With more documents than that
# allows for, more unique texts are exchanged; the result is the same.
CELLS_EACH, MOST_CELLS = 8, 1 << 30
# Cells that one task adds up.
SLICE = 1 << 16


def cells_of(hashes: np.ndarray, cells: int) -> np.ndarray:
    """The two cells of each text, a row for each; `cells` is a power of two."""
    mixed = mix(hashes.astype(np.int64, copy=False).view(np.uint64))
    return np.stack((mixed & np.uint64(cells - 1), mix(mixed) & np.uint64(cells - 1))).astype(np.int64)


def _count(cells: int) -> Callable:
    """A task's sketch: the cells that it hits once, and those that it hits more often, by slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = more = np.zeros(0, np.int64)
        for batch in batches:
            at, n = np.unique(cells_of(batch.column("hash").to_numpy(), cells), return_counts=True)
            more = np.union1d(more, np.concatenate((at[n > 1], np.intersect1d(at, once, assume_unique=True))))
            once = np.setdiff1d(np.union1d(once, at), more, assume_unique=True)
        numbers = np.unique(np.concatenate((once, more)) // SLICE)
        parts = []
        for found in (once, more):
            begins, ends = np.searchsorted(found, numbers * SLICE), np.searchsorted(found, (numbers + 1) * SLICE)
            parts.append(pa.array([(found[a:b] % SLICE).astype(np.uint16).tobytes() for a, b in zip(begins, ends)], pa.binary()))
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), *parts], ["slice", "once", "more"])

    return run


def _add(sketches: pa.Table) -> pa.Table:
    """The sum of the tasks' sketches of one slice: a bit for each cell that was hit more than once."""
    hits = np.zeros(SLICE, np.int64)
    for once, more in zip(sketches.column("once").to_pylist(), sketches.column("more").to_pylist()):
        hits[np.frombuffer(once, np.uint16)] += 1
        hits[np.frombuffer(more, np.uint16)] += 2
    return pa.table({"slice": sketches.column("slice")[:1], "bits": pa.array([np.packbits(hits > 1).tobytes()], pa.binary())})


def shared_cells(hashes: DataFrame) -> np.ndarray:
    """Bits of all cells that more than one row of the column `hash` hits."""
    cells = min(MOST_CELLS, max(SLICE, 1 << (CELLS_EACH * hashes.count() - 1).bit_length()))
    sketches = hashes.mapInArrow(_count(cells), "slice long, once binary, more binary")
    out = np.zeros((cells // SLICE, SLICE // 8), np.uint8)
    for row in sketches.groupBy("slice").applyInArrow(_add, "slice long, bits binary").collect():
        out[row.slice] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def _flags(shared: np.ndarray) -> Callable:
    """The mask of the filters that look at one text only, and the text itself if it may occur elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n = text_counts(batch.column("text"))
            failed = [
                n["n_words"] < 100,
                100 * n["n_distinct_words"] < 80 * n["n_words"],
                100 * n["n_upper"] > 10 * n["n_chars"],
                n["n_symbols"] > n["n_angles"],
            ]
            mask = sum(f.astype(np.int32) << k for k, f in enumerate(failed))
            at = cells_of(batch.column("hash").to_numpy(), 8 * len(shared))
            maybe = (shared[at >> 3] >> (7 - (at & 7)) & 1).astype(bool).all(axis=0)
            text = batch.column("text").take(pa.array(np.arange(len(maybe)), mask=~maybe))
            kept = [batch.column(c) for c in ("id", "part", "hash")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(mask, pa.int32()), text], ["id", "part", "hash", "mask", "maybe"])

    return run


def failed_filters(docs: DataFrame, part: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`id`, `part` and `mask` of each document: bit k is set if it fails the k-th of FILTERS.

    A null text is an empty one, and all empty texts are equal.  Of rows that share an id none repeats another.  A row
    without an id repeats nothing.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), part.alias("part"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    shared = shared_cells(hashed.select("hash"))
    flagged = saved(hashed.mapInArrow(_flags(shared), "id long, part string, hash long, mask int, maybe string"), "filter-flags")
    # The first document of each text that may be repeated.  Copies are reduced in each task before they are exchanged.
    possible = flagged.where("maybe IS NOT NULL AND id IS NOT NULL")
    firsts = possible.groupBy("maybe", "hash").agg(F.min("id").alias("id")).select("id", "hash", F.lit(True).alias("is_first"))
    repeats = F.col("maybe").isNotNull() & F.col("id").isNotNull() & F.col("is_first").isNull()
    bit = 1 << list(FILTERS).index("E")
    return flagged.join(firsts, ["id", "hash"], "left").select("id", "part", (F.col("mask") + F.when(repeats, bit).otherwise(0)).alias("mask"))


def mask_counts(failed: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Documents by part and mask: `docs`, and how many of them are labelled as good or as toxic."""
    marked = labels.groupBy(F.col(id_column).cast("long").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    count = lambda label: F.count_if(F.coalesce(F.col(label) == 1, F.lit(False)))
    return failed.join(marked, "id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), count("quality").alias("good"), count("toxic").alias("toxic")
    )


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, from the counts by part and mask.

    A row for each `part`, `filter_order` and `step`.  Of the documents in the part, `kept` pass this filter and all before it,
    `removed` fail this one first, `redundant` fail it but are gone already, and `unique_fails` fail no other.
    `good_lost` and `toxic_lost` are those of the removed that are labelled so.  `shapley` sums up what the filter
    removes over all orders.
    """
    bit = {name: 1 << k for k, name in enumerate(FILTERS)}
    steps = [
        {"filter_order": "".join(order), "step": k + 1, "before": sum(bit[f] for f in order[:k]), "own": bit[name]}
        for order in itertools.permutations(FILTERS)
        for k, name in enumerate(order)
    ]
    every_step = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,before:int,own:int>>")
    mask, own = F.col("mask"), F.col("own")
    reached, fails = mask.bitwiseAND(F.col("before")) == 0, mask.bitwiseAND(own) != 0
    total = lambda condition, of="docs": F.sum(F.when(condition, F.col(of)).otherwise(0))
    return (
        counts.select("*", F.inline(every_step))
        .groupBy("part", "filter_order", "step", "own")
        .agg(
            total(reached & ~fails).alias("kept"),
            total(reached & fails).alias("removed"),
            total(~reached & fails).alias("redundant"),
            total(mask == own).alias("unique_fails"),
            total(reached & fails, "good").alias("good_lost"),
            total(reached & fails, "toxic").alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own")))
        .drop("own")
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Apply the filters in every order to each part of the documents; see :func:`audit_orders` for the columns.

    Documents without a label count as neither good nor toxic.  Without any document the result is empty.
    """
    return audit_orders(mask_counts(failed_filters(docs, part, id_column, text_column), labels, id_column))

"""Packing of tokenised documents into training sequences of fixed capacity, in as few as can be.

The plan is made on the histogram of lengths, whose size does not depend on the number of documents.  Patterns of few
lengths that fill a sequence are fitted to the histogram by non-negative least squares.  Their repeat counts are
rounded down, and what is left goes by best fit, the longest first, into the gaps and into new sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.textbytes import slices
from salesmart.llm.tokens import piece_tokenizer, with_end
from salesmart.session import saved

PARTNERS, WASTE, STEPS = 32, 16, 60


def fit_patterns(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of up to four lengths (0: none) that nearly fill a sequence, and how often to repeat each.

    `counts[n]` is the number of pieces of length n; the last length is the capacity.
    """
    capacity, present = len(counts) - 1, np.flatnonzero(counts)
    fitting = np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))  # the largest length up to each
    first = np.repeat(present, PARTNERS)
    second = fitting[(capacity - first) * np.tile(np.arange(1, PARTNERS + 1), len(present)) // PARTNERS]
    third = fitting[capacity - first - second]
    fourth = fitting[capacity - first - second - third]
    patterns = np.unique(np.sort(np.stack([first, second, third, fourth], axis=1), axis=1), axis=0)
    patterns = patterns[patterns.sum(axis=1) >= capacity - WASTE]
    wanted = counts.astype(float)
    wanted[0] = 0
    used = (patterns > 0).sum(axis=1)
    repeats = np.full(len(patterns), wanted.sum() / max(len(patterns), 1) / 4)
    target = wanted[patterns].sum(axis=1)
    for _ in range(STEPS):  # multiplicative steps keep the repeats from falling below zero
        made = np.bincount(patterns.ravel(), np.repeat(repeats, 4), len(counts))
        made[0] = 0
        repeats *= target / np.maximum(made[patterns].sum(axis=1), 1e-9)
    return patterns[used > 0], np.floor(repeats[used > 0] + 0.5).astype(np.int64)


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Where to put the pieces of each length.

    Rows (length, first, count, sequence, offset): the pieces of this length numbered from `first` go, one each, into
    `count` sequences in a row from `sequence`, at `offset`.  The rows are in order of length and number.
    """
    capacity = len(counts) - 1
    left, placed, runs, sequences = counts.astype(np.int64), np.zeros(len(counts), np.int64), [], 0
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room: runs of sequences (first, count)
    has_gap = np.zeros(capacity + 1, bool)

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        runs.append((length, placed[length], count, sequence, offset))
        placed[length] += count
        left[length] -= count

    def leave(room: int, sequence: int, count: int) -> None:
        if room and count:
            gaps[room].append((sequence, count))
            has_gap[room] = True

    patterns, repeats = fit_patterns(counts) if counts[1:].any() else (np.zeros((0, 4), np.int64), np.zeros(0, np.int64))
    for k in np.argsort(-repeats, kind="stable"):
        if not repeats[k]:
            break
        lengths = [n for n in patterns[k].tolist() if n]
        count = min(int(repeats[k]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if count > 0:
            offset = 0
            for n in lengths:
                put(n, count, sequences, offset)
                offset += n
            leave(capacity - offset, sequences, count)
            sequences += count
    for length in np.flatnonzero(left)[::-1].tolist():
        while left[length]:
            room = length + int(has_gap[length:].argmax())
            if has_gap[room]:
                sequence, there = gaps[room].pop()
                has_gap[room] = bool(gaps[room])
                count = min(there, int(left[length]))
                put(length, count, sequence, capacity - room)
                leave(room, sequence + count, there - count)
                leave(room - length, sequence, count)
                continue
            each = min(capacity // length, int(left[length]))
            count = int(left[length]) // each
            for k in range(each):
                put(length, count, sequences, k * length)
            leave(capacity - each * length, sequences, count)
            sequences += count
    out = np.array(runs, np.int64).reshape(-1, 5)
    return out[np.lexsort((out[:, 1], out[:, 0]))]


def _pieces(tokenizer: str, end: int, capacity: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = piece_tokenizer(tokenizer), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, "text"):
            ids, offsets = with_end(*model.encode(batch.column("text")), end)
            parts = -(-np.diff(offsets) // capacity)
            doc = np.repeat(np.arange(len(parts)), parts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = piece * capacity
            length = np.minimum(offsets[doc + 1] - offsets[doc] - start, capacity)
            at = offsets[doc] + start
            raw = ids.astype("<u4")
            crc = [zlib.crc32(raw[a : a + n]) for a, n in zip(at.tolist(), length.tolist())]
            # The how-manieth piece of its length in this task: those before, and the place among equals here.
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(length, minlength=capacity + 1)
            columns = [batch.column("doc_id").take(pa.array(doc)), batch.column("part").take(pa.array(doc))]
            columns += [pa.array(x, t) for x, t in ((piece, pa.int32()), (start, pa.int64()), (length, pa.int64()), (crc, pa.int64()), (rank, pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "piece", "start", "length", "ids_crc32", "rank"])

    return run


def _places(plan, capacity: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = plan.value
        keys = runs[:, 0] << 44 | runs[:, 1]
        for batch in batches:
            number = batch.column("number").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 44 | number, "right") - 1
            kept = [c for c in batch.schema.names if c != "number"]
            sequence, offset = runs[at, 3] + number - runs[at, 1], runs[at, 4]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end: int, capacity: int = 4096) -> DataFrame:
    """Tokenise the columns `doc_id` and `text`, and place every document in a sequence of at most `capacity` tokens.

    A document is its ids and then the id `end`; a null or empty text is that id alone.  Documents that are longer than
    a sequence are cut into pieces of `capacity`, the last of which may be shorter; no other is cut.  Returns a row for
    each piece: doc_id, piece (from 0), start (its document's ids before it), length, ids_crc32 (of the ids as
    little-endian 32-bit integers), sequence_id, offset.  Repeated rows are packed as often as they occur.
    """
    texts = docs.select("doc_id", "text", F.spark_partition_id().alias("part"))
    schema = "doc_id long, part int, piece int, start long, length long, ids_crc32 long, rank long"
    pieces = saved(texts.select(F.col("doc_id").cast("long"), "text", "part").mapInArrow(_pieces(tokenizer, end, capacity), schema), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        counts[length] = n
    numbered = pieces.join(first, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("rank")).alias("number")
    )
    plan = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts))
    return numbered.mapInArrow(
        _places(plan, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )

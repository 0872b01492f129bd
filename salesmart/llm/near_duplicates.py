"""Near-duplicate documents by MinHash sketches, banding and exact verification.

1. A document's set of word shingles becomes a *fast similarity sketch*: in round after round every shingle is hashed
   to one of the coordinates, each coordinate keeps its smallest value, earlier rounds win, and the last rounds go
   through the coordinates one by one, so that all of them are filled.  Two sketches agree in a coordinate with a
   probability equal to the similarity of the sets.
2. Bands of the sketch put similar documents into common buckets.  Buckets that share documents make up a cluster.
3. Within clusters all documents are compared on their full sets.  A large cluster is dealt out in blocks, and each
   task compares two blocks, returning no more links than connect them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.textbytes import LOWER, SPACED, Hasher, find_words, mix, shingle_hashes, slices, text_buffers
from salesmart.operators.graph import connected_components
from salesmart.session import saved

# With 24 bands of 6 rows, a pair at similarity 0.85 shares no bucket with a probability of 0.00001; at 0.8, of 0.0007.
BANDS, ROWS = 24, 6
BLOCK = 64
EMPTY = np.uint64(2**64 - 1)
COLUMNS = 1 << 14


def similarity_sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """Sketch of a non-empty set of 64-bit hashes with `size` coordinates, all of them filled."""
    out, done = np.full(size, EMPTY), 0
    while done < size and (out == EMPTY).any():
        rounds = min(size - done, 1 + 4 * size // len(shingles))
        number = np.arange(done, done + rounds, dtype=np.uint64)[:, None]
        hashed = mix(shingles + number * np.uint64(0xD1342543DE82EF95))
        value = number << np.uint64(54) | mix(hashed) >> np.uint64(10)
        np.minimum.at(out, (hashed % np.uint64(size)).astype(np.int64).ravel(), value.ravel())
        done += rounds
    for k in np.flatnonzero(out == EMPTY):  # the last rounds: each has a coordinate of its own
        number = np.array([size + k], np.uint64)
        value = number << np.uint64(54) | mix(shingles + number * np.uint64(0xD1342543DE82EF95)) >> np.uint64(10)
        out[k] = value.min()
    return out


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text in the batch's column `text`, sorted."""
    data, offsets = text_buffers(batch.column("text"))
    data = LOWER[data]
    starts, ends, firsts = find_words(data, offsets, SPACED)
    hashes, begins = shingle_hashes(Hasher(data)(starts, ends), firsts, size)
    for a, b in zip(begins[:-1], begins[1:]):
        yield np.unique(hashes[a:b])


def _signatures(shingle: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, digests, bands = [], [], []
            for s in shingle_sets(batch, shingle):
                counts.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                if len(s):
                    rows = similarity_sketch(s, BANDS * ROWS).reshape(BANDS, ROWS)
                    key = np.arange(BANDS, dtype=np.uint64)
                    for k in range(ROWS):
                        key = mix(key * np.uint64(31) + rows[:, k])
                    bands.append(key.view(np.int64))
                else:
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "bands"],
            )

    return run


def _full_sets(shingle: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch, shingle)], pa.binary())
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), sets], [*kept, "shingles"])

    return run


def _links(percent: int) -> Callable:
    """Compares the sets of two blocks (or of one) and returns the links that connect what they connect."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = counts > 1
        column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common = np.zeros((len(sets), len(sets)), np.int64)
        for first in range(0, int(shared.sum()), COLUMNS):
            a, b = np.searchsorted(column, (first, first + COLUMNS))
            has = np.zeros((len(sets), COLUMNS), np.float32)
            has[owner[a:b], column[a:b] - first] = 1
            common += (has @ has.T).astype(np.int64)
        union = sizes[:, None] + sizes[None, :] - common
        root = np.arange(len(sets))
        out = []
        for i, j in zip(*np.nonzero(np.triu(100 * common >= percent * union, 1))):
            if root[i] != root[j]:
                root[root == root[j]] = root[i]
                out.append((i, j))
        i, j = np.array(out, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(ids[i], pa.int64()), "b": pa.array(ids[j], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85, shingle: int = 5) -> DataFrame:
    """Group documents whose sets of `shingle`-word shingles are similar by `percent` per cent or more.

    Returns, for each row: the id, `n_shingles` (size of its set), `component_id` (the smallest id that can be reached
    by links, its own included) and `kept` (whether it is that document).

    Words are separated by ASCII white space, and A-Z count as a-z.  A text of fewer words than a shingle has one
    shingle, of all its words.  A null text, or one without words, has none and is linked with nothing.  Rows that
    share an id are one document.  A row without an id stays alone: its component_id is null, and it is kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signatures = saved(
        texts.mapInArrow(_signatures(shingle), "id long, n_shingles long, digest binary, bands array<long>"), "signatures"
    )
    # Equal sets take part once, as the document with the smallest id.
    known = signatures.where("id IS NOT NULL AND digest IS NOT NULL")
    distinct = saved(known.groupBy("digest").agg(F.min(F.struct("id", "bands")).alias("first")).select("digest", "first.*"), "sets")
    buckets = distinct.select("id", F.explode("bands").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    clusters = connected_components(buckets.join(heads.select("bucket", "head"), "bucket").select("head", "id"))

    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "component").select(
        F.col("node").alias("id"), "component", "blocks", F.expr("cast(pmod(xxhash64(node), blocks) AS int)").alias("block")
    )
    sets = texts.join(placed, "id").mapInArrow(
        _full_sets(shingle), "id long, component long, blocks int, block int, shingles binary"
    )
    met = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "shingles", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    links = met.groupBy("component", "low", "high").applyInArrow(_links(percent), "a long, b long")
    found = connected_components(links)
    classes = distinct.join(found, distinct.id == found.node, "left").select(
        "digest", F.coalesce("component", "id").alias("component_id")
    )
    # Rows that share an id but not a text join the classes of all their texts.
    return signatures.join(classes, "digest", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )

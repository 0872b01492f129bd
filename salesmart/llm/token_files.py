"""Token ids in compressed files, by a range asymmetric numeral system (rANS).

A file row is a segment: consecutive documents with their ids.  All blocks of a segment share one static table of
frequencies.  A block is coded by many interleaved coders that share one stream of 32-bit words; it has its own end
states and checksum, so blocks are read on their own, by any task.  Document boundaries are kept beside them.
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

PRECISION = 18  # frequencies add up to 2**18, so a table holds up to 262,144 different ids
LOWEST = np.uint64(1 << 31)  # a coder's state lies between 2**31 and 2**63
CODERS, BLOCK_TOKENS, SEGMENT_TOKENS = 2048, 1 << 20, 1 << 22
WORD, BITS = np.uint64(32), np.uint64(PRECISION)

SEGMENT = (
    "part int, segment int, doc_ids array<long>, counts array<long>, symbols binary, frequencies binary, "
    "blocks array<struct<tokens:long,states:binary,words:binary,crc32:long>>"
)
BLOCK_TYPE = pa.struct([("tokens", pa.int64()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids, and their frequencies scaled to add up to 2**PRECISION, each at least 1."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    spare = (1 << PRECISION) - len(symbols)
    if spare < 0:
        raise ValueError(f"a segment has {len(symbols)} different ids; at most {1 << PRECISION} fit")
    shares = counts * spare // max(counts.sum(), 1)
    if len(shares):
        shares[counts.argmax()] += spare - shares.sum()
    return symbols.astype(np.uint32), (shares + 1).astype(np.uint32)


def encode_block(places: np.ndarray, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code the ids, given by their places in the table: the coders' states and the words that they share."""
    coders = max(1, min(CODERS, len(places) // 64))
    steps = -(-len(places) // coders)
    grid = np.full(steps * coders, frequencies.argmax())
    grid[: len(places)] = places
    size = frequencies.astype(np.uint64)
    first = np.cumsum(size) - size
    state, words = np.full(coders, LOWEST), []
    for row in grid.reshape(steps, coders)[::-1]:
        f = size[row]
        full = state >= f << np.uint64(63 - PRECISION)
        words.append(state[full].astype(np.uint32))
        state = np.where(full, state >> WORD, state)
        quotient = state // f
        state = (quotient << BITS) + (state - quotient * f) + first[row]
    return state, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)


def decode_block(tokens: int, state: np.ndarray, words: np.ndarray, frequencies: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The places of a block's ids.  `slots` has the place in the table for each of the 2**PRECISION slots."""
    size = frequencies.astype(np.uint64)
    first = np.cumsum(size) - size
    steps, read, state = -(-tokens // len(state)), 0, state.copy()
    out = np.empty((steps, len(state)), slots.dtype)
    for row in out:
        slot = state & np.uint64((1 << PRECISION) - 1)
        row[:] = slots[slot]
        state = size[row] * (state >> BITS) + slot - first[row]
        low = np.flatnonzero(state < LOWEST)
        state[low] = state[low] << WORD | words[read : read + len(low)]
        read += len(low)
    if read != len(words) or (state != LOWEST).any():
        raise ValueError("a block of token ids is damaged")
    return out.ravel()[:tokens]


def _segment(part: int, number: int, docs: list, counts: list, ids: np.ndarray) -> pa.RecordBatch:
    symbols, frequencies = frequency_table(ids)
    place = np.zeros(int(symbols.max(initial=0)) + 1, np.int32)
    place[symbols] = np.arange(len(symbols))
    blocks = []
    for k in range(0, len(ids), BLOCK_TOKENS):
        block = ids[k : k + BLOCK_TOKENS]
        states, words = encode_block(place[block], frequencies)
        blocks.append({"tokens": len(block), "states": states.tobytes(), "words": words.tobytes(), "crc32": zlib.crc32(block.astype("<u4"))})
    columns = [
        pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([docs], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
        pa.array([symbols.tobytes()], pa.binary()), pa.array([frequencies.tobytes()], pa.binary()), pa.array([blocks], pa.list_(BLOCK_TYPE)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["part", "segment", "doc_ids", "counts", "symbols", "frequencies", "blocks"])


def _encode(tokenizer: str, end: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, number, held, docs, counts, part = piece_tokenizer(tokenizer), 0, [], [], [], 0
        for batch in slices(batches, "text"):
            ids, offsets = with_end(*model.encode(batch.column("text")), end)
            part = batch.column("part")[0].as_py()
            held.append(ids)
            docs += batch.column("doc_id").to_pylist()
            counts += np.diff(offsets).tolist()
            if sum(map(len, held)) >= SEGMENT_TOKENS:
                yield _segment(part, number, docs, counts, np.concatenate(held))
                number, held, docs, counts = number + 1, [], [], []
        if docs:
            yield _segment(part, number, docs, counts, np.concatenate(held))

    return run


def segment_ids(row: dict) -> np.ndarray:
    """All ids of a segment, checked block by block."""
    symbols, frequencies = np.frombuffer(row["symbols"], np.uint32), np.frombuffer(row["frequencies"], np.uint32)
    slots = np.repeat(np.arange(len(symbols), dtype=np.int32), frequencies)
    out = []
    for b in row["blocks"]:
        states, words = np.frombuffer(b["states"], np.uint64), np.frombuffer(b["words"], np.uint32)
        ids = symbols[decode_block(b["tokens"], states, words, frequencies, slots)]
        if zlib.crc32(ids.astype("<u4")) != b["crc32"]:
            raise ValueError("a block of token ids does not match its checksum")
        out.append(ids)
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
            raw, counts = segment_ids(row).astype("<u4"), np.array(row["counts"], np.int64)
            ends = np.cumsum(counts)
            crc = [zlib.crc32(raw[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
            columns = [
                pa.array([row["part"]] * len(crc), pa.int32()), pa.array([row["segment"]] * len(crc), pa.int32()), pa.array(range(len(crc)), pa.int32()),
                pa.array(row["doc_ids"], pa.int64()), pa.array(counts), pa.array(crc, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["part", "segment", "row", "doc_id", "n_tokens", "ids_crc32"])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int) -> None:
    """Write the token ids of the columns `doc_id` and `text` to `folder`, in ascending order of doc_id.

    A document's ids are those of its text and then the id `end`; a null or empty text has the latter alone.  Documents
    without an id come first.  Repeated ids stand next to each other, in order of text.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    numbered = ordered.withColumn("part", F.spark_partition_id())
    numbered.mapInArrow(_encode(tokenizer, end), SEGMENT).write.option("compression", "none").parquet(folder)


def read_token_digest(docs_folder: DataFrame) -> DataFrame:
    """Decode the segments and return for each document: doc_id, start, n_tokens, ids_crc32.

    `start` counts the ids of all documents before it; `ids_crc32` is the checksum of its ids as little-endian 32-bit
    integers.  A damaged block makes the job fail.
    """
    digest = docs_folder.mapInArrow(_digest, "part int, segment int, row int, doc_id long, n_tokens long, ids_crc32 long")
    # One row per part of the files.
    sizes = docs_folder.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy("segment", "row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return digest.join(offsets, "part").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")

"""Removal of repeated passages: bytes covered by a string of fixed length that also starts earlier in the corpus.

The suffixes of all texts would be many times the corpus, so only some are sorted.  In every string of the wanted
length, the place with the least hash of its next bytes is the anchor; equal strings have it at the same place.
Neighbouring strings with one anchor make up a stretch.  The anchored suffixes are dealt out by their leading bytes,
between splitters taken from a sample, and each task sorts its range and compares neighbours:

- Of equal stretches, all but the first are repeated as a whole.
- Stretches that agree at the anchor and differ further out may still have some strings in common.  The first of each
  goes into a second round with its text, where it meets those that also agree on one side of the anchor, and their
  strings are compared singly.
- If very many stretches agree at the anchor, as around a line that stands in every third text, they would not fit in
  one task.  Their strings are dealt out one by one, by their hashes, and only equal strings meet.

A key that many suffixes share may lie on several sides of a splitter.  All its stretches go into the second round, as
single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.textbytes import Hasher, mix, slices, text_buffers
from salesmart.operators.ordering import global_order
from salesmart.session import saved

LENGTH, GRAM = 100, 24
# Longer texts are worked on in parts of this many bytes, which overlap so that no string is lost.
PART = 1 << 21
BUCKET_BYTES = 16 << 20
SAMPLE_DOCS = 2000
# Up to so many stretches with one key are compared within one task.
CROWD = 10_000

SUFFIX = np.dtype([("key", "<u8"), ("rest", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("strings", "<i4")])


def pack(rows: np.ndarray, text: bytes = b"") -> bytes:
    """Rows and text as one compressed string.  Bytes of equal place stand together, which compress best."""
    raw = b"".join((np.int64(len(rows)).tobytes(), rows.view(np.uint8).reshape(len(rows), -1).T.tobytes(), text))
    return np.int64(len(raw)).tobytes() + pa.compress(raw, "zstd", asbytes=True)


def unpack(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    size = int.from_bytes(payload[:8], "little")
    raw = np.frombuffer(pa.decompress(payload[8:], size, "zstd"), np.uint8)
    count = int(raw[:8].view(np.int64)[0])
    end = 8 + count * SUFFIX.itemsize
    return np.ascontiguousarray(raw[8:end].reshape(SUFFIX.itemsize, count).T).view(SUFFIX).ravel(), raw[end:]


def _bytes_and_parts(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, offsets, row and first position of texts, or of overlapping parts of a long one."""
    data, offsets = text_buffers(batch.column("text"))
    if batch.num_rows > 1 or len(data) <= 2 * PART:
        yield data, offsets, np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
        return
    for first in range(0, len(data) - length + 1, PART):
        part = data[first : first + PART + length - 1]
        yield part, np.array([0, len(part)]), np.zeros(1, np.int64), np.array([first])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """The stretches of all texts: text, first position in `data`, number of strings, key and hash of the whole.

    The key orders suffixes by the leading bytes at the anchor: four as they are, then a hash of `gram` bytes.
    """
    empty = np.zeros(0, np.int64)
    count = len(data) - length + 1
    if count <= 0:
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    hasher = Hasher(data)
    place = np.arange(len(data) - gram + 1)
    grams = hasher(place, place + gram)
    low = (grams & ~np.uint64(0xFFFFFF)) | place.astype(np.uint64)
    reach, width = length - gram + 1, 1
    while 2 * width <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:count], low[reach - width : reach - width + count])
    anchor = (low & np.uint64(0xFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    whole = np.arange(count) + length <= offsets[text + 1]
    new = np.ones(count, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    strings = np.add.reduceat(whole, np.flatnonzero(new))[whole[np.flatnonzero(new)]] if len(first) else empty
    at = anchor[first]
    lead = np.zeros(len(first), np.uint64)
    for k in range(4):
        lead = lead << np.uint64(8) | data[at + k]
    key = lead << np.uint64(32) | grams[at] >> np.uint64(32)
    rest = mix(hasher(first, first + strings + length - 1) + (at - first).astype(np.uint64))
    return text[first], first, strings, key, rest


def _payloads(rows: np.ndarray, bucket: np.ndarray, text: np.ndarray | None = None, at: np.ndarray | None = None, length: int = 0) -> Iterator[tuple]:
    """Rows (bucket, payload, null, null).  With `text`, each stretch has its bytes, which begin there at `at`."""
    order = np.argsort(bucket, kind="stable")
    bucket, rows = bucket[order], rows[order]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        own = b"" if text is None else text[_runs(at[order[a:b]], rows["strings"][a:b] + length - 1)].tobytes()
        yield int(bucket[a]), pack(rows[a:b], own), None, None


def _runs(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each run, `count` of them, in a row."""
    count = count.astype(np.int64)
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _place(key: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Where a stretch stands between the splitters: the stretches of one key are spread over 2**16 places."""
    return key ^ (rest & np.uint64(0xFFFF))


def _repeats(rows: np.ndarray) -> np.ndarray:
    """Whether a row has an earlier one with the same key and rest.  The rows are in order."""
    return np.concatenate((np.zeros(min(len(rows), 1), bool), (rows["key"][1:] == rows["key"][:-1]) & (rows["rest"][1:] == rows["rest"][:-1])))


def _sorted(rows: np.ndarray) -> np.ndarray:
    return rows[np.lexsort((rows["start"], rows["doc"], rows["rest"], rows["key"]))]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    bucket, payload, doc, spans = zip(*rows) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket, pa.int32()), pa.array(payload, pa.binary()), pa.array(doc, pa.int64()), pa.array(spans, pa.binary())],
        ["bucket", "payload", "doc", "spans"],
    )


FOUND = "bucket int, payload binary, doc long, spans binary"


def _by_doc(rows: np.ndarray, length: int, kind: int) -> Iterator[tuple]:
    """Rows (bucket, null, doc, spans) of the stretches of each document: start, number of strings, kind, key."""
    rows = rows[np.argsort(rows["doc"], kind="stable")]
    spans = np.stack([rows["start"], rows["strings"].astype(np.int64), np.full(len(rows), kind), rows["key"].view(np.int64)], axis=1)
    edges = np.flatnonzero(np.diff(rows["doc"], prepend=rows["doc"][:1] - 1, append=rows["doc"][-1:] + 1)) if len(rows) else np.zeros(1, int)
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(rows["doc"][a]) % (1 << 20), None, int(rows["doc"][a]), spans[a:b].tobytes()


REPEATED, UNSURE, CROWDED = 0, 1, 2


def _suffixes(splitters: np.ndarray, length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            docs = batch.column("doc").to_numpy()
            for data, offsets, row, base in _bytes_and_parts(batch, length):
                text, first, strings, key, rest = stretches(data, offsets, length)
                rows = np.zeros(len(text), SUFFIX)
                rows["key"], rows["rest"], rows["doc"], rows["strings"] = key, rest, docs[row[text]], strings
                rows["start"] = first - offsets[text] + base[text]
                rows = _sorted(rows)
                # Repeats within the slice are settled here, so a passage that many texts share is sent on once.
                again = _repeats(rows)
                out = [(bucket % (len(splitters) + 1), None, doc, spans) for bucket, _, doc, spans in _by_doc(rows[again], length, REPEATED)]
                rows = rows[~again]
                bucket = np.searchsorted(splitters, _place(rows["key"], rows["rest"]), "right")
                out += _payloads(rows, bucket)
                yield _batch(out)

    return run


def _single_repeats(rows: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """The repeated strings of stretches whose keys agree, each as a stretch of one string."""
    begins = np.cumsum(rows["strings"].astype(np.int64) + length - 1) - rows["strings"] - length + 1
    _, group, size = np.unique(rows["key"], return_inverse=True, return_counts=True)
    several = size[group] > 1
    rows, begins = rows[several], begins[several]
    at = _runs(begins, rows["strings"])
    strings = np.zeros(len(at), SUFFIX)
    strings["key"], strings["strings"] = Hasher(text)(at, at + length), 1
    strings["doc"], strings["start"] = np.repeat(rows["doc"], rows["strings"]), _runs(rows["start"].astype(np.int64), rows["strings"])
    strings = _sorted(strings)
    return strings[_repeats(strings)]


def _compare(splitters: np.ndarray, length: int, last: bool, crowd: int = CROWD) -> Callable:
    """Sort the suffixes of one range, and compare neighbours.

    In the last round the stretches come with their text, and single strings of crowded keys without.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held += [unpack(x) for x in batch.column("payload").drop_null().to_pylist()]
            passed = batch.filter(batch.column("payload").is_null())
            if passed.num_rows:
                yield passed
        if not held:
            return
        if last:
            texts = [(x, text) for x, text in held if len(text)]
            if texts:
                rows, text = map(np.concatenate, zip(*texts))
                yield _batch(list(_by_doc(_single_repeats(rows, text, length), length, REPEATED)))
            held = [(x, text) for x, text in held if not len(text)]
            if not held:
                return
        rows = _sorted(np.concatenate([x for x, _ in held]))
        again = _repeats(rows)
        yield _batch(list(_by_doc(rows[again], length, REPEATED)))
        if last:
            return
        rows = rows[~again]
        edges = np.flatnonzero(np.concatenate(([True], rows["key"][1:] != rows["key"][:-1], [True])))
        size = np.repeat(np.diff(edges), np.diff(edges))
        # Other tasks may hold more of a key beside a splitter, and must judge it alike.
        crowded = (size > crowd) | np.isin(rows["key"] >> np.uint64(16), splitters >> np.uint64(16))
        yield _batch([*_by_doc(rows[(size > 1) & ~crowded], length, UNSURE), *_by_doc(rows[crowded], length, CROWDED)])

    return run


def _spans(column: pa.Array) -> Iterator[np.ndarray]:
    for parts in column.to_pylist():
        yield np.concatenate([np.frombuffer(x, "<i8").reshape(-1, 4) for x in parts or []] or [np.zeros((0, 4), np.int64)])


def _strings(hasher: Hasher, base: np.ndarray, doc: np.ndarray, spans: np.ndarray, length: int) -> np.ndarray:
    """The strings of stretches, each as a stretch of one string with its hash as key, and the stretch's key as rest."""
    count = spans[:, 1]
    strings = np.zeros(count.sum(), SUFFIX)
    strings["doc"], strings["start"], strings["strings"] = np.repeat(doc, count), _runs(spans[:, 0], count), 1
    at = _runs(spans[:, 0] + base, count)
    strings["key"], strings["rest"] = hasher(at, at + length), np.repeat(spans[:, 3].view(np.uint64), count)
    return strings


def _with_text(buckets: int, length: int, gram: int = GRAM) -> Callable:
    """The unsure stretches with their bytes, and the single strings of crowded ones.

    A string reaches at least half of what surrounds the gram to the left or to the right of it.  So each stretch is
    parted into the strings that reach far to the left and the others, and either part meets those that agree there.
    """
    half = (length - gram) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_buffers(batch.column("text"))
            spans = list(_spans(batch.column("found")))
            base = np.repeat(offsets[:-1], [len(x) for x in spans])
            doc = np.repeat(batch.column("doc").to_numpy(), [len(x) for x in spans])
            spans, hasher = np.concatenate(spans), Hasher(data)
            crowded = spans[:, 2] == CROWDED
            single = _sorted(_strings(hasher, base[crowded], doc[crowded], spans[crowded], length))
            again = _repeats(single)
            out = [(bucket % buckets, None, doc, spans) for bucket, _, doc, spans in _by_doc(single[again], length, REPEATED)]
            single = single[~again]
            out += _payloads(single, (single["key"] % np.uint64(buckets)).astype(np.int64))
            if crowded.all():
                yield _batch(out)
                continue
            base, doc, start, strings = base[~crowded], doc[~crowded], spans[~crowded, 0], spans[~crowded, 1]
            places = (start + base)[:, None] + np.arange(length - gram + 1)
            at = start + (hasher(places, places + gram) & ~np.uint64(0xFFFFFF)).argmin(axis=1)
            left = np.clip(at - half - start + 1, 0, strings)
            rows = np.zeros(2 * len(start), SUFFIX)
            rows["doc"], rows["start"] = np.tile(doc, 2), np.concatenate((start, start + left))
            rows["strings"] = np.concatenate((left, strings - left))
            base, at = np.tile(base, 2), np.tile(at, 2)
            is_left = np.arange(len(rows)) < len(start)
            some = rows["strings"] > 0
            rows, base, at, is_left = rows[some], base[some], at[some] + base[some], is_left[some]
            first = rows["start"] + base
            rows["key"] = hasher(np.where(is_left, at - half, at), np.where(is_left, at + gram, at + gram + half)) + is_left.astype(np.uint64)
            rows["rest"] = hasher(first, first + rows["strings"] + length - 1)
            order = np.lexsort((rows["start"], rows["doc"], rows["rest"], rows["key"]))
            rows, first = rows[order], first[order]
            again = _repeats(rows)
            out += [(bucket % buckets, None, doc, spans) for bucket, _, doc, spans in _by_doc(rows[again], length, REPEATED)]
            rows, first = rows[~again], first[~again]
            out += _payloads(rows, (rows["key"] % np.uint64(buckets)).astype(np.int64), data, first, length)
            yield _batch(out)

    return run


def _removed(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_buffers(batch.column("text"))
            kept_text, removed, runs = [], [], []
            for a, b, spans in zip(offsets[:-1], offsets[1:], _spans(batch.column("found"))):
                depth = np.zeros(b - a + 1, np.int32)
                np.add.at(depth, spans[:, 0], 1)
                np.add.at(depth, spans[:, 0] + spans[:, 1] + length - 1, -1)
                gone = np.cumsum(depth)[:-1] > 0
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(gone & ~np.concatenate(([False], gone[:-1])))) if len(gone) else 0)
                kept_text.append(data[a:b][~gone].tobytes())
            columns = {c: batch.column(c) for c in batch.schema.names if c not in ("text", "found")}
            columns |= {"n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64())}
            columns |= {"kept": pa.array(kept_text, pa.binary())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Remove from each text every byte covered by a string of `length` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one; strings may overlap, and are judged on
    the texts as they came.  Returns the id, n_bytes, n_removed, n_spans (maximal removed runs) and `kept`, the other
    bytes as a binary, since a character may be cut.  A null text is empty.  Documents without an id come first; rows
    that share an id are documents of their own, in order of text.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    total, named, size = rows.agg(F.count(F.lit(1)), F.count_distinct("id"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    if named == total:
        texts = rows.withColumn("doc", F.col("id"))
    else:
        texts = saved(global_order(rows, [F.col("id").asc_nulls_first(), F.col("text")], "doc"), "ordered-texts")
    buckets = size // BUCKET_BYTES + 8
    share = int(min(1.0, SAMPLE_DOCS / max(total, 1)) * (1 << 20))
    sample = texts.where(F.pmod(F.xxhash64("doc"), F.lit(1 << 20)) < share).select("doc", "text")
    splitters = find_splitters(sample, buckets, length)

    found = texts.select("doc", "text").mapInArrow(_suffixes(splitters, length), FOUND)
    ranges = found.repartitionById(len(splitters) + 1, F.col("bucket"))
    first = saved(ranges.mapInArrow(_compare(splitters, length, False, crowd), FOUND).select("doc", "spans"), "stretches")
    kind = F.conv(F.hex(F.substring("spans", 17, 1)), 16, 10).cast("int")  # all spans of a row are of one kind
    unsure = first.where(kind != REPEATED).groupBy("doc").agg(F.collect_list("spans").alias("found"))
    single = texts.select("doc", "text").join(unsure, "doc").mapInArrow(_with_text(buckets, length), FOUND)
    second = single.repartitionById(buckets, F.col("bucket")).mapInArrow(_compare(splitters, length, True), FOUND)
    repeated = first.where(kind == REPEATED).union(second.select("doc", "spans")).groupBy("doc").agg(F.collect_list("spans").alias("found"))
    return texts.join(repeated, "doc", "left").select("id", "text", "found").mapInArrow(
        _removed(length), "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    ).withColumnRenamed("id", id_column)


def _sample_keys(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for data, offsets, _, _ in _bytes_and_parts(batch, length):
                _, _, _, key, rest = stretches(data, offsets, length)
                yield pa.RecordBatch.from_arrays([pa.array(_place(key, rest)[::8].view(np.int64))], ["key"])

    return run


def find_splitters(sample: DataFrame, buckets: int, length: int = LENGTH) -> np.ndarray:
    """Up to `buckets` - 1 keys that part the sample's anchored suffixes into equal shares."""
    keys = np.array([r[0] for r in sample.mapInArrow(_sample_keys(length), "key long").collect()], np.int64).view(np.uint64)
    keys.sort()
    return np.unique(keys[np.arange(1, buckets) * len(keys) // buckets]) if len(keys) else keys

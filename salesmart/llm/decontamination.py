"""Benchmark items in training texts, found by a suffix automaton of all items' words.

The automaton knows every run of words that occurs in an item.  A text is streamed through it word by word, which keeps
the length of the longest run that ends at the current word.  Where this run covers a window (ten words, or the whole
of a shorter item), its words are hit.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.textbytes import ALPHANUMERIC, LOWER, Hasher, find_words, slices, text_buffers

WINDOW = 10
# Item words in one automaton, which takes some 100 MB in each Python worker.  More items get more automata.
BLOCK_WORDS = 200_000


class ItemAutomaton:
    """Generalised suffix automaton of the items' word sequences."""

    def __init__(self, items: list[tuple[object, np.ndarray]], window: int = WINDOW):
        self.window = window
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words in items)]))
        self.shortest = min([window, *(len(words) for _, words in items if len(words))])
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        sequences = [(item, np.searchsorted(self.vocabulary, words).tolist()) for item, words in items if len(words)]
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # States whose shortest run is no longer than a window, and whose longest is as long: they stand for the window
        # that ends there.  Those of whole shorter items are kept with the item's length.
        self.windows: dict[int, tuple[int, set]] = {}
        for item, words in sequences:
            state, need = 0, min(window, len(words))
            for k, word in enumerate(words, 1):
                state = self.steps[state][word]
                while self.lengths[self.links[state]] >= need:
                    state = self.links[state]
                if k >= need:
                    self.windows.setdefault(state, (need, set()))[1].add(item)
        # The next state on the way to the root, itself included, that stands for a window; the order is by length.
        self.ends = [-1] * len(self.links)
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            self.ends[state] = state if state in self.windows else self.ends[self.links[state]]

    def _state(self, steps: dict[int, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the run of `last` and this word, which is added unless an earlier item has it."""
        known = self.steps[last].get(word)
        if known is not None:
            return known if self.lengths[known] == self.lengths[last] + 1 else self._split(last, word, known)
        new = self._state({}, 0, self.lengths[last] + 1)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.links[last]
        if last >= 0:
            known = self.steps[last][word]
            self.links[new] = known if self.lengths[known] == self.lengths[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        copy = self._state(dict(self.steps[known]), self.links[known], self.lengths[last] + 1)
        self.links[known] = copy
        while last >= 0 and self.steps[last].get(word) == known:
            self.steps[last][word] = copy
            last = self.links[last]
        return copy

    def scan(self, words: list[int]) -> tuple[list[list[int]], set]:
        """Ranges of words that are hit, and the items whose windows occur."""
        steps, links, lengths, state, length = self.steps, self.links, self.lengths, 0, 0
        hits, items = [], set()
        for k, word in enumerate(words, 1):
            while state and word not in steps[state]:
                state = links[state]
                length = lengths[state]
            state = steps[state].get(word, 0)
            length = length + 1 if state else 0
            end, most = self.ends[state], 0
            while end > 0:
                need, found = self.windows[end]
                if need <= length:
                    most = max(most, length if need == self.window else need)
                    items |= found
                end = self.ends[links[end]]
            if most:
                if hits and hits[-1][1] >= k - most:
                    hits[-1][1] = k
                    hits[-1][0] = min(hits[-1][0], k - most)
                else:
                    hits.append([k - most, k])
        return hits, items


def _joined(ranges: list) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b, *_ in sorted(ranges):
        if out and out[-1][1] >= a:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def _build(window: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        data, offsets = text_buffers(table.column("text"))
        data = LOWER[data]
        starts, ends, firsts = find_words(data, offsets, ALPHANUMERIC)
        words = Hasher(data)(starts, ends)
        items = [(item, words[a:b]) for item, a, b in zip(table.column("item").to_pylist(), firsts[:-1], firsts[1:])]
        return pa.table({"automaton": pa.array([pickle.dumps(ItemAutomaton(items, window))], pa.binary())})

    return run


def _scan(automaton, text: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = automaton.value
        for batch in slices(batches, text):
            data, offsets = text_buffers(batch.column(text))
            data = LOWER[data]
            starts, ends, firsts = find_words(data, offsets, ALPHANUMERIC)
            ids = Hasher(data)(starts, ends)
            at = np.minimum(np.searchsorted(known.vocabulary, ids), max(len(known.vocabulary) - 1, 0))
            inside = known.vocabulary[at] == ids if len(known.vocabulary) else np.zeros(len(ids), bool)
            # Only runs of known words as long as the shortest window are streamed; no other word can be hit.
            edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
            cuts = np.union1d(edges, firsts)
            runs = [(a, b) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()) if b - a >= known.shortest and inside[a]]
            owner = np.searchsorted(firsts, [a for a, _ in runs], "right") - 1
            found: dict[int, tuple[list, set]] = {}
            for row, (a, b) in zip(owner.tolist(), runs):
                hits, items = known.scan(at[a:b].tolist())
                if hits:
                    ranges, all_items = found.setdefault(row, ([], set()))
                    ranges += [(x + a - firsts[row], y + a - firsts[row]) for x, y in hits]
                    all_items |= items
            hits, items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            for row, (ranges, named) in found.items():
                joined = _joined([*((h["first"], h["last"]) for h in hits[row]), *ranges])
                first, base = firsts[row], offsets[row]
                hits[row] = [
                    {"first": x, "last": y, "start": starts[first + x] - base, "end": ends[first + y - 1] - base} for x, y in joined
                ]
                items[row] = sorted({*items[row], *named})
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["n_words"] = pa.array(np.diff(firsts), pa.int64())
            columns["hits"] = pa.array(hits, batch.schema.field("hits").type)
            columns["items"] = pa.array(items, pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


HITS = "array<struct<first:long,last:long,start:long,end:long>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Add `n_words`, `hits` and `items` to every document.

    `hits` are the joined ranges of words (`first`, `last`) and of UTF-8 bytes (`start`, `end`), ends exclusive, that
    lie in an occurrence of `window` consecutive words of an item, or of a whole shorter item.  `items` are the ids, as
    strings in order, of the items with such an occurrence.  Words are runs of ASCII letters and digits and of all
    characters beyond ASCII; A-Z count as a-z.  A null text has no words, nor does a null item; an item without an id
    hits words and is not named.  Columns of the input with these names are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text"))
    spaces = F.coalesce(F.sum(F.regexp_count("text", F.lit("[^A-Za-z0-9]+")) + 1), F.lit(0))
    blocks = items.agg(spaces).first()[0] // block_words + 1
    built = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks))).groupBy("block")
    automata = built.applyInArrow(_build(window), "automaton binary")
    rows = docs.drop("n_words", "hits", "items").withColumns(
        {"n_words": F.lit(0).cast("long"), "hits": F.array().cast(HITS), "items": F.array().cast("array<string>")}
    )
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema])
    known = [pickle.loads(row["automaton"]) for row in automata.toLocalIterator()] or [ItemAutomaton([], window)]
    for automaton in known:
        rows = rows.mapInArrow(_scan(spark.sparkContext.broadcast(automaton), text_column), schema)
    return rows.withColumn("items", F.array_remove("items", ""))


def n_hit(hits: Column) -> Column:
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"])


def remove_contamination(found: DataFrame, longest: int = 0, coverage: float = 0.0, text_column: str = "text") -> DataFrame:
    """Cut hit spans of more than `longest` words out of the texts, and drop documents hit in more than `coverage` of their words.

    Takes what `find_contamination` returns.  With the default limits every contaminated document goes.
    """
    kept = found.where((F.size("hits") == 0) | (n_hit(F.col("hits")) <= coverage * F.col("n_words")))
    raw = F.col(text_column).cast("binary")
    cut = F.aggregate(
        F.filter("hits", lambda h: h["last"] - h["first"] > longest),
        F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")),
        lambda s, h: F.struct(
            F.concat(s["done"], F.substring(raw, (s["at"] + 1).cast("int"), (h["start"] - s["at"]).cast("int")).cast("string")).alias("done"), h["end"].alias("at")
        ),
        lambda s: F.concat(s["done"], F.substring(raw, (s["at"] + 1).cast("int"), F.octet_length(text_column)).cast("string")),
    )
    return kept.withColumn(text_column, F.when(F.size("hits") > 0, cut).otherwise(F.col(text_column))).drop("n_words", "hits", "items")

"""Which documents are fit for training: fixed rules, and boosted trees over statistics of the text.

The trees learn from labelled documents.  They may not count it in a document's favour that it repeats itself more or
holds more symbols, whatever the labelled documents look like.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from salesmart.llm.text_statistics import NAMES, text_counts
from salesmart.llm.textbytes import slices
from salesmart.session import saved

# Features of a text: a count, the count that it is divided by, and whether it may only raise (1) or lower (-1) the score.
FEATURES = {
    "words": ("n_words", None, 0),
    "word_length": ("word_chars", "n_words", 0),
    "symbols": ("n_symbols", "n_words", -1),
    "marks": ("n_marks", "n_words", 0),
    "capitals": ("n_upper", "n_chars", 0),
    "digits": ("n_digits", "n_chars", 0),
    "distinct_words": ("n_distinct_words", "n_words", 0),
    "repeated_words": ("n_repeat_words", "n_words", -1),
    "repeated_lines": ("n_dup_lines", "n_lines", -1),
    "line_length": ("n_words", "n_lines", 0),
}
LEAST_WORDS, MOST_REPEATED = 50, 50
# Labelled documents that are learned from, at most.
SAMPLE = 20_000


def _counts(text: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            kept = [c for c in batch.schema.names if c != text]
            counts = text_counts(batch.column(text))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, counts.values())], [*kept, *counts])

    return run


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the counts of :func:`text_counts` for each document."""
    rows = docs.select(F.col(id_column), F.col(text_column).alias("_text"))
    schema = rows.select(F.col(id_column), *(F.lit(0).cast("long").alias(name) for name in NAMES)).schema
    return rows.mapInArrow(_counts("_text"), schema)


def feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([counts[a] / np.maximum(counts[b], 1) if b else counts[a].astype(float) for a, b, _ in FEATURES.values()])


def train_quality_model(statistics: DataFrame, labels: DataFrame, id_column: str = "doc_id", label: str = "quality", sample: int = SAMPLE) -> BoostedTrees | None:
    """Fit the trees on `sample` labelled documents at most, drawn by a hash of the id.  None without any label."""
    known = labels.where(F.col(label).isNotNull()).select(id_column, (F.col(label) > 0).cast("double").alias("_good"))
    # The hash lets little more than the sample through, so that tasks do not each send as much to the driver.
    place = F.pmod(F.xxhash64(id_column), F.lit(1 << 30))
    share = min(1.0, 1.1 * sample / max(known.count(), 1) + 0.0001)
    drawn = statistics.join(known, id_column).where(place < int(share * (1 << 30))).orderBy(place, id_column).limit(sample).toPandas()
    if drawn.empty:
        return None
    counts = {name: drawn[name].to_numpy() for name in NAMES}
    return fit_boosted_trees(feature_matrix(counts), drawn["_good"].to_numpy(), np.array([way for *_, way in FEATURES.values()]))


def _scores(model: BoostedTrees | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {name: batch.column(name).to_numpy() for name in NAMES}
            score = model.probability(feature_matrix(counts)) if model else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])

    return run


def judge_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label: str = "quality", threshold: float = 0.5) -> DataFrame:
    """Statistics and verdict of each document: `base_failed`, `score` (0 to 1) and `kept`.

    A document fails the fixed rules if it has fewer than 50 words, or if more than half of them lie in runs of three
    words that it holds more than once.  Others are kept if the trees give them a score of `threshold` or more.  Without
    any label all of these are kept.  A null or empty text has no words and fails.  Documents that share an id are
    judged singly; of several labels for one id all count.
    """
    statistics = saved(text_statistics(docs, id_column, text_column), "text-statistics")
    model = train_quality_model(statistics, labels, id_column, label)
    scored = statistics.mapInArrow(_scores(model), statistics.withColumn("score", F.lit(0.0)).schema)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))

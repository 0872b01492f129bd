"""Language identification in two steps: first the language family, then the language within it.

Both steps are linear support vector machines over the frequencies of byte n-grams: one for each family against the
others, and one for each pair of languages in a family.  They are fitted by Spark ML on a sample of the labelled
documents; the whole text of every document is scored.

The machines only tell learned languages apart.  Whether a text is in any of them is told by how likely its n-grams are
in the language found, compared with that language's own documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.columns import unused_name
from salesmart.llm.textbytes import LOWER, slices, text_buffers
from salesmart.session import saved

# Families of closely related languages.  A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"),
}
SIZES, FEATURES = (1, 2, 3), 2048
UNDETERMINED = "und"
# A text is foreign if its n-grams are less likely than in all but this share of a language's documents, by this much more
# (mean logarithm).
FOREIGN_SHARE, FOREIGN_MARGIN = 0.005, 0.2


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def ngram_features(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Feature of the n-gram that starts at each byte; FEATURES where it would run past the text's end."""
    code = np.full(len(data), size, np.uint32)
    for k in range(size):
        code[: len(data) - k] = code[: len(data) - k] * np.uint32(0x01000193) ^ data[k:]
    code = (code * np.uint32(0x9E3779B1) >> np.uint32(32 - 11)).astype(np.int16)
    lengths = np.diff(offsets)
    for k in range(1, size):
        code[(offsets[1:] - k)[lengths >= k]] = FEATURES
    return code


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For training: each text's n-gram frequencies, and those of a short passage from its middle."""
    for batch in slices(batches, "text"):
        data, offsets = text_buffers(batch.column("text"))
        languages, rows, labels = batch.column("lang").to_pylist(), [], []
        for language, a, b in zip(languages, offsets[:-1], offsets[1:]):
            middle = (a + b) // 2
            for piece in (data[a:b], data[middle : min(middle + 60, b)]):
                piece, counts = LOWER[piece], np.zeros(FEATURES + 1)
                for size in SIZES:
                    counts += np.bincount(ngram_features(piece, np.array([0, len(piece)]), size), minlength=FEATURES + 1)
                counts = counts[:FEATURES]
                if counts.sum():
                    labels.append(language)
                    rows.append(100 * counts / counts.sum())
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.string()), pa.array(rows, pa.list_(pa.float64()))], ["lang", "shares"])


@dataclass
class LanguageModel:
    """Weights of the machines, and of the languages' profiles.

    A positive margin of the machine (a, b) is for b.  With more than two families, a is None in theirs: all others.
    """

    families: dict[str, list[str]]
    pairs: list[tuple[str | None, str]]
    weights: np.ndarray
    intercepts: np.ndarray
    profiles: dict[str, np.ndarray]
    limits: dict[str, float]

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's language, a score from 0 to 1 (how sure both steps are), and whether the text is foreign to it."""
        data, count = LOWER[data], len(offsets) - 1
        if not self.families:
            return [UNDETERMINED] * count, np.zeros(count), np.ones(count, bool)
        names = list(self.profiles)
        rows = [*self.weights, *(self.profiles[name] for name in names)]
        sums, total = np.zeros((len(rows), count)), np.zeros(count)
        for size in SIZES:
            found = ngram_features(data, offsets, size)
            total += np.maximum(np.diff(offsets) - size + 1, 0)
            for k, weights in enumerate(rows):
                running = np.concatenate(([0.0], np.cumsum(weights[found])))
                sums[k] += running[offsets[1:]] - running[offsets[:-1]]
        means = sums / np.maximum(total, 1)
        margins = dict(zip(self.pairs, 100 * means[: len(self.pairs)] + self.intercepts[:, None]))
        order = sorted(self.families)
        if len(order) > 2:
            against_rest = np.stack([margins[None, name] for name in order])
            family, sure = against_rest.argmax(axis=0), _certainty(against_rest.max(axis=0))
        else:
            family, sure = _winner(order, margins, count)
        languages, score = np.empty(count, object), np.zeros(count)
        for k, name in enumerate(order):
            own, within = _winner(self.families[name], margins, count)
            here = family == k
            languages[here] = np.array(self.families[name], object)[own[here]]
            score[here] = (sure * within)[here]
        foreign = np.zeros(count, bool)
        for name, likelihood in zip(names, means[len(self.pairs) :]):
            foreign |= (languages == name) & (likelihood < self.limits[name])
        return list(languages), score, foreign


def _certainty(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(2 * margin, -30, 30)))


def _winner(classes: list[str], margins: dict[tuple[str | None, str], np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The class that wins most pairs (then by margin), and the mean certainty of its pairs."""
    votes = np.zeros((len(classes), count))
    for (i, a), (j, b) in itertools.combinations(enumerate(classes), 2):
        certainty = _certainty(margins[a, b])
        votes[j] += (certainty > 0.5) + certainty / len(classes)
        votes[i] += (certainty <= 0.5) + (1 - certainty) / len(classes)
    best = votes.argmax(axis=0)
    won = votes.max(axis=0)
    rivals = max(len(classes) - 1, 1)
    return best, np.clip((won - np.floor(won)) * len(classes) / rivals, 0, 1) if len(classes) > 1 else np.ones(count)


def _likelihoods(profiles: dict[str, np.ndarray]) -> Callable:
    """For training: how likely the n-grams of each text are in its own language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang")
            shares = batch.column("shares").flatten().to_numpy().reshape(batch.num_rows, FEATURES)
            own = [row @ profiles[language][:FEATURES] / 100 for row, language in zip(shares, languages.to_pylist())]
            yield pa.RecordBatch.from_arrays([languages, pa.array(own, pa.float64())], ["lang", "likelihood"])

    return run


def draw_distinct_texts(rows: DataFrame, per_language: int) -> DataFrame:
    """At most `per_language` different texts of each language, and at least one, drawn by a hash of the text."""
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    drawn = hashed.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= F.lit(per_language))
    # No more rows than texts are drawn, so they are sent to all tasks, and the other texts stay where they are.
    return hashed.join(F.broadcast(drawn), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text")).select("text", "lang")


def train_language_model(labelled: DataFrame, per_language: int = 500, iterations: int = 30) -> LanguageModel:
    """Fit the machines on the columns `text` and `lang`, with `per_language` different texts of each language at most.

    Copies of a text count once.  Rows without a text or language are left out.  If none are left, the model can tell
    nothing, and every text is `und`.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    sample = draw_distinct_texts(rows, per_language)
    known = saved(sample.repartition(8).mapInArrow(_frequencies, "lang string, shares array<double>"), "language-sample")
    means = known.groupBy("lang").agg(Summarizer.mean(array_to_vector("shares")).alias("mean")).collect()
    if not means:
        return LanguageModel({}, [], np.zeros((0, FEATURES + 1), np.float32), np.zeros(0), {}, {})
    profiles = {r["lang"]: np.append(np.log(r["mean"].toArray() / 100 + 1e-5), 0).astype(np.float32) for r in means}
    likelihoods = known.mapInArrow(_likelihoods(profiles), "lang string, likelihood double")
    least = likelihoods.groupBy("lang").agg(F.percentile("likelihood", F.lit(FOREIGN_SHARE)).alias("least")).collect()
    limits = {r["lang"]: r["least"] - FOREIGN_MARGIN for r in least}

    families: dict[str, list[str]] = {}
    for language in sorted(profiles):
        families.setdefault(family_of(language), []).append(language)
    machines = [(a, b, [a], [b]) for members in families.values() for a, b in itertools.combinations(members, 2)]
    names = sorted(families)
    if len(names) > 2:
        machines += [(None, name, [x for x in profiles if x not in families[name]], families[name]) for name in names]
    elif len(names) == 2:
        machines.append((*names, *(families[name] for name in names)))
    fitted = []
    for _, _, against, its_own in machines:
        label = F.col("lang").isin(its_own).cast("double").alias("label")
        rows = known.where(F.col("lang").isin([*against, *its_own])).select(array_to_vector("shares").alias("features"), label)
        fitted.append(LinearSVC(maxIter=iterations, regParam=0.001, standardization=False).fit(rows))
    weights = np.zeros((len(machines), FEATURES + 1), np.float32)
    for row, model in zip(weights, fitted):
        row[:FEATURES] = model.coefficients.toArray()
    pairs = [(a, b) for a, b, *_ in machines]
    return LanguageModel(families, pairs, weights, np.array([m.intercept for m in fitted]), profiles, limits)


def _predictions(model: LanguageModel, text: str, readable: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            languages, score, foreign = model.predict(*text_buffers(batch.column(text)))
            legible = batch.column(readable).to_numpy(zero_copy_only=False)
            columns = {c: batch.column(c) for c in batch.schema.names if c != readable}
            columns["lang_pred"] = pa.array([x if ok else UNDETERMINED for x, ok in zip(languages, legible)], pa.string())
            columns["score"] = pa.array(np.where(legible, score, 0.0))
            columns["foreign"] = pa.array(foreign | ~legible)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add `lang_pred`, `score` and `foreign` (whether the text seems to be in no learned language), from the text alone.

    A null text, or one without a letter, is `und` with score 0, and foreign.  Columns of the input with these names are
    replaced.
    """
    rows = docs.drop("lang_pred", "score", "foreign")
    schema = rows.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0), "foreign": F.lit(True)}).schema
    readable = unused_name(rows, "readable")
    legible = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    return rows.withColumn(readable, legible).mapInArrow(_predictions(model, text_column, readable), schema)

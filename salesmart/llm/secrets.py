"""Credentials in texts: known patterns, and strings too random to be words.

All work is done by DataFrame functions.  Candidate strings are scored by the Shannon entropy of a window that slides
over them: each step takes one character out of the counts and puts one in.  The threshold depends on the characters
that the string is made of, and strings on an allow-list are passed over.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of known patterns in order of report: the pattern, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# A quick test that every text with a match of the first pattern passes.
KEYWORD = r"(?i)(?:passw|secret|token|api_?key)"

WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_-]{{{WINDOW},}}"
# Character classes of candidates, the narrowest first, with the least entropy in bits per character.  A class needs a
# digit, so words of letters alone are no candidates, however long.
CLASSES = {r"^(?=.*[0-9])[0-9a-fA-F]+$": 2.9, r"^(?=.*[0-9])[A-Za-z0-9]+$": 3.5, r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_-]+$": 3.7}
# Strings that look random and are harmless: UUIDs, dates and numbers with separators.
ALLOWED = (r"^[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$", r"^[0-9/_+-]+$")
# Paths are harmless as well if all their parts are plain words or short numbers.
SEPARATOR, PLAIN_PART = "[/_-]", "^(?:[A-Za-z]+|[0-9]{1,4})$"
# The characters of candidates lie between these two.
FIRST_CODE, LAST_CODE = ord("+"), ord("z")


def no_spans() -> Column:
    return F.array().cast("array<struct<start:int,kind:string,end:int,string:string>>")


def spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Array of (start, kind, end, string) of the leftmost non-overlapping matches, in characters, end exclusive."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
    )
    none = F.array().cast("array<struct<start:int,kind:string,end:int,string:string,length:int>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["match"].alias("string"), F.length(part["part"]).alias("length")
        )
        found = F.when(part["match"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span)))
        return F.struct(end.alias("at"), found.alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step)["found"]
    return F.transform(F.filter(found, lambda s: s["length"] >= least), lambda s: F.struct(s["start"], s["kind"], s["end"], s["string"]))


def is_plain_path(string: Column) -> Column:
    parts = F.split(F.regexp_replace(string, "^/|/$", ""), SEPARATOR)
    return (F.size(parts) > 1) & F.forall(parts, lambda part: part.rlike(PLAIN_PART))


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any `window` neighbouring characters of a candidate string.

    The counts of the characters in the window are kept from step to step: one goes up, and one goes down.
    """
    weights = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)))

    def highest(codes: Column) -> Column:  # the characters as numbers from 1
        def step(state: Column, k: Column) -> Column:
            counts, enters = state["counts"], F.element_at(codes, k)
            leaves = F.when(k > window, F.element_at(codes, F.greatest(k - window, F.lit(1)))).otherwise(0)
            n = F.when(leaves > 0, F.element_at(counts, F.greatest(leaves, F.lit(1)))).otherwise(1)  # one weighs nothing
            total = state["total"] - weights[n] + weights[n - 1]
            m = F.element_at(counts, enters) - F.when(enters == leaves, 1).otherwise(0)
            total = total - weights[m] + weights[m + 1]
            moved = F.transform(
                counts, lambda c, i: c + F.when(i + 1 == enters, 1).otherwise(0) - F.when(i + 1 == leaves, 1).otherwise(0)
            )
            least = F.when(k >= window, F.least(state["least"], total)).otherwise(state["least"])
            return F.struct(moved.alias("counts"), total.alias("total"), least.alias("least"))

        none = F.array_repeat(F.lit(0), LAST_CODE - FIRST_CODE + 1)
        start = F.struct(none.alias("counts"), F.lit(0.0).alias("total"), F.lit(math.inf).alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, step, lambda state: math.log2(window) - state["least"] / window)

    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c) - FIRST_CODE + 1)
    return F.transform(F.array(codes), highest)[0]  # the array binds the codes, so that steps do not split the string again


def known_secrets(text: Column) -> Column:
    """Spans of the strings that match PATTERNS, by start and then kind."""
    quick = {"assign": KEYWORD, "access": PATTERNS["access"][0], "hex": PATTERNS["hex"][0]}
    found = [
        F.when(text.rlike(quick[kind]), spans(text, pattern, kind, group, least)).otherwise(no_spans())
        for kind, (pattern, group, least) in PATTERNS.items()
    ]
    return _ordered(F.concat(*found))


def random_strings(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Spans of the kind `random`: candidate strings whose entropy reaches the threshold of their class."""

    def is_random(span: Column) -> Column:
        string, threshold = span["string"], F.lit(None).cast("double")
        for pattern, bits in reversed(CLASSES.items()):
            threshold = F.when(string.rlike(pattern), F.lit(bits)).otherwise(threshold)
        for pattern in allowed:
            threshold = F.when(string.rlike(pattern), F.lit(None)).otherwise(threshold)
        threshold = F.when(is_plain_path(string), F.lit(None)).otherwise(threshold)
        return F.when(threshold.isNull(), F.lit(False)).otherwise(window_entropy(string) >= threshold)

    return F.when(text.rlike(CANDIDATE), F.filter(spans(text, CANDIDATE, "random"), is_random)).otherwise(no_spans())


def find_secrets(docs: DataFrame, text_column: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add `known` and `random`: arrays of (start, kind, end, string) in order of start, then kind.

    `known` has the matches of PATTERNS, which the allow-list does not touch; `random` the strings of high entropy.  A
    null or empty text has none.  Columns of the input with these names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.withColumns({"known": known_secrets(text), "random": random_strings(text, allowed)})


def _ordered(found: Column) -> Column:
    order = F.array(*map(F.lit, [*PATTERNS, "random"]))
    ranked = F.transform(found, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("rank"), s.alias("s")))
    return F.transform(F.array_sort(ranked), lambda s: s["s"])


def span_list(found: Column) -> Column:
    """The spans as text: kind:start:end, comma-joined, by start and then kind."""
    return F.array_join(F.transform(_ordered(found), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts, of known pattern or random, by `mask`.  Overlapping spans become one mask."""
    text = F.col(text_column)
    found = F.array_sort("_secrets")
    rest = F.aggregate(
        found,
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda state, s: F.when(s["start"] < state["at"], F.struct(state["done"].alias("done"), F.greatest(state["at"], s["end"]).alias("at"))).otherwise(
            F.struct(F.concat(state["done"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit(mask)).alias("done"), s["end"].alias("at"))
        ),
        lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))),
    )
    whole = F.coalesce(text, F.lit(""))
    marked = docs.withColumn("_secrets", F.concat(known_secrets(whole), random_strings(whole)))
    return marked.withColumn(text_column, F.when(F.size("_secrets") > 0, rest).otherwise(text)).drop("_secrets")

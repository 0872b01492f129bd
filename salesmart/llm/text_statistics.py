"""Counts over whole texts: words, characters of some kinds, repeated words and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from salesmart.llm.textbytes import SPACED, Hasher, find_words, shingle_hashes, text_buffers

NOT_NEWLINE = np.ones(256, dtype=bool)
NOT_NEWLINE[10] = False


def _bytes(characters: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters.encode())] = True
    return out


# Characters that are counted, by the name of their count.  All bytes but those that continue a character: code points.
KINDS = {
    "n_chars": np.arange(256) & 0xC0 != 0x80,
    "n_upper": _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_digits": _bytes("0123456789"),
    "n_marks": _bytes(".,;:!?"),
    "n_symbols": _bytes("#*$%&|<>"),
    "n_angles": _bytes("<>"),
}
NAMES = [*KINDS, "n_words", "word_chars", "n_distinct_words", "n_repeat_words", "n_lines", "n_dup_lines"]
# Length of the runs of words that are looked up for repeats.
RUN = 3


def per_text(flags: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """How many of the flags between each of `firsts` and the next are set."""
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return total[firsts[1:]] - total[firsts[:-1]]


def seen_before(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier one of their text, and which equal any other one of it."""
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    order = np.lexsort((hashes, owner))
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    earlier, any_other = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    earlier[order], any_other[order] = same[:-1], same[:-1] | same[1:]
    return earlier, any_other


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of NAMES for each text; a null text is an empty one.

    Words are separated by ASCII white space and compared exactly.  `word_chars` has the characters in words,
    `n_repeat_words` the words in runs of three that the text holds more than once, `n_lines` the lines with a word and
    `n_dup_lines` those of them that equal an earlier line.
    """
    data, offsets = text_buffers(texts)
    out = {name: per_text(kind[data], offsets) for name, kind in KINDS.items()}
    starts, ends, firsts = find_words(data, offsets, SPACED)
    hashed = Hasher(data)
    words = hashed(starts, ends)
    out["n_words"] = np.diff(firsts)
    out["word_chars"] = per_text(KINDS["n_chars"][data] & SPACED[data], offsets)
    out["n_distinct_words"] = out["n_words"] - per_text(seen_before(words, firsts)[0], firsts)

    runs, begins = shingle_hashes(words, firsts, RUN)
    again = np.flatnonzero(seen_before(runs, begins)[1])
    text = np.searchsorted(begins, again, "right") - 1
    first_words = again - begins[text] + firsts[text]
    repeated = np.zeros(len(words) + RUN, bool)
    for k in range(RUN):
        repeated[first_words + k] = True
    out["n_repeat_words"] = per_text(repeated, firsts)

    starts, ends, _ = find_words(data, offsets, NOT_NEWLINE)
    worded = np.concatenate(([0], np.cumsum(SPACED[data])))
    filled = worded[ends] > worded[starts]
    starts, ends = starts[filled], ends[filled]
    firsts = np.searchsorted(starts, offsets)
    out["n_lines"] = np.diff(firsts)
    out["n_dup_lines"] = per_text(seen_before(hashed(starts, ends), firsts)[0], firsts)
    return {name: out[name].astype(np.int64) for name in NAMES}

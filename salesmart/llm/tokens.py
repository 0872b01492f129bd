"""Token ids of whole texts, by the tokenizers library, with each distinct word encoded once per worker."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# No token crosses from a word to the white space after it, and of several white spaces in a row, the last goes with the
# next word.  So a text's ids are those of its pieces in turn, if it is cut before white space that a word follows.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CUT = re.compile(rf"(?=[{SPACE}][^{SPACE}])")
# Texts without these are cut before every space and line break, which is quicker and comes to the same.
WIDE_SPACE = r"\x00|[\s\v\x{85}\pZ][\s\v\x{85}\pZ]|[\s\v\x{85}\pZ]\z"
# Pieces that can be encoded in a row and told apart by their bytes.  If the model turns texts into lower case and drops
# white space, this needs letters that keep their length.
STEADY = re.compile(rf"[ \n][^{SPACE}].*", re.S)
STEADY_FOLDED = re.compile("[ \n][!-~À-įı-ſА-я]+")
# Known pieces and their ids: some 200 MB in a worker.  Beyond that, it starts anew.
KNOWN = 700_000


def cut_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in a row, and where each text's pieces begin (and the last's end).  A null has none."""
    texts = texts.cast(pa.large_string())
    if pc.any(pc.match_substring_regex(texts, WIDE_SPACE)).as_py():
        parts = pa.array([CUT.split(t) if t else [] for t in texts.to_pylist()], pa.large_list(pa.large_string()))
    else:
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n")
        parts = pc.split_pattern(marked, "\0").cast(pa.large_list(pa.large_string()))
    return parts.flatten(), np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(parts), 0).to_numpy())))


class PieceTokenizer:
    """`tokenizers` model that remembers pieces of text.  The strings of special tokens are ordinary text to it."""

    def __init__(self, path: str):
        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        self.folds = self.model.normalizer is not None  # to lower case, without white space
        self.steady = STEADY_FOLDED if self.folds else STEADY
        self.widths = np.zeros(self.model.get_vocab_size(), np.int64)
        for token, k in self.model.get_vocab().items():
            self.widths[k] = len(token.removesuffix("</w>"))  # one character stands for one byte
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces in a row, and how many each has, told by the bytes of each token."""
        ids = np.array(self.model.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.cumsum([len(p.encode()) - self.folds for p in pieces])
        return ids, np.diff(np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1, prepend=0)

    def _single(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any pieces, by a slower call."""
        found = self.model.encode_batch([pieces], is_pretokenized=True, add_special_tokens=False)[0]
        return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))

    def _learn(self, pieces: list[str]) -> None:
        steady = [bool(self.steady.fullmatch(p)) for p in pieces]
        sizes, ids = [self.sizes], [self.ids]
        for encode, kind in ((self._joined, True), (self._single, False)):
            group = [p for p, s in zip(pieces, steady) if s == kind]
            self.places.update(zip(group, range(len(self.places), len(self.places) + len(group))))
            for k in range(0, len(group), 500):
                found, counts = encode(group[k : k + 500])
                ids.append(found)
                sizes.append(counts)
        self.sizes, self.ids = np.concatenate(sizes), np.concatenate(ids)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has.  A null text has none."""
        pieces, edges = cut_texts(texts)
        coded = pieces.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.places) > KNOWN:
            self._forget()
        place = np.fromiter(map(self.places.get, different, repeat(-1)), np.int64, len(different))
        missing = np.flatnonzero(place < 0)
        if len(missing):
            self._learn(different[missing].tolist())
            place[missing] = [self.places[p] for p in different[missing]]
        at = place[coded.indices.to_numpy()]
        sizes = self.sizes[at]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[edges])


@lru_cache(maxsize=4)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer per worker and file, kept from task to task."""
    return PieceTokenizer(path)


def with_end(ids: np.ndarray, counts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Append the id `end` to each text's ids; returns all ids and where each text begins (and the last ends)."""
    offsets = np.concatenate(([0], np.cumsum(counts + 1)))
    out = np.full(offsets[-1], end, np.uint32)
    keep = np.ones(len(out), bool)
    keep[offsets[1:] - 1] = False
    out[keep] = ids
    return out, offsets

"""Words and word n-grams of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
SLICE_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    rows = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        rows.append(np.multiply.accumulate(steps))
    return rows[0], rows[1]


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal runs get equal hashes wherever they stand."""
    size = 1 << max(10, int(len(values)).bit_length())
    powers, inverse = _powers(size)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts, in order: hash, index of the text, and byte range in ``data``."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    texts: int

    def bounds(self) -> np.ndarray:
        """Position of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.text, np.arange(self.texts + 1))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``n`` words that lies in one text."""
        first = np.arange(max(0, len(self.hash) - n + 1))
        first = first[self.text[first] == self.text[first + n - 1]]
        return run_hashes(self.hash, first, first + n), first


def find_words(texts: Sequence[str | None], split_marks: bool = False) -> Words:
    """All words of ``texts``; a null text has none.

    With ``split_marks``, runs of ASCII punctuation are words of their own.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), dtype=np.uint8)
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    if split_marks:
        kind = np.concatenate(([0], np.where(_MARK[data], 2, ~_SPACE[data]), [0]))
        edges = np.flatnonzero(kind[1:] != kind[:-1])
        start, end = edges[:-1], edges[1:]
        start, end = start[kind[start + 1] > 0], end[kind[start + 1] > 0]
    else:
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[0::2], edges[1::2]
    text_end = np.cumsum([len(e) + 1 for e in encoded])
    return Words(run_hashes(data, start, end), np.searchsorted(text_end, start, side="right"), start, end, data,
                 len(encoded))


def slices(texts: Sequence[str | None], limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of ``texts`` of about ``limit`` characters, so that arrays over them stay small."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= limit:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))

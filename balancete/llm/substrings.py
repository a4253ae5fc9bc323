"""Remove passages that an earlier document already holds, found with prefix-partitioned suffix trees.

Every word of every text starts a suffix.  A few counting passes choose
prefixes of one or more words, longer where many suffixes share them, so that
the suffixes below each prefix fit in one task's memory.  Each task then builds
the subtree of its prefix.  Only the nodes ``window`` words deep matter, so a
subtree is kept as the sorted array of its paths down to that depth: equal
neighbours are the leaves below one deep node, that is, one repeated passage.

A passage that very many documents share cannot be split by longer prefixes.
Each task that reads documents therefore sends only the smallest document of a
path and settles the others itself, so a group holds a path at most once per
block of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.words import find_words, slices

_FANOUT_BITS = 12
_FANOUT = 1 << _FANOUT_BITS
_BLOCKS = 4  # blocks of documents for each group of suffixes, in which repeats travel back
_OPEN = -1  # a prefix whose size is not known yet


def _pack(values: np.ndarray) -> bytes:
    """Compress 8-byte numbers by planes of equal byte position, which suits sorted values."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _place(trie: np.ndarray, words: np.ndarray, first: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow each suffix down the prefix trie; returns its last slot and the value there.

    A trie row has one slot per hashed next word: a group number, ``_OPEN``, or
    ``-2 - row`` for a prefix that goes on in another row.
    """
    bucket = (words >> np.uint64(64 - _FANOUT_BITS)).astype(np.int64)
    slot = bucket[first]
    value = trie[slot]
    for level in range(1, depth):
        deeper = np.flatnonzero(value < _OPEN)
        if not len(deeper):
            break
        slot[deeper] = (-2 - value[deeper]) * _FANOUT + bucket[first[deeper] + level]
        value[deeper] = trie[slot[deeper]]
    return slot, value


def _count_prefixes(batches: Iterator[pd.DataFrame], trie: np.ndarray, window: int) -> Iterator[pd.DataFrame]:
    counts = np.zeros(len(trie), dtype=np.int64)
    for batch in batches:
        for part in slices(batch["text"].tolist()):
            words = find_words(batch["text"].iloc[part].tolist())
            _, first = words.ngrams(window)
            slot, value = _place(trie, words.hash, first, window)
            counts += np.bincount(slot[value == _OPEN], minlength=len(trie))
    slot = np.flatnonzero(counts)
    yield pd.DataFrame({"slot": slot, "n": counts[slot]})


def choose_prefixes(texts: DataFrame, window: int, group_size: int) -> tuple[np.ndarray, int]:
    """Prefix trie whose groups hold about ``group_size`` suffixes each, and the number of groups.

    Counts cover all texts.  The driver sees one number for each prefix that is
    still open, never suffixes or documents.
    """
    trie = np.full(_FANOUT, _OPEN, dtype=np.int64)
    groups, room = 0, 0
    for level in range(window):
        counted = texts.mapInPandas(partial(_count_prefixes, trie=trie, window=window), "slot long, n long")
        sizes = counted.groupBy("slot").agg(F.sum("n").alias("n")).toPandas().sort_values("slot")
        count = np.zeros(len(trie), dtype=np.int64)
        count[sizes["slot"].to_numpy()] = sizes["n"].to_numpy()
        rows = len(trie) // _FANOUT
        for slot in np.flatnonzero(trie == _OPEN):
            if count[slot] > group_size and level < window - 1:
                trie[slot] = -2 - rows
                rows += 1
                continue
            if count[slot] > room:
                groups, room = groups + 1, group_size
            trie[slot] = max(0, groups - 1)
            room -= count[slot]
        grown = np.full(rows * _FANOUT - len(trie), _OPEN, dtype=np.int64)
        if not len(grown):
            break
        trie = np.concatenate([trie, grown])
    return trie, max(1, groups)


def _split(path: np.ndarray, doc: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """One row of packed suffixes for each value of ``key``, and those values."""
    order = np.argsort(key, kind="stable")
    path, doc, key = path[order], doc[order], key[order]
    at = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, dtype=np.int64)
    rows = [(_pack(p), _pack(d)) for p, d in zip(np.split(path, at[1:]), np.split(doc, at[1:]), strict=True)]
    return key[at], pd.DataFrame(rows[: len(at)], columns=["paths", "docs"])


def _joined(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The paths and documents of packed rows."""
    return (np.concatenate([_unpack(x, np.uint64) for x in rows["paths"]]),
            np.concatenate([_unpack(x, np.int64) for x in rows["docs"]]))


def _settle(path: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by path and document and mark those whose path an earlier document has."""
    order = np.lexsort((doc, path))
    path, doc = path[order], doc[order]
    new = np.concatenate(([True], path[1:] != path[:-1])) if len(path) else np.zeros(0, dtype=bool)
    smallest = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    return order, doc > smallest


def _suffixes(batches: Iterator[pd.DataFrame], trie: np.ndarray, groups: int, window: int,
              block_size: int) -> Iterator[pd.DataFrame]:
    """Packed suffixes for each group, and the repeats that this task can settle, by block of documents."""
    held: list[tuple[np.ndarray, ...]] = []

    def flush() -> Iterator[pd.DataFrame]:
        path, doc, group = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        order, repeated = _settle(path, doc)
        path, doc, group = path[order], doc[order], group[order]
        block, rows = _split(path[repeated], doc[repeated], doc[repeated] % (_BLOCKS * groups))
        yield rows.assign(part=block % groups, block=block)
        first = ~repeated & np.concatenate(([True], path[1:] != path[:-1]))
        group, rows = _split(path[first], doc[first], group[first])
        yield rows.assign(part=group, block=-1)

    for batch in batches:
        for part in slices(batch["text"].tolist()):
            words = find_words(batch["text"].iloc[part].tolist())
            path, first = words.ngrams(window)
            if len(path):
                _, group = _place(trie, words.hash, first, window)
                held.append((path, batch["id"].iloc[part].to_numpy(np.int64)[words.text[first]], group))
            if sum(len(x[0]) for x in held) >= block_size:
                yield from flush()
    if held:
        yield from flush()


def _repeats(rows: pd.DataFrame, groups: int) -> pd.DataFrame:
    """Documents below the deep nodes of one subtree, but for the smallest of each node, by block."""
    settled, suffixes = rows[rows["block"] >= 0], rows[rows["block"] < 0]
    if len(suffixes):
        path, doc = _joined(suffixes)
        order, repeated = _settle(path, doc)
        path, doc = path[order][repeated], doc[order][repeated]
        block, found = _split(path, doc, doc % (_BLOCKS * groups))
        settled = pd.concat([settled, found.assign(block=block)])
    return settled[["block", "paths", "docs"]]


def _by_document(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each document of a block, with all its repeated paths."""
    path, doc = _joined(rows)
    order = np.argsort(doc, kind="stable")
    path, doc = path[order], doc[order]
    at = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))
    return pd.DataFrame({"doc": doc[at], "repeats": [p.tobytes() for p in np.split(path, at[1:])]})


def _cut(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, out = batch["text"].tolist(), []
        for part in slices(texts):
            words = find_words(texts[part])
            path, first = words.ngrams(window)
            bounds, starts = words.bounds(), np.searchsorted(words.text[first], np.arange(words.texts + 1))
            for i, repeats in enumerate(batch["repeats"].iloc[part]):
                kept = (texts[part.start + i] or "").encode("utf-8").split()
                n = len(kept)
                if repeats is not None:
                    mine = slice(starts[i], starts[i + 1])
                    hit = first[mine][np.isin(path[mine], np.frombuffer(repeats, dtype=np.uint64))] - bounds[i]
                    cover = np.cumsum(np.bincount(hit, minlength=n + 1) - np.bincount(hit + window, minlength=n + 1)[: n + 1])
                    kept = [w for w, c in zip(kept, cover, strict=False) if not c]
                out.append((n, n - len(kept), b" ".join(kept).decode("utf-8")))
        yield pd.concat([batch[["id"]].reset_index(drop=True),
                         pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])], axis=1)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                             group_size: int = 2_000_000) -> DataFrame:
    """Cut every passage of ``window`` or more words that also stands in a document with a smaller id.

    Returns, for each row of ``docs``, its id, ``n_words``, ``n_removed`` and
    ``kept``: the words that stay, joined by one space.  Which words go is
    judged on the texts as given, not on what is left of earlier documents.
    Null and empty texts have no words.  Rows that share an id count as one
    document.  Rows without an id keep all their words and remove none
    elsewhere.  Passages are compared by 64-bit hashes of their words.
    ``group_size`` bounds the suffixes that one task holds.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = texts.where(F.col("id").isNotNull())
    trie, groups = choose_prefixes(known, window, group_size)
    suffixes = known.mapInPandas(
        partial(_suffixes, trie=trie, groups=groups, window=window, block_size=group_size),
        "paths binary, docs binary, part long, block long")
    repeats = (suffixes.groupBy("part").applyInPandas(partial(_repeats, groups=groups),
                                                      "block long, paths binary, docs binary")
               .groupBy("block").applyInPandas(_by_document, "doc long, repeats binary"))
    return (texts.join(repeats, F.col("id") == F.col("doc"), "left").select("id", "text", "repeats")
            .mapInPandas(partial(_cut, window=window), "id long, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", id_col))


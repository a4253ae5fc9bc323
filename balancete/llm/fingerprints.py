"""Order-independent document fingerprints that can be added and subtracted.

A document is the multiset of its paragraphs (lines that are not empty).  Each
paragraph is hashed to a wide vector, and the fingerprint is the sum of the
vectors, lane by lane modulo a power of two.  So the order of paragraphs does
not matter, and a paragraph is inserted or deleted by adding or subtracting its
vector, without the rest of the text.

A vector has two kinds of lanes.  Exact lanes are uniform 64-bit numbers of the
whole paragraph: two different multisets practically never share their sums.
Likeness lanes add +1 or -1 for each pair of neighbouring words, so that the
angle between two sums tells how much of the wording is shared.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.words import find_words, mix, run_hashes, slices

EXACT_LANES = 8
LIKENESS_LANES = 128
_STEP = np.uint64(0xD1342543DE82EF95)


def _lane_hashes(h: np.ndarray, lanes: int) -> np.ndarray:
    """``lanes`` independent 64-bit numbers for each hash."""
    return mix(h[:, None] + _STEP * np.arange(1, lanes + 1, dtype=np.uint64))


def _sum_by(values: np.ndarray, owner: np.ndarray, owners: int, kind: type) -> np.ndarray:
    out = np.zeros((owners, values.shape[1]), dtype=kind)
    if len(owner):
        at = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        out[owner[at]] = np.add.reduceat(values, at, axis=0, dtype=kind)
    return out


def fingerprint(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Exact lanes (modulo 2**64) and likeness lanes (modulo 2**32) of each text; zeros for null or empty."""
    exact, alike = [np.zeros((0, EXACT_LANES), np.uint64)], [np.zeros((0, LIKENESS_LANES), np.int32)]
    for part in slices(texts, 1 << 18):
        words = find_words(texts[part])
        line_end = np.flatnonzero(words.data == 10)
        line_start = np.concatenate(([0], line_end[:-1] + 1)).astype(np.int64)[: len(line_end)]
        ends = np.cumsum([len((t or "").encode("utf-8", "surrogatepass")) + 1 for t in texts[part]])
        full = line_end > line_start
        owner = np.searchsorted(ends, line_start[full], side="right")
        exact.append(_sum_by(_lane_hashes(run_hashes(words.data, line_start[full], line_end[full]), EXACT_LANES),
                             owner, words.texts, np.uint64))
        line = np.searchsorted(line_end, words.start)
        before = np.zeros_like(words.hash)
        same = np.flatnonzero(line[1:] == line[:-1]) + 1
        before[same] = words.hash[same - 1]
        pairs = _lane_hashes(words.hash + before * _STEP, LIKENESS_LANES // 64)
        ones = _sum_by(np.unpackbits(pairs.view(np.uint8), axis=1), words.text, words.texts, np.int32)
        alike.append(2 * ones - np.diff(words.bounds())[:, None].astype(np.int32))
    return np.concatenate(exact), np.concatenate(alike)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine between rows of likeness lanes, 0 at least; 1 where both are all zero."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    size = np.sqrt((a * a).sum(1) * (b * b).sum(1))
    both = ~a.any(1) & ~b.any(1)
    return np.where(both, 1.0, np.clip((a * b).sum(1) / np.where(size > 0, size, 1), 0, 1))


def encode(exact: np.ndarray, alike: np.ndarray) -> list[str]:
    """One text for each fingerprint, from which both kinds of lanes can be read back."""
    return [base64.b64encode(e.tobytes() + a.tobytes()).decode("ascii") for e, a in zip(exact, alike, strict=True)]


def decode(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The lanes of an encoded fingerprint."""
    data = base64.b64decode(text)
    return np.frombuffer(data, np.uint64, EXACT_LANES), np.frombuffer(data, np.int32, LIKENESS_LANES, 8 * EXACT_LANES)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the encoded fingerprint of each row; null and empty texts have the fingerprint of no paragraphs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "fingerprint": encode(*fingerprint(batch["text"].tolist()))})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInPandas(run, "id long, fingerprint string").withColumnRenamed("id", id_col)


def _with_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprint a stream of neighbouring documents; the last one waits for the batch with its successor."""
    held = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        held, texts = batch.iloc[-1:], ["" if t is None else t for t in batch["text"]]
        for part in slices(texts, 1 << 20):
            rows = range(part.start, min(part.stop, len(texts) - 1))
            if not rows:
                continue
            here = texts[rows.start:rows.stop + 1]
            edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(here[:-1], here[1:], strict=True)]
            exact, alike = fingerprint(here)
            new_exact, new_alike = fingerprint(edited)
            out = pd.DataFrame({
                "id": batch["id"].iloc[rows], "n_chars": [len(t) for t in here[:-1]], "edited": edited,
                "fingerprint": encode(exact[:-1], alike[:-1]), "edited_fingerprint": encode(new_exact, new_alike),
                "near_edited": likeness(alike[:-1], new_alike), "near_next": likeness(alike[:-1], alike[1:]),
            })
            yield out[~batch["copy"].iloc[rows].to_numpy()]


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document before and after an edit that puts in text of its neighbour.

    The neighbour is the next document in descending order of id, and the first
    one for the last; rows that share an id follow in order of text, and rows
    without an id come last.  The edit replaces the last half of the characters
    (rounded down) by as many, or all, of the first characters of the neighbour.
    Null texts count as empty.

    Returns id, ``n_chars``, ``edited`` text, both fingerprints, and how like
    the document is to its edited text and to its neighbour, from 0 to 1.

    Rows are dealt into ranges of ids, each with a copy of the row that follows
    it, so neighbours meet without one global sort task.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    key = F.coalesce("id", F.lit(-(1 << 63)))
    edges = np.unique(texts.select(key.cast("double").alias("k"))
                      .approxQuantile("k", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges)))

    @F.pandas_udf("long")
    def range_of(k: pd.Series) -> pd.Series:
        return pd.Series(len(edges) - np.searchsorted(edges, k.to_numpy(np.float64)))

    dealt = texts.withColumn("key", key).withColumn("range", range_of("key"))
    heads = dealt.select("range", "key").groupBy("range").agg(F.max("key").alias("head")).orderBy("range").collect()
    before = {heads[i]["head"]: heads[i - 1]["range"] for i in range(len(heads))}
    if not before:
        copies = F.array(F.col("range"))
    else:
        head_of = F.create_map(*[F.lit(x).cast("long") for pair in before.items() for x in pair])
        copies = F.array_compact(F.array(F.col("range"), F.when(F.col("key").isin(list(before)), head_of[F.col("key")])))
    return (
        dealt.select("id", "text", "key", F.posexplode(copies).alias("copy", "range"))
        .withColumn("copy", F.col("copy") > 0)
        .repartition(ranges, "range")
        .sortWithinPartitions("range", "copy", F.desc("key"), "text")
        .select("id", "text", "copy")
        .mapInPandas(_with_edits, "id long, n_chars long, edited string, fingerprint string, edited_fingerprint string,"
                                  " near_edited double, near_next double")
        .withColumnRenamed("id", id_col)
    )

"""Join documents whose sets of word n-grams overlap, with MinHash banding.

The MinHash signature of a set is cut into bands; sets that agree in a whole
band meet.  Band and row counts follow from the recall wanted at the threshold.
Sets that meet, directly or through others, form a candidate group, and all
pairs of a group are verified on the full n-gram sets.  Large groups are cut
into blocks, and each task compares two blocks, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.groups import LINKS, connected_components, count_links
from balancete.llm.storage import stored
from balancete.llm.words import find_words, mix, run_hashes, slices

_STEP = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, recall: float, rows: int = 5) -> tuple[int, int]:
    """Bands, and rows in each, that find a pair of this similarity with at least this probability."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows))), rows


def ngram_sets(texts: list[str | None], n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of texts: where each text's distinct n-grams begin (and the end), and their sorted hashes.

    A text of fewer than ``n`` words has one n-gram, all its words; a text without words has none.
    """
    for part in slices(texts):
        words = find_words(texts[part])
        gram, first = words.ngrams(n)
        bounds = words.bounds()
        short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < n))
        gram = np.concatenate([gram, run_hashes(words.hash, bounds[short], bounds[short + 1])])
        owner = np.concatenate([words.text[first], short])
        order = np.lexsort((gram, owner))
        gram, owner = gram[order], owner[order]
        new = np.ones(len(gram), dtype=bool)
        new[1:] = (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])
        yield np.searchsorted(owner[new], np.arange(words.texts + 1)), gram[new]


def _sign(batches: Iterator[pd.DataFrame], n: int, bands: int, rows: int) -> Iterator[pd.DataFrame]:
    """Identity of each document's n-gram set, and one hash for each band of its signature."""
    for batch in batches:
        kept, at = [], 0
        for bounds, gram in ngram_sets(batch["text"].tolist(), n):
            full = np.flatnonzero(np.diff(bounds))
            starts = bounds[full]
            if len(full):
                signature = np.stack([np.minimum.reduceat(mix(gram ^ (_STEP * np.uint64(k + 1))), starts)
                                      for k in range(bands * rows)], axis=1)
                flat = signature.reshape(-1)
                ends = np.arange(rows, flat.size + 1, rows)
                band = run_hashes(flat, ends - rows, ends).reshape(len(full), bands)
                band = mix(band + _STEP * np.arange(bands, dtype=np.uint64))
                kept.append(pd.DataFrame({
                    "id": batch["id"].to_numpy()[at + full], "same": np.add.reduceat(mix(gram), starts).view(np.int64),
                    "bands": list(band.view(np.int64))}))
            at += len(bounds) - 1
        if kept:
            yield pd.concat(kept)


def _sets(batches: Iterator[pd.DataFrame], n: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        grams = []
        for bounds, gram in ngram_sets(batch["text"].tolist(), n):
            grams += [gram[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield batch.drop(columns="text").assign(grams=grams)


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of n-grams that each left set shares with each right set."""
    gram = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in [*left, *right]])
    is_left = owner < len(left)
    _, column = np.unique(gram, return_inverse=True)
    shared = (np.bincount(column[is_left], minlength=column.max(initial=0) + 1) > 0) & \
             (np.bincount(column[~is_left], minlength=column.max(initial=0) + 1) > 0)
    place, keep = np.cumsum(shared) - 1, shared[column]
    column, owner = place[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(column, [at, at + 4096]))
        table = np.zeros((len(left) + len(right), 4096), dtype=np.float32)
        table[owner[part], column[part] - at] = 1
        out += table[: len(left)] @ table[len(left):].T
    return out


def _verify(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between two blocks of one candidate group."""
    same = rows["first"].iloc[0] == rows["second"].iloc[0]
    a = rows[rows["block"] == rows["first"]]
    b = a if same else rows[rows["block"] == rows["second"]]
    sets = [[np.frombuffer(g, dtype=np.uint64) for g in x["grams"]] for x in (a, b)]
    common = _overlaps(*sets)
    size = [np.array([len(g) for g in s], dtype=np.float64) for s in sets]
    linked = common >= similarity * (size[0][:, None] + size[1] - common) - 1e-9
    if same:
        np.fill_diagonal(linked, False)
    return count_links(a["id"], b["id"], linked, a["copies"].to_numpy(), b["copies"].to_numpy(), same)


def ngram_jaccard_join(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999, id_col: str = "doc_id",
                       text_col: str = "text", block_rows: int = 600) -> DataFrame:
    """Link documents whose sets of ``n``-word sequences have a Jaccard similarity of ``similarity`` or more.

    Returns one row for each distinct id: ``group_id``, the smallest id that
    links lead to (its own without links), and ``n_links``, the number of other
    documents it is directly linked to, copies included.  Texts without words
    link with nothing.  Rows that share an id need the same text; rows without
    an id are left out.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    signed = stored(texts.mapInPandas(partial(_sign, n=n, bands=bands, rows=rows), "id long, same long, bands array<long>"), "signatures")
    members = signed.select("id", "same").distinct()
    classes = stored(signed.groupBy("same").agg(F.min("id").alias("rep"), F.count_distinct("id").alias("copies"),
                                                F.any_value("bands").alias("bands")), "classes")
    met = classes.select("rep", F.explode("bands").alias("band"))
    heads = met.groupBy("band").agg(F.min("rep").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = connected_components(met.join(heads, "band").select(F.col("rep").alias("a"), F.col("head").alias("b")))
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    candidates = (
        groups.join(sizes, "component").join(classes.select(F.col("rep").alias("id"), "copies"), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    # each block meets every block of its group once, itself included
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least("block", other).alias("first"), F.greatest("block", other).alias("second")))
    links = stored(
        texts.join(candidates, "id").dropDuplicates(["id"])
        .mapInPandas(partial(_sets, n=n), "id long, component long, blocks int, copies long, block int, grams binary")
        .withColumn("pair", F.explode(pairs)).select("id", "component", "copies", "block", "grams", "pair.first", "pair.second")
        .groupBy("component", "first", "second").applyInPandas(lambda x: _verify(x, similarity), LINKS), "links")
    linked = (classes.select(F.col("rep").alias("id"), "same", "copies")
              .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b"))), "id", "left")
              .select("same", F.coalesce("component", "id").alias("group_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (texts.select("id").distinct().join(members.join(linked, "same"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("group_id", "id").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))

"""Score documents for quality with random-indexing word vectors and a small network.

Random indexing gives each word a sparse random index vector.  The vector of a
word is the sum of the index vectors of its neighbours over the whole corpus,
so words used alike get similar vectors.  Words share a fixed number of rows by
hash, which keeps the table the same size for any corpus.  A document is the
mean of its word vectors plus its length and its share of distinct words.  A
two-layer network turns that into a probability, and a temperature fitted on
rows set aside makes the probabilities match how often they come true.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.samples import labelled_sample
from balancete.llm.words import find_words, slices

_ROW_BITS, _DIMS, _CHUNKS = 14, 64, 16


def _row(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - _ROW_BITS)).astype(np.int64)


def _count_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of neighbours' index vectors over one task's texts, in a few pieces."""
    table = np.zeros((1 << _ROW_BITS) * _DIMS, dtype=np.int64)
    for batch in batches:
        texts = batch["text"].tolist()
        for part in slices(texts):
            words = find_words(texts[part], split_marks=True)
            next_ = np.flatnonzero(words.text[1:] == words.text[:-1])
            for here, there in ((next_, next_ + 1), (next_ + 1, next_)):
                row, other = _row(words.hash[here]) * _DIMS, words.hash[there]
                for shift in (0, 7):  # two entries of +1 or -1 in each index vector
                    bits = ((other >> np.uint64(shift)) & np.uint64(127)).astype(np.int64)
                    np.add.at(table, row + (bits >> 1), 1 - 2 * (bits & 1))
    yield pd.DataFrame({"chunk": range(_CHUNKS), "sums": [x.tobytes() for x in np.split(table, _CHUNKS)]})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, chunk = 0, 0
    for batch in batches:
        chunk = batch["chunk"][0].as_py()
        for sums in batch["sums"]:
            total = total + np.frombuffer(sums.as_py(), dtype=np.int64)
    yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int64()), "sums": pa.array([total.tobytes()], pa.binary())})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all word rows, from the neighbours of every word of every text."""
    sums = (texts.mapInPandas(_count_contexts, "chunk long, sums binary")
            .groupBy("chunk").applyInArrow(_add_up, "chunk long, sums binary").collect())
    table = np.zeros((_CHUNKS, (1 << _ROW_BITS) // _CHUNKS, _DIMS))
    for r in sums:
        table[r["chunk"]] = np.frombuffer(r["sums"], dtype=np.int64).reshape(-1, _DIMS)
    table = table.reshape(-1, _DIMS)
    size = np.linalg.norm(table, axis=1, keepdims=True)
    return (table / np.where(size > 0, size, 1)).astype(np.float32)


def pool(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, log length and share of distinct words of each text; zeros where there are no words."""
    out = np.zeros((len(texts), _DIMS + 2), dtype=np.float32)
    for part in slices(texts, 1 << 18):
        words = find_words(texts[part], split_marks=True)
        if not len(words.hash):
            continue
        row = _row(words.hash)
        owner, at, n = np.unique(words.text, return_index=True, return_counts=True)
        distinct = np.bincount(np.unique(words.text * (1 << _ROW_BITS) + row) >> _ROW_BITS, minlength=words.texts)
        mine = out[part]
        mine[owner, :_DIMS] = np.add.reduceat(vectors[row], at, axis=0) / n[:, None]
        mine[owner, _DIMS] = np.log1p(n)
        mine[owner, _DIMS + 1] = distinct[owner] / n
    return out


@dataclass
class Network:
    """Two layers over standardised inputs, and the temperature that divides the last sum."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return (np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2)[:, 0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 5) -> Network:
    """Train on four fifths of the rows with Adam, then fit the temperature on the rest.

    Without rows of both labels the result is the share of label 1, or one half without rows.
    """
    rng = np.random.default_rng(seed)
    dims = x.shape[1]
    net = Network(x.mean(0) if len(x) else np.zeros(dims), np.ones(dims), rng.normal(0, dims ** -0.5, (dims, hidden)),
                  np.zeros(hidden), np.zeros((hidden, 1)), np.zeros(1))
    if len(np.unique(y)) < 2:
        net.b2[0] = 0 if not len(y) else np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        return net
    net.scale = x.std(0) + 1e-3
    order = rng.permutation(len(x))
    aside, train = order[: len(x) // 5], order[len(x) // 5:]
    weights = [net.w1, net.b1, net.w2, net.b2]
    m, v, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        rng.shuffle(train)
        for at in range(0, len(train), 128):
            rows = train[at:at + 128]
            z = (x[rows] - net.mean) / net.scale
            h = np.tanh(z @ net.w1 + net.b1)
            p = 1 / (1 + np.exp(-np.clip(h @ net.w2 + net.b2, -30, 30)))
            d = (p - y[rows, None]) / len(rows)
            dh = (d @ net.w2.T) * (1 - h * h)
            step += 1
            for i, g in enumerate([z.T @ dh + 1e-4 * net.w1, dh.sum(0), h.T @ d + 1e-4 * net.w2, d.sum(0)]):
                m[i] = 0.9 * m[i] + 0.1 * g
                v[i] = 0.999 * v[i] + 0.001 * g * g
                weights[i] -= 0.003 * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
    if len(aside):
        logits, sign = net.logits(x[aside]), 2 * y[aside] - 1
        tried = np.geomspace(0.25, 8, 60)
        net.temperature = float(tried[np.argmin([np.logaddexp(0, -sign * logits / t).mean() for t in tried])])
    return net


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", max_labelled: int = 20_000) -> DataFrame:
    """The id and a ``score`` from 0 to 1 of each row: how likely its label is 1.

    Word vectors come from all texts.  The network is fitted on at most
    ``max_labelled`` documents of ``labels`` (id and 0 or 1).  Null and empty
    texts are scored as texts without words; repeated rows get equal scores.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    vectors = word_vectors(texts)

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"],
                                "x": [x.tobytes() for x in pool(batch["text"].tolist(), vectors)]})

    sample = (labelled_sample(docs, labels, label_col, id_col, text_col, max_labelled)
              .mapInPandas(pooled, "id long, label int, x binary").toPandas().sort_values(["id", "x"]))
    x = np.frombuffer(b"".join(sample["x"]), dtype=np.float32).reshape(-1, _DIMS + 2)
    net = fit_network(x, sample["label"].to_numpy(dtype=float))
    return (texts.mapInPandas(partial(_score, vectors=vectors, net=net), "id long, score double")
            .withColumnRenamed("id", id_col))


def _score(batches: Iterator[pd.DataFrame], vectors: np.ndarray, net: Network) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "score": net.probability(pool(batch["text"].tolist(), vectors))})

"""Grade how toxic documents are with cumulative-link ordinal regression.

A document is the set of its lower-case words and of their first letters, which
catches inflected forms.  One weight per feature is shared by all grades, and
ordered thresholds cut the weighted sum into grades.  The result is the
expected grade, a number that grows with severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm.samples import labelled_sample
from balancete.llm.words import find_words, run_hashes, slices

_BITS, _STEM = 20, 5


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of each distinct feature, in order of text."""
    keys = [np.zeros(0, dtype=np.int64)]
    for part in slices(texts):
        words = find_words([(t or "").lower() for t in texts[part]], split_marks=True)
        long = np.flatnonzero(words.end - words.start > _STEM)
        stems = ~run_hashes(words.data, words.start[long], words.start[long] + _STEM)
        number = (np.concatenate([words.hash, stems]) >> np.uint64(64 - _BITS)).astype(np.int64)
        keys.append(np.unique((np.concatenate([words.text, words.text[long]]) + part.start) << _BITS | number))
    key = np.concatenate(keys)
    return key >> _BITS, key & ((1 << _BITS) - 1)


@dataclass
class OrdinalModel:
    """Weight of each feature number, and rising thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, owner: np.ndarray, feature: np.ndarray, texts: int) -> np.ndarray:
        """Probability that each text is above each threshold."""
        total = np.bincount(owner, weights=self.weights[feature], minlength=texts)
        return 1 / (1 + np.exp(-np.clip(total[:, None] - self.thresholds, -30, 30)))


def _surplus(owner: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Standard deviations by which toxic texts hold each feature more often than all texts."""
    all_, own = (np.bincount(f, minlength=1 << _BITS) for f in (feature, feature[toxic[owner]]))
    share = toxic.mean() if len(toxic) else 0.0
    return (own - all_ * share) / np.sqrt(all_ * share * (1 - share) + 1)


def grade_labels(owner: np.ndarray, feature: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades for yes-or-no labels: 0 clean, 1 toxic, 2 toxic with more typical features than the median of such texts."""
    typical = _surplus(owner, feature, toxic) > 8
    hits = np.bincount(owner, weights=typical[feature], minlength=len(toxic))
    return toxic * (1 + (hits > np.median(hits[toxic]))) if toxic.any() else toxic * 0


def fit_ordinal(owner: np.ndarray, feature: np.ndarray, grade: np.ndarray, max_features: int = 4000,
                steps: int = 400) -> OrdinalModel:
    """Fit weights and thresholds by Adam on the mean loss over all thresholds.

    Only the ``max_features`` features that differ most between clean and other
    texts get a weight.  Without texts of two grades everything is grade 0.
    """
    weights, grades = np.zeros(1 << _BITS), int(grade.max(initial=0))
    if len(np.unique(grade)) < 2:
        return OrdinalModel(weights, np.array([30.0]))
    surplus = np.abs(_surplus(owner, feature, grade > 0))
    chosen = np.sort(np.argsort(-surplus, kind="stable")[:max_features])
    keep = np.isin(feature, chosen)
    owner, column = owner[keep], np.searchsorted(chosen, feature[keep])
    above = grade[:, None] > np.arange(grades)
    share = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    x = np.concatenate([np.zeros(len(chosen)), np.log((1 - share) / share)])
    m, v = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        total = np.bincount(owner, weights=x[column], minlength=len(grade))
        error = 1 / (1 + np.exp(-np.clip(total[:, None] - x[len(chosen):], -30, 30))) - above
        slope = np.bincount(column, weights=error.sum(1)[owner], minlength=len(chosen))
        g = np.concatenate([slope, -error.sum(0)]) / len(grade) + 1e-5 * np.concatenate([x[: len(chosen)], np.zeros(grades)])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        x -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    weights[chosen] = x[: len(chosen)]
    return OrdinalModel(weights, np.sort(x[len(chosen):]))


def _collect_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        owner, feature = features(batch["text"].tolist())
        at = np.searchsorted(owner, np.arange(1, len(batch)))
        yield batch[["id", "label"]].assign(features=[f.astype(np.int32).tobytes() for f in np.split(feature, at)])


def _grade(batches: Iterator[pd.DataFrame], model: OrdinalModel) -> Iterator[pd.DataFrame]:
    for batch in batches:
        above = model.above(*features(batch["text"].tolist()), len(batch))
        yield pd.DataFrame({"id": batch["id"], "severity": above.sum(1), "toxic": above[:, 0] >= 0.5})


def score_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", max_labelled: int = 20_000) -> DataFrame:
    """The id, expected ``severity`` (0 clean, 1 toxic, 2 severe) and ``toxic``: whether grade 1 or more is likelier.

    ``labels`` holds ids with 0 or 1, or with grades from 0 on, which are then
    used as they are.  The model is fitted on at most ``max_labelled`` of them
    and scores every row.  Null and empty texts have no features and so the
    severity of a text without any sign.
    """
    sample = (labelled_sample(docs, labels, label_col, id_col, text_col, max_labelled)
              .mapInPandas(_collect_features, "id long, label int, features binary").toPandas()
              .sort_values(["id", "features"]))
    owner = np.repeat(np.arange(len(sample)), [len(f) // 4 for f in sample["features"]])
    feature = np.frombuffer(b"".join(sample["features"]), dtype=np.int32).astype(np.int64)
    grade = np.clip(sample["label"].to_numpy(dtype=np.int64), 0, None)
    if grade.max(initial=0) <= 1:
        grade = grade_labels(owner, feature, grade > 0)
    model = fit_ordinal(owner, feature, grade)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return (texts.mapInPandas(partial(_grade, model=model), "id long, severity double, toxic boolean")
            .withColumnRenamed("id", id_col))

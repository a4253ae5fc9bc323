"""Bounded samples of labelled documents for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str,
                    max_rows: int) -> DataFrame:
    """``id``, ``text`` and ``label`` of at most ``max_rows`` labelled documents, chosen by a hash of the id.

    Null labels and ids are left out.  Of an id labelled more than once, the largest label counts.
    """
    known = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
             .dropna().groupBy("id").agg(F.max("label").alias("label")))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "id")

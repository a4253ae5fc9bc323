"""How far each document number has come on its way from a probe to loaded lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions import doc_id_from_url
from balancete.schemas import LINE_COLUMNS

STAGES = ["probed", "found", "header_valid", "registered", "pages_landed"]


def _line_hash(seed: int) -> Column:
    # hashes skip nulls, so the columns that are null are hashed as well
    return F.xxhash64(F.lit(seed), *LINE_COLUMNS, *[F.isnull(c) for c in LINE_COLUMNS])


def document_progress(probes: DataFrame, pages: DataFrame, headers: DataFrame, filings: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per document id that any table knows: whether it passed each stage, and its distinct loaded lines.

    ``headers`` are the register rows that the header pages among ``pages`` give.
    Every table adds what it knows of a document, and one aggregation brings it
    together, so no table is joined.  Equal lines are told by two 64-bit hashes,
    which travel instead of the lines.  Urls without a document id are left out.
    """
    from_url = doc_id_from_url(F.col("url")).alias("doc_id")
    yes = F.lit(True)
    distinct = lines.select(from_url, _line_hash(1).alias("a"), _line_hash(2).alias("b")).distinct()
    known = [
        probes.select("doc_id", yes.alias("probed"), "found"),
        pages.select(from_url, F.col("kind").isin("capital", "statement").alias("pages_landed")),
        headers.select("doc_id", yes.alias("header_valid")),
        filings.select("doc_id", yes.alias("registered")),
        distinct.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_lines")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), known).where(F.col("doc_id").isNotNull())
    return rows.groupBy("doc_id").agg(
        *[F.coalesce(F.bool_or(stage), F.lit(False)).alias(stage) for stage in STAGES],
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_lines"))

"""Sector hierarchy drill-down: sector, subsector, segment, company.

Lists carry a 1-based ``pos`` in ascending binary string order, computed with a
range-partitioned global ranking rather than a single-partition window.  Text
is compared exactly as stored: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import hierarchy_path
from balancete.operators.common import ranked_output

DEFAULT_SECTOR = "Utilidade Pública"
DEFAULT_SUBSECTOR = "Energia Elétrica"
DEFAULT_SEGMENT = "Geração"
DEFAULT_COMPANY = "VASTARO"


def _sorted_distinct(df: DataFrame, column: str) -> DataFrame:
    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    return ranked_output(values, [column], [column])


def list_sectors(taxonomy: DataFrame) -> DataFrame:
    return _sorted_distinct(taxonomy, "sector")


def list_subsectors(taxonomy: DataFrame, sector: str = DEFAULT_SECTOR) -> DataFrame:
    return _sorted_distinct(taxonomy.where(F.col("sector") == F.lit(sector)), "subsector")


def list_segments(taxonomy: DataFrame, sector: str = DEFAULT_SECTOR, subsector: str = DEFAULT_SUBSECTOR) -> DataFrame:
    scoped = taxonomy.where((F.col("sector") == F.lit(sector)) & (F.col("subsector") == F.lit(subsector)))
    return _sorted_distinct(scoped, "segment")


def list_companies(taxonomy: DataFrame, sector: str = DEFAULT_SECTOR, subsector: str = DEFAULT_SUBSECTOR,
                   segment: str = DEFAULT_SEGMENT) -> DataFrame:
    scoped = taxonomy.where(
        (F.col("sector") == F.lit(sector)) & (F.col("subsector") == F.lit(subsector)) & (F.col("segment") == F.lit(segment))
    )
    return _sorted_distinct(scoped, "trading_name")


def list_other_companies(taxonomy: DataFrame, trading_name: str | None = DEFAULT_COMPANY) -> DataFrame:
    """Every trading name but the chosen one, across all sectors; None excludes nothing."""
    scoped = taxonomy if trading_name is None else taxonomy.where(F.col("trading_name") != F.lit(trading_name))
    return _sorted_distinct(scoped, "trading_name")


def count_companies(taxonomy: DataFrame) -> DataFrame:
    return taxonomy.agg(F.count_distinct("trading_name").alias("n"))


def hierarchy_labels(taxonomy: DataFrame) -> DataFrame:
    """One row per (sector, subsector, segment): its path label and its sorted trading names."""
    return (
        taxonomy.groupBy("sector", "subsector", "segment")
        .agg(F.array_join(F.array_sort(F.collect_set("trading_name")), ", ").alias("names"))
        .select(
            "sector", "subsector", "segment",
            hierarchy_path(F.col("sector"), F.col("subsector"), F.col("segment")).alias("path"),
            "names",
        )
    )


def _rank_sql(column: str, where: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {column}) AS pos, {column}
FROM (SELECT DISTINCT {column} FROM taxonomy WHERE {column} IS NOT NULL AND {where})
"""


LIST_SECTORS_SQL = _rank_sql("sector", "TRUE")
LIST_SUBSECTORS_SQL = _rank_sql("subsector", f"sector = '{DEFAULT_SECTOR}'")
LIST_SEGMENTS_SQL = _rank_sql("segment", f"sector = '{DEFAULT_SECTOR}' AND subsector = '{DEFAULT_SUBSECTOR}'")
LIST_COMPANIES_SQL = _rank_sql(
    "trading_name",
    f"sector = '{DEFAULT_SECTOR}' AND subsector = '{DEFAULT_SUBSECTOR}' AND segment = '{DEFAULT_SEGMENT}'",
)
LIST_OTHER_COMPANIES_SQL = _rank_sql("trading_name", f"trading_name <> '{DEFAULT_COMPANY}'")
COUNT_COMPANIES_SQL = "SELECT count(DISTINCT trading_name) AS n FROM taxonomy"
HIERARCHY_LABELS_SQL = """
SELECT sector, subsector, segment,
       CASE WHEN segment IS NULL THEN '' ELSE concat_ws(' - ', sector, subsector, segment) END AS path,
       array_to_string(list_sort(list_distinct(list(trading_name))), ', ') AS names
FROM taxonomy GROUP BY sector, subsector, segment
"""

"""Who controls which company, through any chain of other companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def company_control(holdings: DataFrame) -> DataFrame:
    """Every company that a holder controls, with the shares that it and its companies hold there.

    A holder controls a company if it and the companies it controls hold more than
    half of the shares.  Control grows round by round from the holder's own
    shares, so circles of companies add nothing by themselves.  A controlled
    company brings along all that it controls, which halves the length of chains
    in each round.  Rounds end when no pair is added; each is checkpointed, so the
    session needs a checkpoint folder.

    Exact repeats count once; other holdings of one holder in a company add up.
    """
    held = (holdings.distinct().where("shares >= 1").groupBy("holder_id", "regulator_code").agg(F.sum("shares").alias("held")).checkpoint())
    totals = held.groupBy("regulator_code").agg(F.sum("held").alias("total_shares"))
    own = held.select("holder_id", "regulator_code", "held", F.col("held").alias("own"))
    through = held.select(F.col("holder_id").alias("company"), "regulator_code", "held", F.lit(0).cast("bigint").alias("own"))
    controlled, pairs = None, 0
    while True:
        parts = own if controlled is None else own.union(
            controlled.select("holder_id", F.col("regulator_code").alias("company")).join(through, "company").select(*own.columns))
        sums = parts.groupBy("holder_id", "regulator_code").agg(F.sum("held").alias("shares"), F.sum("own").alias("own"))
        over_half = (sums.join(totals, "regulator_code").where("shares > total_shares - shares and holder_id <> regulator_code")
                     .select("holder_id", "regulator_code", "shares", "total_shares", (F.col("own") > F.col("total_shares") - F.col("own")).alias("direct"))
                     .checkpoint())
        steps = over_half.select("holder_id", "regulator_code")
        onward = steps.toDF("regulator_code", "further")
        chains = steps.join(onward, "regulator_code").where("holder_id <> further").select("holder_id", F.col("further").alias("regulator_code"))
        controlled = steps.union(chains).distinct().checkpoint()
        found = controlled.count()
        if found == pairs:
            return over_half
        pairs = found

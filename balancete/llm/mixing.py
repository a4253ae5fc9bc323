"""Mix sources to target sizes by entropy balancing.

Each document gets a rate: how often the mix should take it.  Among all rates
that give every source its target number of words, the ones closest to taking
each document once have the form exp(tilt of the source * size), cut off at a
greatest rate.  The tilts solve a convex dual problem, one number per source,
found by Newton steps that each sum over the whole table.  Rates are then
rounded to whole copies so that the words taken still meet the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
_BINS = 4096
_FLAT = 50.0  # tilts stay between plus and minus this


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key(source: str) -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def share_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_rate: float = 3.0) -> DataFrame:
    """Target of each source: the total size shared by weight.

    ``sizes`` has ``key`` and ``size``.  Sources in order of key take the
    weights in turn, the null source last.  A target stops at ``max_rate``
    times its source's size, and what is left over is shared by weight among
    the rest until no target is above.  Returns ``key``, ``source_size`` and
    ``target``, one row per source.
    """
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("key") == "", "key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = stored(totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_rate), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        is_full = F.col("weight") * level >= F.col("most")
        n, filled, rest = sources.agg(F.count_if(is_full), F.sum(F.when(is_full, F.col("most"))),
                                      F.sum(F.when(~is_full, F.col("weight")))).first()
        if n == full or not rest:
            break
        full, level = n, (total - (filled or 0)) / rest
    return sources.select("key", "source_size", F.least(F.col("weight") * level, "most").alias("target"))


def _rate(max_rate: float) -> Column:
    return F.least(F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(_FLAT))), F.lit(max_rate))


def solve_tilts(sizes: DataFrame, targets: DataFrame, max_rate: float = 3.0, tolerance: float = 1e-5,
                max_steps: int = 60) -> DataFrame:
    """``targets`` with the ``tilt`` and ``mean`` size of each source.

    Every step sums words and slopes over the documents of all sources at once.
    A Newton step that leaves the range known to hold the solution is replaced
    by halving that range.
    """
    counted = stored(sizes.where("size > 0").groupBy("key", "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    means = counted.groupBy("key").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    state = stored(targets.join(means, "key").select(
        "*", F.lit(0.0).alias("tilt"), F.lit(-_FLAT).alias("low"), F.lit(_FLAT).alias("high")), "tilts")
    for _ in range(max_steps):
        words, rate = F.col("n") * F.col("size"), _rate(max_rate)
        sums = counted.join(state.select("key", "tilt", "mean"), "key").groupBy("key").agg(
            F.sum(words * rate).alias("words"),
            F.sum(F.when(rate < max_rate, words * rate * F.col("size") / F.col("mean")).otherwise(0.0)).alias("slope"))
        off = F.col("words") - F.col("target")
        newton = F.col("tilt") - F.try_divide(off, F.col("slope"))
        moved = (
            state.join(sums, "key")
            .withColumn("high", F.when(off > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("low", F.when(off <= 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("far", (F.abs(off) > tolerance * F.col("target")) & (F.col("high") - F.col("low") > 1e-9))
            .withColumn("next", F.when((F.col("slope") > 0) & (newton > F.col("low")) & (newton < F.col("high")), newton)
                        .otherwise((F.col("low") + F.col("high")) / 2))
            # rounded, so that sums added in another order lead to the same tilts
            .withColumn("tilt", F.when(F.col("far"), F.round("next", 10)).otherwise(F.col("tilt")))
        )
        state = stored(moved.select(*state.columns, "far"), "tilts")
        if not state.where("far").limit(1).count():
            break
        state = state.drop("far")
    return state.select("key", "source_size", "target", "tilt", "mean")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", seed: int = 11) -> DataFrame:
    """How many whole copies of each document the mix takes, 0 to ``max_copies``.

    Returns the id, ``size`` in words, ``source_size`` and ``target`` of its
    source (see ``share_targets``), and ``copies``, one row for each row of
    ``docs``.  Null and empty texts have size 0 and are taken once.  A null
    source is a source of its own.  Rows with equal ids and texts get equal
    copies, and reruns agree.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), _key(source_col).alias("key"), word_count(F.col(text_col)).alias("size"),
                               F.xxhash64(F.lit(seed), id_col, text_col).alias("draw")), "documents")
    tilts = solve_tilts(sizes, share_targets(sizes, weights, max_copies), max_copies)
    # The draw decides between the whole numbers around a rate.  Moving all draws of a source by the same
    # shift moves its words towards the target; each document steps up at one or two known shifts.
    drawn = (sizes.join(tilts, "key", "left").where("size > 0")
             .withColumn("x", _rate(max_copies) + F.shiftrightunsigned("draw", 11) * 2.0 ** -53))
    whole = F.floor("x")
    copies_at = lambda n: F.least(F.greatest(n, F.lit(0)), F.lit(max_copies))
    steps = F.array(
        F.struct(F.lit(-_BINS).alias("bin"), copies_at(whole - 1).alias("more")),
        F.struct(F.ceil((whole - F.col("x")) * _BINS).cast("int").alias("bin"), (copies_at(whole) - copies_at(whole - 1)).alias("more")),
        F.struct(F.ceil((whole + 1 - F.col("x")) * _BINS).cast("int").alias("bin"), (copies_at(whole + 1) - copies_at(whole)).alias("more")))
    taken = (drawn.select("key", "target", "size", F.explode(steps).alias("step"))
             .groupBy("key", "target", F.col("step.bin").alias("bin"))
             .agg(F.sum(F.col("size") * F.col("step.more")).alias("words")))
    so_far = F.sum("words").over(Window.partitionBy("key").orderBy("bin"))
    shifts = (taken.withColumn("off", F.abs(so_far - F.col("target")))
              .groupBy("key").agg((F.min_by("bin", F.struct("off", "bin")) / _BINS).alias("shift")))
    placed = sizes.join(tilts.join(shifts, "key"), "key", "left")
    x = _rate(max_copies) + F.shiftrightunsigned("draw", 11) * 2.0 ** -53 + F.col("shift")
    return placed.select(
        F.col("id").alias(id_col), "size", F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.when(F.col("size") > 0, copies_at(F.floor(x))).otherwise(1).cast("int").alias("copies"))

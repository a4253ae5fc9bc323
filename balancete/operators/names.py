"""Company names that changed slightly, found by what stays the same in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions import normalize_names, strip_legal_status

MAX_EDITS = 3
_CHOSEN = MAX_EDITS + 1
_LETTERS, _MOST_PIECES = 3, 10  # of a piece, at least, where the text is long enough; pieces of a text


def _count(length: Column) -> Column:
    return F.least(F.lit(_MOST_PIECES), F.greatest(F.lit(_CHOSEN), F.floor(length / _LETTERS))).cast("int")


def _piece(length: Column, i: Column) -> tuple[Column, Column]:
    """Start and length of piece ``i`` of a text cut into equal pieces; the last ones take what is left over."""
    count = _count(length)
    size, longer = F.floor(length / count), length % count
    first_longer = count - longer
    return i * size + F.greatest(F.lit(0), i - first_longer), size + (i >= first_longer).cast("int")


def _pieces(names: DataFrame) -> DataFrame:
    """The four rarest pieces of each name with their number and the name's length."""
    n = F.length("name")
    start, size = _piece(F.col("n"), F.col("i"))
    numbered = names.select("name", n.alias("n"), F.explode(F.sequence(F.lit(0), _count(n) - 1)).alias("i"))
    pieces = numbered.select("name", "n", "i", F.substring("name", (start + 1).cast("int"), size.cast("int")).alias("piece"))
    common = pieces.groupBy("n", "i", "piece").agg(F.count(F.lit(1)).alias("names"))
    by_rarity = F.array_sort(F.collect_list(F.struct("names", "i", "piece")))
    rarest = pieces.join(common, ["n", "i", "piece"]).groupBy("name", "n").agg(F.slice(by_rarity, 1, _CHOSEN).alias("chosen"))
    return rarest.select("name", "n", F.inline("chosen")).drop("names")


def _passages(names: DataFrame) -> DataFrame:
    """The parts of each name that can equal a piece of a name as long or up to three letters shorter.

    A piece moves by one place for each letter added or removed before it, and
    the edits behind it make up the difference in length, which leaves few places.
    """
    m, n, i = F.length("name"), F.col("n"), F.col("i")
    shorter = names.select("name", F.explode(F.sequence(F.greatest(m - MAX_EDITS, F.lit(1)), m)).alias("n"))
    numbered = shorter.select("name", "n", F.explode(F.sequence(F.lit(0), _count(n) - 1)).alias("i"))
    start, size = _piece(n, i)
    spare = F.floor((MAX_EDITS - (m - n)) / 2)
    first, last = F.greatest(F.lit(0), start - spare), F.least(m - size, start + (m - n) + spare)
    places = numbered.withColumns({"size": size, "first": first, "last": last}).where("first <= last").select(
        "name", "n", "i", "size", F.explode(F.sequence("first", "last")).alias("at"))
    return places.select("name", "n", "i", F.substring("name", (F.col("at") + 1).cast("int"), F.col("size").cast("int")).alias("piece"))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct texts in ``name`` that differ by one to three ``edits``, each pair once.

    Three edits leave one of any four pieces of a text whole, so alike texts share
    one of the four rarest pieces at nearly the same place.  Only texts that do are
    compared: no pair is missed, and common words bring few texts together.
    """
    pieces = _pieces(names).withColumnRenamed("name", "a")
    met = _passages(names).withColumnRenamed("name", "b").join(pieces, ["n", "i", "piece"])
    once = (F.col("n") < F.length("b")) | (F.col("a") < F.col("b"))
    edits = F.levenshtein("a", "b", MAX_EDITS)
    return met.where(once).select("a", "b", edits.alias("edits")).where("edits > 0").distinct()


def changed_names(filers: DataFrame) -> DataFrame:
    """Filer names that ended before an almost equal name began: companies that probably changed their name.

    Names are compared cleaned and without legal-status phrases.  A name still in
    use is never the old one, and a name may be in several pairs.
    """
    cleaned = filers.select("name_id", strip_legal_status(normalize_names(F.col("name"))).alias("name"), "first_filed", "last_filed").where("name <> ''")
    pairs = similar_names(cleaned.select("name").distinct())
    both_ways = pairs.union(pairs.select("b", "a", "edits")).toDF("old_name", "new_name", "edits")
    old = cleaned.where("last_filed is not null").select(F.col("name_id").alias("old_id"), F.col("name").alias("old_name"), "last_filed")
    new = cleaned.select(F.col("name_id").alias("new_id"), F.col("name").alias("new_name"), "first_filed")
    return both_ways.join(old, "old_name").join(new, "new_name").where("last_filed < first_filed").select(
        "old_id", "new_id", "old_name", "new_name", "edits")

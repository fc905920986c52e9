"""Mixes sources to target weights, measured in words.

Documents get a hash-random key.  Sums over slices of the key range, and then
over the documents of the one slice that a source's budget ends in, give the
key up to which documents are taken; no task sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from currant.llm.tables import stored

#: Slices of each source's key range.  A slice is sorted in one task and holds this fraction of a source.
SLICES = 4096


def words(text: Column) -> Column:
    """Number of words between blanks and the control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Add each source's ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, have the weights in turn.  Together
    they aim at ``share`` of all words, each at ``repeats`` times its own at
    most; what a source can't take goes to the others by weight.  So a source
    takes the smaller of its limit and one common rate times its weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(order) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1)).withColumn("most", F.lit(float(repeats)) * F.col("source_size"))
    all_rows = Window.partitionBy()
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    # Those with the lowest limit for their weight are full first; the rest share what is left.
    left = F.lit(float(share)) * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(by_limit), F.lit(0.0))
    rate = left / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0)))
    rated = weighed.withColumn("rate", rate).withColumn("full", F.col("most") <= F.col("rate") * F.col("weight"))
    common = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), F.col("source").isNull(), F.col("source"), F.col("rate")))).over(all_rows)["rate"]
    return rated.select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(common * F.col("weight")).alias("target"))


def _place(key: str, text: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key), F.col(text))


def _slice(place: Column) -> Column:
    return F.floor((place / F.lit(2.0 ** 64) + 0.5) * SLICES).cast("int")


def _limits(sized: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """One row for each source: its size, its target, how often it is taken in
    full, and the slice and the key up to which it is taken once more."""
    slices = stored(sized.groupBy("source", "slice").agg(F.sum("size").alias("words")), "slice-sizes")
    rounds = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    aims = stored(targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, repeats)
                  .withColumn("rounds", rounds).withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size")), "mix-targets")
    same = F.col("a.source").eqNullSafe(F.col("b.source"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    ends = stored(slices.withColumn("before", before).alias("a").join(aims.alias("b"), same)
                  .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
                  .select("a.source", "slice", "before", "rest"), "mix-ends")
    # The documents of the one slice in which the budget ends, summed in the order of their keys.
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source", "slice").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    cuts = (sized.alias("a").join(ends.alias("b"), same & (F.col("a.slice") == F.col("b.slice")))
            .select("a.source", "a.slice", "place", "size", "before", "rest")
            .withColumn("upto", upto).where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
            .groupBy("source").agg(F.max("place").alias("last")))
    aims = aims.alias("a").join(ends.alias("b"), same, "left").select("a.*", F.col("slice").alias("last_slice"))
    return stored(aims.alias("a").join(cuts.alias("b"), same, "left").select("a.*", "last"), "mix-limits")


def _copies(place: Column) -> Column:
    part = _slice(place)
    once_more = F.when(part < F.col("last_slice"), 1).when(part == F.col("last_slice"), (place <= F.col("last")).cast("int"))
    return F.col("rounds") + F.coalesce(once_more, F.lit(0))


def _sized(docs: DataFrame, key: str, text: str, source: str, seed: int) -> DataFrame:
    place = _place(key, text, seed)
    return stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), words(F.col(text)).alias("size"),
                              place.alias("place"), _slice(place).alias("slice")), "sized-documents")


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: float = 2, seed: int = 0,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document: ``key``, ``source``, ``size``,
    ``source_size``, ``target`` (of its source), ``copies`` and ``taken`` (words).

    A source's documents are taken as often as its target allows for all of
    them, and once more in the order of their keys up to the target; the
    document at the cut is taken if at least half of it fits.  Keys are hashes
    of id and text, so reruns agree, and rows equal in both are taken alike.
    Null or empty texts have size 0.  Null sources form one source.  Other
    columns aren't read.  An empty table gives an empty one.
    """
    sized = _sized(docs, key, text, source, seed)
    same = F.col("a.source").eqNullSafe(F.col("b.source"))
    copies = _copies(F.col("place"))
    return (sized.alias("a").join(_limits(sized, weights, share, repeats).alias("b"), same)
            .select(F.col("key").alias(key), "a.source", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).cast("long").alias("taken")))


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: float = 2, seed: int = 0,
          key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix`` takes it, with the same columns."""
    limits = _limits(_sized(docs, key, text, source, seed), weights, share, repeats)
    copies = F.explode(F.sequence(F.lit(1), F.nullif(_copies(F.col("_limits.place")), F.lit(0))))
    own = docs.alias("_docs").select(F.struct("*").alias("row"), _place(key, text, seed).alias("place"), F.col(source).alias("source"))
    joined = own.alias("_limits").join(limits.alias("b"), F.col("_limits.source").eqNullSafe(F.col("b.source")))
    return joined.select("row", copies.alias("copy")).select("row.*")

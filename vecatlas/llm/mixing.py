"""Mix sources to target weights, cut at each source's exact word budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

WORD = r"[^\x20\x09-\x0D]+"
# Documents that one sorted slot of a source holds, about.
SLOT_ROWS = 50_000


def word_count(text: str) -> Column:
    """Number of words in a text column, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   max_repeats: int = 3) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code point order, null last, take the weights in turn and share
    the total of all sizes by them. No target exceeds ``max_repeats`` times its
    source's size; what a full source can't take goes to the others by weight.
    """
    n = len(weights)
    order = Window.orderBy(F.col("source").asc_nulls_last())
    per = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
           .withColumn("turn", F.pmod(F.row_number().over(order) - 1, F.lit(n)) + 1)
           .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn")))
           .withColumn("most", F.col("source_size") * F.lit(max_repeats))
           .withColumn("fill", F.col("most") / F.col("weight")))
    # Sources fill up in the order of most / weight. `level` is the words per unit of weight
    # that are left for a source and all after it once those before it are full.
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    per = (per.withColumn("level", (F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum("most").over(before), F.lit(0)))
                          / F.sum("weight").over(onward))
           .withColumn("open", F.col("level") <= F.col("fill")))
    final = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    return per.select("source", "source_size",
                      F.when(F.col("open"), F.col("weight") * final)
                      .otherwise(F.col("most")).cast("double").alias("target"))


def mix(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
        weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Take documents until each source has its target number of words.

    Returns ``row`` (the input row as a struct, so any column names are safe),
    ``size, source_size, target, taken, copies``. ``taken`` counts the words the
    mix takes of the document, repeats included, and adds up to the rounded
    target of each source. ``copies`` is how often the document occurs in the
    mix when it is only used whole: the document where the budget ends counts.

    A document's place in its source follows from a hash of ``key``, so reruns
    agree. Each source is range-sorted by it in slots; the sums of the slots
    give each slot its start and only sums within a slot need its rows together.
    Every source, null included, is treated alike; documents without words are
    taken 0 times; rows that repeat are separate documents; an empty table
    gives an empty mix.
    """
    draw = F.xxhash64(F.lit(seed), F.col(key))
    source_col = F.col(source).cast("string")
    totals = stored(docs.select(source_col.alias("source"), size.alias("size"), draw.alias("draw"))
                    .groupBy("source", F.shiftrightunsigned("draw", 44).alias("fine"))
                    .agg(F.sum("size").alias("size"), F.count("*").alias("rows")), "mix-sizes")
    rows = totals.agg(F.sum("rows")).first()[0] or 0
    bits = min(20, max(0, (rows // SLOT_ROWS).bit_length()))
    slot = F.shiftrightunsigned("fine", 20 - bits)
    in_order = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(totals.select("source", "size"), weights, max_repeats)
    budget = F.round("target").cast("bigint")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    slots = (totals.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("slot_size"))
             .withColumn("slot_start", F.coalesce(F.sum("slot_size").over(in_order), F.lit(0)))
             .withColumnRenamed("source", "name").withColumnRenamed("slot", "place"))
    targets = targets.withColumn("rounds", rounds).withColumn(
        "rest", budget - F.col("rounds") * F.col("source_size"))
    slots = slots.join(targets, F.col("name").eqNullSafe(F.col("source"))).drop("source", "slot_size")

    keyed = docs.select(F.struct("*").alias("row"), source_col.alias("source"), size.alias("size"),
                        draw.alias("draw"))
    keyed = keyed.withColumn("slot", F.shiftrightunsigned(F.shiftrightunsigned("draw", 44), 20 - bits))
    # Unsigned order of the hash, as the slots have it.
    high = F.shiftrightunsigned("draw", 1)
    so_far = (Window.partitionBy("source", "slot").orderBy(high, "draw", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (keyed.withColumn("until", F.sum("size").over(so_far))
              .join(slots, F.col("source").eqNullSafe(F.col("name")) & (F.col("slot") == F.col("place"))))
    left = F.col("rest") - (F.col("slot_start") + F.col("until") - F.col("size"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), left))
    return placed.select(
        "row", "size", "source_size", "target",
        (F.col("rounds") * F.col("size") + part).cast("bigint").alias("taken"),
        F.when(F.col("size") > 0, F.col("rounds") + (part > 0).cast("int")).otherwise(0).cast("int")
        .alias("copies"))


def mixed(docs: DataFrame, size: Column, **options) -> DataFrame:
    """The documents of the mix, whole, each as often as :func:`mix` takes it."""
    return (mix(docs, size, **options).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*"))

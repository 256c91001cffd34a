"""Exact quantiles and global positions without a single-task sort.

Spark's exact ``percentile`` keeps every value of a group in one buffer, so
quantiles are found by rank instead: equal values are counted first, which
leaves no value with many rows, the distinct values are range-partitioned, and
per-partition counts tell which ranges hold the wanted ranks. Only the values
at those ranks reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_positions(df: DataFrame, *order_cols, name: str = "pos") -> DataFrame:
    """Add a 0-based global position following ``order_cols``.

    The sort is range-partitioned, the result is checkpointed so positions are
    stable, and a per-partition offset (one small row per partition) turns the
    in-partition row index into a global position.
    """
    mid = "_mid"
    ordered = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
               .withColumn(mid, F.monotonically_increasing_id()))
    stable = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col(mid), _ROW_BITS)
    counts = (stable.groupBy(part.alias("_part")).count().orderBy("_part").collect())
    offsets, total = [], 0
    for row in counts:
        offsets.extend([F.lit(int(row["_part"])), F.lit(total)])
        total += int(row["count"])
    if not offsets:
        return stable.drop(mid).withColumn(name, F.lit(None).cast("bigint"))
    offset_map = F.create_map(*offsets)
    local = F.col(mid).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (stable.withColumn(name, (F.element_at(offset_map, part) + local).cast("bigint"))
            .drop(mid))


def exact_quantiles_many(df: DataFrame, cols, fractions) -> dict:
    """Linear-interpolation quantiles (rank p * (n - 1)) of several columns, all found together.

    Nulls and NaN are skipped; a column without other values gives None.
    """
    cols, fractions = list(cols), [float(p) for p in fractions]
    if not cols:
        return {}
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.col(col).cast("double").alias("v"))
                               for i, col in enumerate(cols)]))
    values = (df.select(each.alias("e")).select("e.c", "e.v")
              .where(F.col("v").isNotNull() & ~F.isnan("v")).groupBy("c", "v").agg(F.count("*").alias("n")))
    ranges = (values.repartitionByRange("c", "v").withColumn("part", F.spark_partition_id())
              .checkpoint(eager=True))

    held, totals = [], dict.fromkeys(range(len(cols)), 0)
    for row in ranges.groupBy("c", "part").agg(F.sum("n").alias("n")).orderBy("c", "part").collect():
        held.append((row["c"], row["part"], totals[row["c"]], row["n"]))
        totals[row["c"]] += row["n"]
    places = {c: [p * (n - 1) for p in fractions] for c, n in totals.items() if n}
    wanted = {c: sorted({r for at in ats for r in (math.floor(at), math.ceil(at))}) for c, ats in places.items()}

    # Only the ranges that hold a wanted rank are sorted.
    lookups = [(c, part, rank, rank - start) for c, part, start, n in held
               for rank in wanted[c] if start <= rank < start + n]
    found = {}
    if lookups:
        ranks = df.sparkSession.createDataFrame(lookups, "c int, part int, rank bigint, offset bigint")
        near = ranges.join(F.broadcast(ranks.select("c", "part").distinct()), ["c", "part"], "left_semi")
        sums = near.withColumn("end", F.sum("n").over(Window.partitionBy("c", "part").orderBy("v")))
        picked = sums.join(F.broadcast(ranks), ["c", "part"]).where(
            (F.col("offset") < F.col("end")) & (F.col("offset") >= F.col("end") - F.col("n")))
        found = {(r["c"], r["rank"]): r["v"] for r in picked.select("c", "rank", "v").collect()}

    out = {}
    for c, col in enumerate(cols):
        out[col] = [_between(found[c, math.floor(at)], found[c, math.ceil(at)], at) for at in places[c]] \
            if c in places else None
    return out


def _between(low: float, high: float, at: float) -> float:
    share = at - math.floor(at)
    return low if low == high or not share else (1 - share) * low + share * high

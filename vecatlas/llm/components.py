"""Connected components of links, without gathering them anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by the pairs (a, b): the smallest node each one reaches."""
    label = np.arange(n)
    while a.size:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        label = label[label]
        while True:
            jumped = label[label]
            if np.array_equal(jumped, label):
                break
            label = jumped
        left = label[a] != label[b]
        a, b = a[left], b[left]
    return label


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(low, high))")).first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node that a link names; ``component`` is the smallest node it reaches.

    Links are rewritten in rounds: first each node's larger neighbours move to
    its smallest neighbour, then its smaller ones do, until every group is a
    star. The number of rounds follows the logarithm of the longest chain.
    Each round is joins and partial minimums only, so a group that holds most
    nodes is spread over all tasks. Null ends and self links count for nothing.
    """
    links = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).distinct(), "links")
    mark = _mark(links)
    while mark[0]:
        both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
            links.select(F.col("high").alias("node"), F.col("low").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (both.join(least.select("node", F.least("node", "least").alias("least")), "node")
                 .where("other > node").select(F.col("least").alias("low"), F.col("other").alias("high"))
                 .distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        links = stored(
            large.join(least, "high")
            .select(F.explode(F.array(F.struct(F.col("least").alias("low"), F.col("low").alias("high")),
                                      F.struct(F.col("least").alias("low"), "high"))).alias("link"))
            .select("link.*").where("low < high").distinct(), "links")
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())

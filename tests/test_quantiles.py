"""Exact quantiles against NumPy, and the size check before a broadcast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from vecatlas.operators.joins import join_small, size_in_bytes
from vecatlas.operators.quantiles import exact_quantiles_many


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    spread = rng.normal(size=5000)
    few = rng.choice([1.0, 2.0, 5.0], size=5000, p=[0.7, 0.2, 0.1])
    rows = [(float(a), float(b), None, float("nan") if i % 2 else 7.0)
            for i, (a, b) in enumerate(zip(spread, few, strict=True))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(7)
    at = [0.0, 0.013, 0.25, 0.5, 0.777, 1.0]
    found = exact_quantiles_many(df, ["a", "b", "c", "d"], at)
    assert np.allclose(found["a"], np.quantile(spread, at), rtol=1e-12)
    assert np.allclose(found["b"], np.quantile(few, at), rtol=1e-12)
    assert found["c"] is None
    assert found["d"] == [7.0] * len(at)


def test_quantiles_of_empty_and_single_tables(spark):
    one = spark.createDataFrame([(4.0,)], "v double")
    assert exact_quantiles_many(one, ["v"], [0.1, 0.9]) == {"v": [4.0, 4.0]}
    assert exact_quantiles_many(one.where("v > 9"), ["v"], [0.5]) == {"v": None}
    assert exact_quantiles_many(one, [], [0.5]) == {}


def test_wide_rows_are_not_broadcast(spark):
    big = spark.range(100).withColumn("k", F.col("id") % 5)
    wide = spark.range(5).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 10_000).alias("text"))
    assert size_in_bytes(wide) > 50_000
    assert size_in_bytes(wide.where("k < 0")) == 0

    def hint(limit):
        return "ResolvedHint" in join_small(big, wide, "k", max_bytes=limit)._jdf.queryExecution().analyzed().toString()

    assert hint(1 << 20) and not hint(20_000)

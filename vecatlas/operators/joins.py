"""Joins against a side that is usually small.

A side is broadcast only after its size in bytes is checked against a bound;
past the bound the join stays a shuffle join (with AQE splitting skewed
partitions), so a dimension table that grows with the data never floods
the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of a small side that may be shipped to every task.
BROADCAST_MAX_BYTES = 128 << 20


def _width(value: Column, dtype: T.DataType) -> Column:
    """Bytes of one value, about."""
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.NumericType, T.BooleanType)):
        return 16 + 8 * F.coalesce(F.size(value), F.lit(0))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return 16 + F.coalesce(F.octet_length(F.to_json(F.struct(value))), F.lit(0))
    return F.lit(16)


def size_in_bytes(df: DataFrame) -> int:
    """Measured size of all rows, about as they lie in memory."""
    row = F.lit(16)
    for field in df.schema.fields:
        row = row + _width(F.col(f"`{field.name}`"), field.dataType)
    return df.agg(F.sum(row.cast("bigint"))).first()[0] or 0


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when it has at most ``max_bytes``."""
    if how in ("inner", "left", "left_outer", "left_semi", "left_anti", "semi", "anti") \
            and size_in_bytes(small) <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)

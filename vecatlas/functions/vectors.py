"""Vector distance expressions that run inside the JVM.

Each function takes two array columns (or a column and a literal query) and
returns a double column. They are built from Spark's higher-order array
functions, so they stay in Catalyst and need no Python worker. Arrays of
different length, or a null argument, give a null distance.

The six measures are the ones vector databases expose as operators:
Euclidean, negative inner product, cosine, taxicab, Hamming and Jaccard.
Hamming and Jaccard act on bit strings; a float vector becomes a bit string
by ``component > 0``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("l2", "inner_product", "cosine", "l1", "hamming", "jaccard")


def as_column(value) -> Column:
    """A column for an array argument; Python sequences become literals."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    if isinstance(value, Sequence):
        return F.array(*[F.lit(float(v)).cast("double") for v in value])
    raise TypeError(f"not an array argument: {value!r}")


def _same_size(a: Column, b: Column, expr: Column) -> Column:
    return F.when(F.size(a) == F.size(b), expr)


def _pairwise_sum(a: Column, b: Column, fn) -> Column:
    pairs = F.zip_with(a, b, lambda x, y: fn(x.cast("double"), y.cast("double")))
    return F.aggregate(pairs, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def _squared_norm(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def l2_distance(a, b) -> Column:
    """Euclidean distance, computed in double."""
    a, b = as_column(a), as_column(b)
    return _same_size(a, b, F.sqrt(_pairwise_sum(a, b, lambda x, y: (x - y) * (x - y))))


def inner_product_distance(a, b) -> Column:
    """Minus the dot product, so that ascending order puts the best first."""
    a, b = as_column(a), as_column(b)
    return _same_size(a, b, -_pairwise_sum(a, b, lambda x, y: x * y))


def cosine_distance(a, b) -> Column:
    """One minus cosine similarity; null when either vector is all zero."""
    a, b = as_column(a), as_column(b)
    dot = _pairwise_sum(a, b, lambda x, y: x * y)
    norms = F.sqrt(_squared_norm(a)) * F.sqrt(_squared_norm(b))
    return _same_size(a, b, F.lit(1.0) - F.try_divide(dot, norms))


def l1_distance(a, b) -> Column:
    """Sum of absolute component differences."""
    a, b = as_column(a), as_column(b)
    return _same_size(a, b, _pairwise_sum(a, b, lambda x, y: F.abs(x - y)))


def bits(a) -> Column:
    """Bit string of a float vector: element i is true when component i > 0."""
    return F.transform(as_column(a), lambda x: x > 0)


def hamming_distance(a, b) -> Column:
    """Number of positions where the bits of two vectors differ."""
    a, b = as_column(a), as_column(b)
    differ = F.zip_with(a, b, lambda x, y: (x > 0) != (y > 0))
    return _same_size(a, b, F.size(F.filter(differ, lambda d: d)).cast("double"))


def jaccard_distance(a, b) -> Column:
    """One minus shared set bits over bits set in either; 1 when none is shared."""
    a, b = as_column(a), as_column(b)
    both = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x > 0) & (y > 0)), lambda v: v))
    either = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x > 0) | (y > 0)), lambda v: v))
    value = F.when(both == 0, F.lit(1.0)).otherwise(F.lit(1.0) - both / either)
    return _same_size(a, b, value)


DISTANCES = {
    "l2": l2_distance,
    "inner_product": inner_product_distance,
    "cosine": cosine_distance,
    "l1": l1_distance,
    "hamming": hamming_distance,
    "jaccard": jaccard_distance,
}


def distance(metric: str, a, b) -> Column:
    """The distance column for one of the six measures."""
    try:
        return DISTANCES[metric](a, b)
    except KeyError:
        raise ValueError(f"unknown metric {metric!r}; choose one of {METRICS}") from None


def is_valid_vector(col, dim: int | Column) -> Column:
    """True for a non-null vector of ``dim`` finite components."""
    c = as_column(col)
    dim_col = dim if isinstance(dim, Column) else F.lit(int(dim))
    finite = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(c.isNotNull() & (F.size(c) == dim_col) & finite, F.lit(False))


def has_length(col, dim: int) -> Column:
    """True for a non-null vector with exactly ``dim`` components."""
    c = as_column(col)
    return F.coalesce(c.isNotNull() & (F.size(c) == F.lit(int(dim))), F.lit(False))


def is_finite(vec: str, dim: int) -> Column:
    """Whether a vector has ``dim`` components, none of them null, NaN or infinite."""
    return F.coalesce(has_length(vec, dim) & F.forall(vec, lambda v: F.abs(v) < F.lit(float("inf"))), F.lit(False))

"""Key hashes and deterministic random draws.

``key_hash`` is the 32-bit hash a map uses to match query results to points:
the first eight hex digits of the MD5 of the key's text, read as an unsigned
integer. ``uniform`` gives a reproducible U(0, 1) draw per row from a hash of
(seed, purpose, key), so sampling survives task retries and repartitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def key_hash(col) -> Column:
    """Unsigned 32-bit hash of a key's decimal or text form (bigint)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.substring(F.md5(c.cast("string")), 1, 8), 16, 10).cast("bigint")


def hash_shard(hash_col: Column, shards: int) -> Column:
    """|hash read as signed 32-bit| mod shards."""
    signed = F.when(hash_col >= F.lit(2 ** 31), hash_col - F.lit(2 ** 32)).otherwise(hash_col)
    return (F.abs(signed) % F.lit(int(shards))).cast("int")


def uniform(purpose: str, *keys, seed: int = 42) -> Column:
    """A deterministic draw in (0, 1) for each row, from a 64-bit hash."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    return (F.pmod(h, F.lit(2 ** 53)).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)

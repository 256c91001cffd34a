"""Exact top-k of many query vectors against a table, by blocks of queries and items.

Spark has no vector index, and a join of queries to items would emit every
(query, item) pair. Here both tables are cut into blocks of bounded size; each
pair of blocks that has to meet is one group, whose distances are computed with
NumPy and of which only the k best items per query leave. Both sides stay
distributed: no query vector comes to the driver.

``places`` names the columns that an item must share with a query to be seen by
it: none for a plain search, a relational filter such as the collection, the
index cell, or both. Only items of places that some query asks for are read
further, and a crowded place is split into several blocks.

Distances are Euclidean, in double. Candidates are first picked with the
``|q|^2 + |a|^2 - 2 q.a`` expansion plus a rounding margin, then the distance
of each candidate is recomputed from the component differences, so results
and ties (smaller key first) are exact. A vector with a NaN or infinite
component has no distance to anything: it is never a result and finds none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.vectors import has_length

# Rows of one block, about.
BLOCK_ITEMS = 50_000
BLOCK_QUERIES = 4096
# Distances that a task holds at once.
MAX_DISTANCES = 8 << 20
# Pairs whose component differences are held at once; with many equal distances, most pairs can be candidates.
MAX_PAIRS = 1 << 16


def _matrix(list_array: pa.Array, dim: int) -> np.ndarray:
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    flat = list_array.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.float64).reshape(-1, dim)


def candidates(Q: np.ndarray, A: np.ndarray, k: int):
    """Pairs (query row, item row, exact distance) that can be in each row's top k.

    Rows that hold NaN or infinity are in no pair.
    """
    sound_q, sound_a = np.isfinite(Q).all(axis=1), np.isfinite(A).all(axis=1)
    if not (sound_q.all() and sound_a.all()):
        r, c, d = candidates(Q[sound_q], A[sound_a], k)
        return np.nonzero(sound_q)[0][r], np.nonzero(sound_a)[0][c], d
    nq, na = Q.shape[0], A.shape[0]
    if nq == 0 or na == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, np.zeros(0)
    if na <= k:
        r = np.repeat(np.arange(nq), na)
        c = np.tile(np.arange(na), nq)
    else:
        qn = np.einsum("ij,ij->i", Q, Q)
        an = np.einsum("ij,ij->i", A, A)
        d2 = qn[:, None] + an[None, :] - 2.0 * (Q @ A.T)
        kth = np.partition(d2, k - 1, axis=1)[:, k - 1]
        tol = 1e-9 * (qn + an.max()) + 1e-12
        r, c = np.nonzero(d2 <= (kth + tol)[:, None])
    exact = np.empty(r.size)
    for at in range(0, r.size, MAX_PAIRS):
        diff = A[c[at:at + MAX_PAIRS]] - Q[r[at:at + MAX_PAIRS]]
        exact[at:at + MAX_PAIRS] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
    return r.astype(np.int64), c.astype(np.int64), exact


def top_per_row(r: np.ndarray, ids: np.ndarray, d: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k best (smallest d, then smallest id) entries per row r."""
    if r.size == 0:
        return np.zeros(0, dtype=np.int64)
    order = np.lexsort((ids, d, r))
    rs = r[order]
    starts = np.r_[0, np.nonzero(np.diff(rs))[0] + 1]
    run_start = np.repeat(starts, np.diff(np.r_[starts, rs.size]))
    pos = np.arange(rs.size) - run_start
    return order[pos < k]


def _best_of_block(k: int, dim: int, key: str, vec: str, carry: bool):
    """The k nearest items of a block for every query of a block; none beyond the query's ``reach``, if it has one."""
    def run(items: pa.Table, queries: pa.Table) -> pa.Table:
        ids = items.column(key).to_numpy()
        A, Q = _matrix(items.column(vec), dim), _matrix(queries.column("embedding"), dim)
        step = max(1, MAX_DISTANCES // max(1, len(Q)))
        best = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.float64))  # query, item, distance
        for at in range(0, len(A), step):
            r, c, d = candidates(Q, A[at:at + step], k)
            best = tuple(np.concatenate(x) for x in zip(best, (r, c + at, d)))
            kept = top_per_row(best[0], ids[best[1]], best[2], k)
            best = tuple(x[kept] for x in best)
        if "reach" in queries.column_names:
            reach = np.nan_to_num(queries.column("reach").to_numpy(), nan=np.inf)
            best = tuple(x[best[2] <= reach[best[0]]] for x in best)
        r, c, d = best
        out = {"query_id": queries.column("query_id").take(pa.array(r)),
               "cell_rank": queries.column("cell_rank").take(pa.array(r)), key: ids[c], "dist": d}
        if carry:
            out["_named"] = items.column("_named").take(pa.array(c))
        return pa.table(out)

    return run


def block_topk(items: DataFrame, queries: DataFrame, k: int, dim: int, *,
               key: str = "item_id", vec: str = "embedding", places: tuple[str, ...] = (),
               settings: tuple[int, ...] = (0,), carry_vector: bool = False) -> DataFrame:
    """Exact top-k per query (and per setting) over ``items``.

    ``queries`` has ``query_id``, ``embedding`` and the columns ``places``, which
    ``items`` has too. A query that searches several cells has a row for each,
    with the cell's position among its nearest in ``cell_rank``; setting ``p``
    then sees the cells of rank below ``p``. Returns ``query_id, setting, <key>,
    dist, rank`` (plus the vector when ``carry_vector``), ``rank`` counting from 1
    within (query, setting).
    """
    places = list(places)
    # A vector is named by its hash until the answers are known: each part of the items has k for every query.
    named = ("_named",) if carry_vector else ()
    found = items.where(has_length(vec, dim)).select(key, vec, *places, *[F.xxhash64(vec).alias(n) for n in named])
    vectors = found.select(key, vec, *named)
    asked = queries.where(has_length("embedding", dim))
    if "cell_rank" not in queries.columns:
        asked = asked.withColumn("cell_rank", F.lit(0))
    asked = asked.select("query_id", "embedding", "cell_rank", *places)
    asked = asked.toDF(*asked.columns)  # queries may be rows of the items
    parts = F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_ITEMS)).alias("_parts")
    if places:
        sizes = (found.select(*places).join(asked.select(*places).distinct(), places, "left_semi")
                 .groupBy(*places).agg(parts).checkpoint(eager=True))
        found, asked = found.join(sizes, places), asked.join(sizes, places)
    else:
        size = F.lit(found.agg(parts).first()[0])
        found, asked = found.withColumn("_parts", size), asked.withColumn("_parts", size)
    blocks = max(1, -(-queries.select("query_id").distinct().count() // BLOCK_QUERIES))
    found = (found.withColumn("_part", F.pmod(F.xxhash64(key), F.col("_parts")))
             .withColumn("_block", F.explode(F.array(*[F.lit(i) for i in range(blocks)])) if blocks > 1 else F.lit(0)))
    asked = (asked.where("_parts > 0").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)))
             .withColumn("_block", F.pmod(F.hash("query_id"), F.lit(blocks))))
    groups = [*places, "_part", "_block"]
    if max(settings) > 1:
        # Every setting sees the nearest cell. What is farther than k items of its first part is in no answer,
        # so it need not leave its block.
        first = (found.drop("_parts").where("_part = 0").groupBy(*groups)
                 .cogroup(asked.where("cell_rank = 0 and _part = 0").drop("_parts").groupBy(*groups))
                 .applyInArrow(_best_of_block(k, dim, key, vec, False), f"query_id bigint, cell_rank int, {key} bigint, dist double"))
        kth = F.row_number().over(Window.partitionBy("query_id").orderBy("dist"))
        reach = first.withColumn("_n", kth).where(F.col("_n") == k).select("query_id", F.col("dist").alias("reach"))
        asked = asked.join(reach.checkpoint(eager=True), "query_id", "left")
    schema = f"query_id bigint, cell_rank int, {key} bigint, dist double" + "".join(f", {n} bigint" for n in named)
    best = (found.drop("_parts").groupBy(*groups).cogroup(asked.drop("_parts").groupBy(*groups))
            .applyInArrow(_best_of_block(k, dim, key, vec, carry_vector), schema))
    if tuple(settings) == (0,):
        best = best.withColumn("setting", F.lit(0))
    else:
        all_settings = F.array(*[F.lit(int(p)) for p in settings])
        best = best.withColumn("setting", F.explode(F.filter(all_settings, lambda p: p > F.col("cell_rank"))))
    w = Window.partitionBy("query_id", "setting").orderBy("dist", key)
    best = best.drop("cell_rank").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    if carry_vector:
        # Keys may repeat, so a row is found again by its key and its vector.
        best = best.join(vectors.dropDuplicates([key, *named]), [key, *named]).drop(*named)
    return best

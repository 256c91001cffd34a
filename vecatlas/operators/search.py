"""Similarity search: exact, filtered and cell-partitioned (IVF) top-k.

* ``knn`` answers one query vector with any of the six measures. It is a scan
  plus ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k
  followed by a k-row merge (``TakeOrderedAndProject``).
* ``knn_join``, ``hybrid_search`` and ``ann_search`` answer a table of query
  vectors through :mod:`vecatlas.operators.blocks`.
* ``assign_cells`` / ``store_by_cell`` build the cell partitioning an
  approximate search skips through; ``train_cells`` learns the centroids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.vectors import distance, has_length
from .blocks import MAX_DISTANCES, _matrix, block_topk, candidates, top_per_row

# The centroid table is shipped to every task; refuse sizes that would not fit.
MAX_CENTROID_VALUES = 16 * 1024 * 1024


def first_query(queries: DataFrame, order_col: str = "query_id", vec: str = "embedding"):
    """The vector of the query row with the smallest ``order_col``."""
    row = queries.where(F.col(vec).isNotNull()).orderBy(order_col).select(vec).first()
    if row is None:
        raise ValueError("the query table has no vector")
    return [float(v) for v in row[0]]


def knn(df: DataFrame, query, k: int = 10, metric: str = "l2",
        key: str = "item_id", vec: str = "embedding") -> DataFrame:
    """The k rows nearest to one query vector: ``key, dist, rank``.

    Candidates are rows whose vector is non-null and as long as the query.
    Ties go to the smaller key; a null distance (cosine of a zero vector) ranks
    after every other row.
    """
    q = [float(v) for v in query]
    order = [F.asc_nulls_last("dist"), F.asc(key)]
    top = (df.where(has_length(vec, len(q)))
           .select(key, distance(metric, vec, q).alias("dist"))
           .orderBy(*order).limit(int(k)))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def knn_join(items: DataFrame, queries: DataFrame, k: int = 10, dim: int = 64,
             key: str = "item_id", vec: str = "embedding",
             carry_vector: bool = False) -> DataFrame:
    """Exact Euclidean top-k of every query: ``query_id, key, dist, rank``."""
    out = block_topk(items, queries.select("query_id", F.col(vec).alias("embedding")),
                     k, dim, key=key, vec=vec, carry_vector=carry_vector)
    cols = ["query_id", key, "dist", "rank"] + ([vec] if carry_vector else [])
    return out.select(*cols)


def hybrid_search(items: DataFrame, queries: DataFrame, k: int = 10, dim: int = 64,
                  group_col: str = "collection", key: str = "item_id",
                  vec: str = "embedding", carry_vector: bool = False) -> DataFrame:
    """Exact top-k per query among items whose ``group_col`` equals the query's.

    Queries with a null group value return nothing. One very large group is
    split into several blocks.
    """
    out = block_topk(items, queries.where(F.col(group_col).isNotNull()), k, dim, key=key, vec=vec,
                     places=(group_col,), carry_vector=carry_vector)
    return out.select("query_id", key, "dist", "rank", *([vec] if carry_vector else []))


def _centroid_matrix(centroids: DataFrame, dim: int):
    n = centroids.count()
    if n * dim > MAX_CENTROID_VALUES:
        raise ValueError(f"{n} centroids of {dim} values are too many to ship to tasks")
    pdf = centroids.select("cell_id", "centroid").orderBy("cell_id").toPandas()
    ids = pdf["cell_id"].to_numpy(dtype=np.int64)
    C = np.vstack([np.asarray(v, dtype=np.float64) for v in pdf["centroid"]])
    return ids, C


def nearest_cells(Q: np.ndarray, cell_ids: np.ndarray, C: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` nearest cells of every query, nearest first; ties to the smaller cell id."""
    out = np.empty((len(Q), min(most, len(C))), np.int64)
    step = max(1, MAX_DISTANCES // max(1, C.size))
    for at in range(0, len(Q), step):
        diff = Q[at:at + step, None, :] - C[None, :, :]
        D = np.sqrt(np.einsum("qcd,qcd->qc", diff, diff))
        order = np.lexsort((np.broadcast_to(cell_ids, D.shape), D), axis=1)
        out[at:at + step] = cell_ids[order[:, :most]]
    return out


def _probing(queries: DataFrame, centroids: DataFrame, most: int, dim: int) -> DataFrame:
    """A row of every query for each of its ``most`` nearest cells: ``cell_id, cell_rank`` besides its own columns."""
    cell_ids, C = _centroid_matrix(centroids, dim)

    def run(batches):
        for batch in batches:
            cells = nearest_cells(_matrix(batch.column("embedding"), dim), cell_ids, C, most)
            ends = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
            near = pa.ListArray.from_arrays(pa.array(ends), pa.array(cells.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, near], names=[*batch.schema.names, "cells"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in queries.schema)
    return (queries.where(has_length("embedding", dim)).mapInArrow(run, f"{schema}, cells array<int>")
            .select(*queries.columns, F.posexplode("cells").alias("cell_rank", "cell_id")).checkpoint(eager=True))


def _probed(cells: DataFrame, probing: DataFrame) -> DataFrame:
    """The cells that some query searches; a table stored by cell then reads no other cell's files."""
    wanted = [r[0] for r in probing.select("cell_id").distinct().collect()]
    return cells.where(F.col("cell_id").isin(wanted)) if wanted else cells.where(F.lit(False))


def assign_cells(items: DataFrame, centroids: DataFrame, dim: int = 64,
                 key: str = "item_id", vec: str = "embedding",
                 keep_vector: bool = False) -> DataFrame:
    """Nearest centroid of every valid vector: ``key, cell_id, dist``.

    Ties go to the smaller cell id. Rows whose vector is null or of another
    length are left out; a vector with a NaN or infinite component keeps its row,
    with a null cell and distance, and no search probes it.
    """
    cell_ids, C = _centroid_matrix(centroids, dim)
    out_fields = [pa.field(key, pa.int64()), pa.field("cell_id", pa.int32()),
                  pa.field("dist", pa.float64())]
    if keep_vector:
        out_fields.append(pa.field(vec, pa.list_(pa.float32())))
    out_schema = pa.schema(out_fields)

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            A = _matrix(batch.column(vec), dim)
            r, c, d = candidates(A, C, 1)
            keep = top_per_row(r, cell_ids[c], d, 1)
            cells, dist = np.zeros(len(A), dtype=np.int32), np.zeros(len(A))
            lost = np.ones(len(A), dtype=bool)
            cells[r[keep]], dist[r[keep]], lost[r[keep]] = cell_ids[c[keep]], d[keep], False
            cols = [batch.column(key), pa.array(cells, mask=lost), pa.array(dist, mask=lost)]
            if keep_vector:
                cols.append(batch.column(vec))
            yield pa.RecordBatch.from_arrays(cols, schema=out_schema)

    schema = f"{key} bigint, cell_id int, dist double"
    if keep_vector:
        schema += f", {vec} array<float>"
    return items.where(has_length(vec, dim)).select(key, vec).mapInArrow(run, schema)


def store_by_cell(cells: DataFrame, path: str) -> DataFrame:
    """Write vectors grouped by cell (one folder per cell) and read them back.

    A search that probes a few cells then reads only their folders. Ranges of
    (cell, hash of the key) spread a crowded cell over several tasks.
    """
    spread = F.xxhash64(*[c for c in cells.columns if c != "cell_id"][:1])
    (cells.repartitionByRange("cell_id", spread).write.mode("errorifexists")
     .option("compression", "zstd").partitionBy("cell_id").parquet(path))
    return cells.sparkSession.read.parquet(path)


def ann_search(cells: DataFrame, queries: DataFrame, centroids: DataFrame,
               k: int = 10, probes=1, dim: int = 64, key: str = "item_id",
               vec: str = "embedding", carry_vector: bool = False) -> DataFrame:
    """Approximate top-k: each query searches only its ``probes`` nearest cells.

    ``cells`` holds ``key, cell_id, embedding`` (for instance the output of
    :func:`store_by_cell`). ``probes`` may be a list, giving one result per
    probe count (column ``probes``) from a single scan.
    """
    settings = sorted({int(p) for p in (probes if isinstance(probes, (list, tuple)) else [probes])})
    probing = _probing(queries.select("query_id", "embedding"), centroids, max(settings), dim)
    out = block_topk(_probed(cells, probing), probing, k, dim, key=key, vec=vec, places=("cell_id",),
                     settings=tuple(settings), carry_vector=carry_vector)
    cols = ["query_id", key, "dist", "rank"] + ([vec] if carry_vector else [])
    if isinstance(probes, (list, tuple)):
        return out.select(F.col("setting").alias("probes"), *cols)
    return out.select(*cols)


def hybrid_ann_search(cells: DataFrame, queries: DataFrame, centroids: DataFrame,
                      k: int = 10, probes=4, dim: int = 64,
                      group_col: str = "collection", key: str = "item_id",
                      vec: str = "embedding", carry_vector: bool = False) -> DataFrame:
    """Approximate filtered search: probe the nearest cells, keep the query's group.

    ``cells`` holds ``key, cell_id, embedding, <group_col>``. Queries with a
    null group value return nothing; a query may get fewer than k rows. ``probes``
    may be a list, as in :func:`ann_search`.
    """
    several = isinstance(probes, (list, tuple))
    settings = sorted({int(p) for p in (probes if several else [probes])})
    asked = queries.where(F.col(group_col).isNotNull()).select("query_id", "embedding", group_col)
    probing = _probing(asked, centroids, max(settings), dim)
    out = block_topk(_probed(cells, probing), probing, k, dim, key=key, vec=vec, places=("cell_id", group_col),
                     settings=tuple(settings), carry_vector=carry_vector)
    cols = ["query_id", key, "dist", "rank"] + ([vec] if carry_vector else [])
    return out.select(F.col("setting").alias("probes"), *cols) if several else out.select(*cols)


def train_cells(items: DataFrame, n_cells: int = 64, dim: int = 64,
                init: DataFrame | None = None, iterations: int = 10, seed: int = 42,
                vec: str = "embedding", key: str = "item_id") -> DataFrame:
    """Learn cell centroids with Lloyd iterations: ``cell_id, centroid``.

    Starts from ``init`` (a ``cell_id, centroid`` table) when given, so the
    mean squared distance to the nearest centroid never exceeds that of the
    starting centroids; otherwise from ``n_cells`` rows drawn by a seeded hash.
    Each iteration is one scan: tasks add up their vectors per nearest cell in
    NumPy and only those per-cell sums are shuffled. A cell that loses all its
    vectors keeps its previous centroid.
    """
    spark = items.sparkSession
    pts = items.where(has_length(vec, dim)).select(key, vec)
    if init is None:
        from ..functions.hashing import uniform
        start = (pts.orderBy(uniform("cell-init", key, seed=seed)).limit(n_cells)
                 .toPandas())
        cell_ids = np.arange(len(start), dtype=np.int64)
        C = np.vstack([np.asarray(v, dtype=np.float64) for v in start[vec]])
    else:
        cell_ids, C = _centroid_matrix(init, dim)
    sum_schema = pa.schema([pa.field("cell_id", pa.int64()), pa.field("n", pa.int64()),
                            pa.field("s", pa.list_(pa.float64()))])
    for _ in range(iterations):
        ids_now, C_now = cell_ids.copy(), C.copy()

        def partial_sums(batches, ids_now=ids_now, C_now=C_now):
            S = np.zeros_like(C_now)
            N = np.zeros(len(ids_now), dtype=np.int64)
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                A = _matrix(batch.column(vec), dim)
                r, c, d = candidates(A, C_now, 1)
                keep = top_per_row(r, ids_now[c], d, 1)
                rows, cells = r[keep], c[keep]
                np.add.at(S, cells, A[rows])
                np.add.at(N, cells, 1)
            used = np.nonzero(N)[0]
            if used.size:
                offsets = np.arange(0, (used.size + 1) * dim, dim, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids_now[used]), pa.array(N[used]),
                     pa.ListArray.from_arrays(pa.array(offsets),
                                              pa.array(S[used].reshape(-1)))],
                    schema=sum_schema)

        def total(table: pa.Table) -> pa.Table:
            vectors = _matrix(table.column("s"), dim)
            return pa.table({"cell_id": table.column("cell_id")[:1], "n": [sum(table.column("n").to_pylist())],
                             "s": pa.array([vectors.sum(0).tolist()], pa.list_(pa.float64()))})

        schema = "cell_id bigint, n bigint, s array<double>"
        sums = (pts.select(vec).mapInArrow(partial_sums, schema).groupBy("cell_id").applyInArrow(total, schema)
                .toPandas())
        pos = {int(c): i for i, c in enumerate(cell_ids)}
        for cid, n, s in zip(sums["cell_id"], sums["n"], sums["s"]):
            if n > 0:
                C[pos[int(cid)]] = np.asarray(s, dtype=np.float64) / float(n)
    rows = [(int(c), [float(x) for x in v]) for c, v in zip(cell_ids, C.astype(np.float32))]
    return spark.createDataFrame(rows, "cell_id int, centroid array<float>")


def mean_squared_distance(items: DataFrame, centroids: DataFrame, dim: int = 64,
                          key: str = "item_id", vec: str = "embedding") -> float:
    """Mean squared distance from each valid vector to its nearest centroid."""
    row = assign_cells(items, centroids, dim, key, vec).agg(
        F.avg(F.col("dist") * F.col("dist"))).first()
    return float(row[0]) if row[0] is not None else float("nan")

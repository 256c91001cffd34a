"""From a layout to a published map: tiles, deciles, manifest and status.

``map_points`` clips, scales and jitters 2-D positions, splits them into the
level-of-detail pyramid and only then joins the attributes (late
materialisation: the pyramid moves three columns, not the whole row).
``publish_map`` stores the tiles, computes the deciles, writes the manifest
last and records the map's status as ``live``, or ``failed`` on error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import layout as L
from ..operators import pyramid as Y
from ..operators import stats as ST
from ..operators import umap as U
from ..sources import ingest as I
from ..sources import tiles as TS

STATUS_SCHEMA = ("projection_id string, status string, number_points bigint, "
                 "error string, logged_at timestamp")


def map_points(items: DataFrame, layout: DataFrame | None = None, key: str = "item_id",
               vec: str = "embedding", cap: int = Y.DEFAULT_CAP, seed: int = 42,
               dim: int = 64) -> DataFrame:
    """Tiled map points: ``ix, x, y, z, tx, ty`` and the ``user_`` attributes.

    ``layout`` is a raw ``(ix, x, y)`` table; without one, the first two
    components of each valid vector are used.
    """
    raw = layout if layout is not None else L.first_two_components(items, key, vec, dim)
    bounds = L.clip_bounds(raw)
    jittered = L.edge_jitter(raw, bounds, seed)
    tiles = Y.build_pyramid(jittered, cap=cap, seed=seed)
    attrs = L.tile_attributes(items, key, vec)
    return L.attach_attributes(tiles, attrs)


def _status(spark: SparkSession, path: str, projection_id: str, status: str,
            number_points: int, error: str | None) -> None:
    row = [(projection_id, status, int(number_points), error,
            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, STATUS_SCHEMA).coalesce(1).write.mode("append").json(path)


def publish_map(points: DataFrame | Callable[[], DataFrame], root: str, projection_id: str,
                record_start: bool = True, spark: SparkSession | None = None) -> dict:
    """Store tiles, deciles and manifest under ``root``; record the status.

    ``points`` may be a function that makes them (then ``spark`` is needed), so
    that an error on the way to the points is recorded as well.

    Returns ``{"status", "number_points", "points", "manifest"}``; on error
    the status is ``failed`` (with the message) and the error is raised.
    """
    spark = spark or points.sparkSession
    root = root.rstrip("/")
    paths = {"points": f"{root}/points", "manifest": f"{root}/manifest",
             "status": f"{root}/status"}
    if record_start:
        _status(spark, paths["status"], projection_id, "creating", 0, None)
    try:
        TS.write_tiles(points() if callable(points) else points, paths["points"])
        stored = spark.read.parquet(paths["points"])
        cols = ST.continuous_columns(stored, exclude=("x", "y", "ix", "z", "tx", "ty"))
        stats = ST.column_deciles(stored, cols)
        index = Y.tile_index(stored)
        n = stored.count()
        TS.write_manifest(index, stats, paths["manifest"])
    except Exception as exc:
        _status(spark, paths["status"], projection_id, "failed", 0, str(exc))
        raise
    _status(spark, paths["status"], projection_id, "live", n, None)
    return {"status": "live", "number_points": n, **paths}


def read_status(spark: SparkSession, root: str) -> DataFrame:
    """The status log of a published map, latest last."""
    return spark.read.schema(STATUS_SCHEMA).json(f"{root.rstrip('/')}/status").orderBy("logged_at")


def build_map(items: DataFrame, root: str, projection_id: str, key: str = "item_id",
              vec: str = "embedding", cap: int = Y.DEFAULT_CAP, shards: int = 8,
              seed: int = 42) -> dict:
    """Turn a vector table into a published map under ``root``.

    Validates the source (a failing check fails the build), snapshots it in
    key-hash shards, lays the vectors out in 2-D by their neighbour graph,
    tiles the layout with the attributes, and publishes tiles, deciles and
    manifest. The status log under ``root/status`` goes from ``creating`` to
    ``live``, or to ``failed`` with the error, which is then raised.
    """
    spark = items.sparkSession
    root = root.rstrip("/")
    status = f"{root}/status"
    _status(spark, status, projection_id, "creating", 0, None)
    try:
        report = I.require_valid(I.validate_source(items, key))
        I.snapshot_table(items, key, f"{root}/snapshot", shards)
        source = I.read_snapshot(spark, f"{root}/snapshot", items.schema).drop("shard")
        layout = U.vector_layout(source, key, vec, report["dimension"], seed).checkpoint(eager=True)
        points = map_points(source, layout, key, vec, cap, seed, report["dimension"])
    except Exception as exc:
        _status(spark, status, projection_id, "failed", 0, str(exc))
        raise
    return publish_map(points, root, projection_id, record_start=False)

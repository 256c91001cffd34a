"""Spark session helpers and the shared work folder.

Jobs that must cut lineage or store intermediate results use the folder named
by ``spark.checkpoint.dir``. On a cluster that folder must be shared storage;
a local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall times, AQE, and a window group limit
# large enough that per-tile top-m filters (m up to the tile capacity) are cut
# map-side before the shuffle.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
}


def get_spark(master: str = "local[8]", app: str = "vecatlas",
              shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session.

    Also makes sure checkpoints have a folder (see :func:`checkpoint_root`).
    """
    for key, value in JOB_CONF.items():
        if key == "spark.sql.optimizer.windowGroupLimitThreshold":
            current = spark.conf.get(key, "1000")
            if int(current) >= int(value):
                continue
        spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only where none is configured.

    Reads ``spark.checkpoint.dir`` first. A local session with no setting gets
    a new temporary folder; a cluster session without one is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        configured = tempfile.mkdtemp(prefix="vecatlas-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"

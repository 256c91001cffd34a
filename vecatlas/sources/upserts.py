"""Stored tables kept current by merging batches of rows into them.

Parquet folders have no ``MERGE``, so a keyed table is stored as the reduced
rows of each batch, one folder per batch (``batch=<id>``), and read back by
folding all folders with the table's merge rule. Every merge rule used here
is commutative, associative and idempotent (a winner by a total order, a
minimum, a de-duplication), so:

* a batch writes only its own rows: the cost of an upsert grows with the
  batch, not with the table;
* a replayed batch overwrites its own folder, so a restart after a failure
  neither loses nor repeats rows;
* the table read back is the same for any split of the input into batches,
  in any order.

``compact`` folds the folders written so far into a base folder; later reads
start from the newest base, which bounds their work. A base comes into use only
once it is complete and holds as many rows as the table had.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Reducer = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A keyed table under ``root`` with merge rule ``reduce`` (rows -> one row per key).

    ``fold`` may shorten the table further when it is compacted; it is ``reduce`` unless given.
    """

    def __init__(self, root: str, schema: str, reduce: Reducer, view: Reducer | None = None, fold: Reducer | None = None):
        self.root = root.rstrip("/")
        self.schema = schema
        self.reduce = reduce
        self.view = view
        self.fold = fold or reduce

    def _file_system(self, spark: SparkSession):
        """(file system that holds the table, its class of paths)."""
        Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), Path

    def _folders(self, spark: SparkSession) -> list[str]:
        """Committed folders to read: the latest compacted base and the batches after it."""
        fs, Path = self._file_system(spark)
        path = Path(self.root)
        if not fs.exists(path):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        done = sorted(n for n in names if fs.exists(Path(Path(path, n), "_SUCCESS")))
        bases = [n for n in done if n.startswith("base=")]
        since = bases[-1].split("=", 1)[1] if bases else ""
        batches = [n for n in done if n.startswith("batch=") and n.split("=", 1)[1] > since]
        return bases[-1:] + batches

    def stored(self, spark: SparkSession) -> DataFrame:
        """All stored rows, before the merge rule is applied."""
        folders = self._folders(spark)
        if not folders:
            return spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/{name}" for name in folders]
        return spark.read.schema(self.schema).parquet(*paths)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: one row per key (and the table's view, if any)."""
        current = self.reduce(self.stored(spark))
        return self.view(current) if self.view is not None else current

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Merge ``batch`` (rows of ``schema``) in; replaying a ``batch_id`` replaces its rows."""
        names = batch.sparkSession.createDataFrame([], self.schema).columns
        rows = self.reduce(batch.select(*[F.col(c) for c in names]))
        (rows.write.mode("overwrite").option("compression", "zstd")
         .parquet(f"{self.root}/batch={int(batch_id):012d}"))

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Fold the base and batches up to ``batch_id`` into a new base.

        Later reads start from that base. It is written under another name and
        gets its own once its rows are counted; if the count differs or the run
        fails, the table stays as it was. Older folders are left in place for
        readers that are still using them.
        """
        fs, Path = self._file_system(spark)
        base = f"{self.root}/base={int(batch_id):012d}"
        if fs.exists(Path(base)):
            return  # a repeated batch
        folded = self.fold(self.stored(spark))
        new = f"{self.root}/new-{uuid4().hex}"
        folded.write.option("compression", "zstd").parquet(new)
        before, after = folded.count(), spark.read.schema(self.schema).parquet(new).count()
        if before != after:
            raise RuntimeError(f"{new} holds {after} rows instead of {before}")
        if not fs.rename(Path(new), Path(base)):
            raise RuntimeError(f"{new} could not be renamed to {base}")

"""Where a run keeps the tables it writes.

Tables go under the folder the session names in ``spark.checkpoint.dir`` (a shared
folder on a cluster), so a lost executor never loses a materialized stage. Only a
local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir`` of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for written tables"
            )
        root = tempfile.mkdtemp(prefix="queuecast-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class TableStore:
    """Folder of the tables one run writes; each run gets its own sub-folder."""

    def __init__(self, spark: SparkSession, base: str | None = None):
        self.spark = spark
        root = base.rstrip("/") if base else storage_root(spark)
        self.base = f"{root}/queuecast-run-{uuid.uuid4().hex[:12]}" if base is None else root
        # Only a folder this store made itself may be removed by it.
        self.owned = base is None
        self.written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return a DataFrame reading it back.

        Reading back cuts the lineage: later stages restart from these files.
        """
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self.written.add(name)
        return self.spark.read.parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Delete tables that this store wrote and that nothing reads any more."""
        for name in self.written.intersection(names):
            self._delete(self.path(name))
            self.written.remove(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def remove(self) -> None:
        """Delete this run's own folder (never a folder given by the caller).

        Call it once nothing reads the run's tables any more: DataFrames returned by
        the run read these files lazily.
        """
        if self.owned:
            self._delete(self.base)

    def _delete(self, folder: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            fs.delete(path, True)

"""Stored tables that streaming jobs update once per micro-batch, safely under replay.

A table is a folder of versions ``v=<n>``; a micro-batch with id ``b`` reads the
newest complete version below its own number and writes version ``b + 1`` with
overwrite. A replayed batch (after a failure or restart) therefore recomputes the
same version from the same predecessor: nothing is counted twice and nothing is
lost. A version is complete once Spark has written its ``_SUCCESS`` marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


class VersionedTable:
    """A Parquet table kept as numbered, immutable versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        """Numbers of the complete versions, ascending."""
        fs, p = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v="):
                success = st.getPath().suffix("/_SUCCESS")
                if fs.exists(success):
                    out.append(int(name[2:]))
        return sorted(out)

    def latest(self, below: int | None = None) -> int | None:
        vs = [v for v in self.versions() if below is None or v < below]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame:
        """Version ``version`` (default: the newest); an empty table if there is none."""
        v = self.latest() if version is None else version
        if v is None:
            return self.empty()
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={v}")

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as version ``version`` (replacing a partial or earlier write of it)."""
        df.select(*[c.split(" ")[0] for c in self.schema.split(", ")]).write.mode("overwrite").parquet(
            f"{self.path}/v={version}"
        )
        return self.read(version)

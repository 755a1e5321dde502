"""Making the package importable by the Python workers that run grouped fits."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to every executor once per Spark application (``addPyFile``)."""
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="queuecast-pkg-"), "queuecast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join("queuecast", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)

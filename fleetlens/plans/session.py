"""Session helpers: making the package importable on Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_CONF = "fleetlens.shipped"


def ship_package(spark: SparkSession) -> None:
    """Add this package to the session's Python path on every executor, once per session.

    Only the per-route search and the stream state handlers run Python on
    executors; they import ``fleetlens`` there. When the package is installed
    on the cluster (or shipped with ``--py-files``) this is a harmless repeat.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="fleetlens-pkg-"), "fleetlens.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(out)
    spark.conf.set(_SHIPPED_CONF, "true")

"""Where jobs write their durable outputs (feature table, model, reports, rejects).

Outputs go under the shared folder that the cluster names in
``spark.checkpoint.dir`` (or ``fleetlens.workspace`` when set), so every
executor can read what another wrote and a lost executor loses nothing. Only
when neither is set (a local session, as in tests) is a fresh private folder
made and registered as the checkpoint folder too.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "fleetlens.workspace"


def workspace_root(spark: SparkSession) -> str:
    """The workspace folder; also makes sure ``DataFrame.checkpoint`` has a folder to write to."""
    sc = spark.sparkContext
    root = spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root and not re.match(r"local(\[|$)", sc.master):
        raise ValueError(f"set spark.checkpoint.dir or {WORKSPACE_CONF} to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="fleetlens-")
        spark.conf.set(WORKSPACE_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """The table written to the checkpoint folder, so that later steps neither repeat its work nor lose it with an executor."""
    workspace_root(df.sparkSession)
    return df.checkpoint()


def dataset_area(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for outputs derived from one input folder, stable across runs."""
    tag = hashlib.sha1((data_dir if "://" in data_dir else os.path.abspath(data_dir)).encode()).hexdigest()[:12]
    return "/".join([workspace_root(spark), "fleetlens", tag, *parts])


#: Part of every stored output's key. Raise it when typed tables, features or the model change for the same input.
STORE_VERSION = 4


def input_fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Short hash of the input files' sizes and modification times (cheap metadata only) and of STORE_VERSION.

    The metadata comes from the file system that Spark uses for the folder, so it also
    follows changes behind a URI.
    """
    h = hashlib.sha1(str(STORE_VERSION).encode())
    for name in names:
        for ext in (".parquet", ".csv"):
            fs, path = _file_system(spark, f"{data_dir.rstrip('/')}/{name}{ext}")
            if fs.exists(path):
                for f in sorted((str(x.getPath()), x.getLen(), x.getModificationTime()) for x in fs.listStatus(path)):
                    h.update(repr(f).encode())
    return h.hexdigest()[:12]


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark uses for it."""
    fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is one file, not a folder, on the file system that Spark uses for it."""
    fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller wrote in this run."""
    fs, jpath = _file_system(spark, path)
    fs.delete(jpath, True)


def complete_folders(spark: SparkSession, folder: str, last: str = "") -> list[str]:
    """Subfolders whose output named ``last`` (or themselves) was written to the end, in order of their names."""
    fs, path = _file_system(spark, folder)
    copies = sorted(str(x.getPath()) for x in fs.listStatus(path)) if fs.exists(path) else []
    return [c for c in copies if path_exists(spark, "/".join(filter(None, [c, last, "_SUCCESS"])))]


def complete_copy(spark: SparkSession, folder: str, last: str = "") -> str | None:
    """The first of the complete subfolders, if there is one."""
    return next(iter(complete_folders(spark, folder, last)), None)


def stored(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table kept in ``folder``; made and written there when no complete copy exists.

    Each attempt writes a folder of its own, so an interrupted or concurrent one does no harm.
    """
    complete = complete_copy(spark, folder)
    if complete is None:
        complete = f"{folder}/{uuid.uuid4().hex}"
        make().write.parquet(complete)
    return spark.read.parquet(complete)


def write_outcome(spark: SparkSession, data_dir: str, job: str, results: DataFrame, rejects: DataFrame) -> DataFrame:
    """Writes a run's results and rejects side by side in a new folder; returns the written results."""
    run = dataset_area(spark, data_dir, job, uuid.uuid4().hex)
    rejects.write.parquet(f"{run}/rejects")
    results.write.parquet(f"{run}/results")
    return spark.read.parquet(f"{run}/results")


def write_validated(spark: SparkSession, data_dir: str, job: str, validated: DataFrame) -> DataFrame:
    """Writes validated rows (column ``valid``), and those that are not valid once more as rejects; returns the former."""
    run = dataset_area(spark, data_dir, job, uuid.uuid4().hex)
    validated.write.parquet(f"{run}/results")
    written = spark.read.parquet(f"{run}/results")
    written.where("not valid").write.parquet(f"{run}/rejects")
    return written

"""Versioned table storage: readers see a whole old or a whole new version.

A stored table lives under ``<root>/<name>/`` as one sub-folder per version.
A version is written completely by one Spark job and is only committed when
the job's output committer writes its ``_SUCCESS`` marker; readers pick the
newest committed version. A run that stops half-way leaves an uncommitted
folder that no reader ever sees, and rerunning it simply writes a new version.
Version names sort by creation time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def workspace(spark: SparkSession) -> str:
    """Shared folder for job outputs and stream checkpoints, named by the cluster.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    failing that, a session on one machine uses a ``vintagelab`` folder in its
    warehouse. A cluster must name the folder: its machines would otherwise each
    write to their own disk.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if not warehouse or not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return warehouse.rstrip("/") + "/vintagelab"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def write_text_at_once(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small file that readers see whole or not at all: it is renamed into place."""
    fs, draft = _fs(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(draft, _fs(spark, f"{folder}/{name}")[1]):
        raise OSError(f"could not write {folder}/{name}")


def committed_versions(spark: SparkSession, table_root: str) -> list[str]:
    fs, p = _fs(spark, table_root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            name = status.getPath().getName()
            if name.startswith("v") and fs.exists(status.getPath().suffix("/" + SUCCESS)):
                names.append(name)
    return sorted(names)


def write_version(df: DataFrame, root: str, name: str, version: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name``; returns its path."""
    version = version or new_version()
    path = f"{root.rstrip('/')}/{name}/{version}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_path(spark: SparkSession, root: str, name: str) -> str | None:
    versions = committed_versions(spark, f"{root.rstrip('/')}/{name}")
    return f"{root.rstrip('/')}/{name}/{versions[-1]}" if versions else None


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the newest committed version of a stored table."""
    path = latest_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(path)

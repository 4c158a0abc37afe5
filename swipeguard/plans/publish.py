"""Publish a table as immutable versions that readers switch to at once.

Plain file tables cannot be updated in place, and overwriting a table that is
being read is refused.  Each publish therefore writes a new version folder
``<root>/v=<utc time>-<random>``; Spark writes the folder's ``_SUCCESS`` marker
only after the job commits, so a version is complete exactly when the marker
exists.  Readers take the newest complete version; earlier versions stay
readable until an operator removes them.  Version names sort by time, so two
concurrent publishers never pick the same name.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of the complete versions under ``root``, oldest first."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)
            if fs.exists(marker):
                found.append(f"{root.rstrip('/')}/{name}")
    return sorted(found)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what ``folder`` holds; none if it doesn't exist."""
    fs, hpath = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def new_version(root: str, mark: str = "") -> str:
    """Path of a version to be written under ``root`` now; it ends in ``mark``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}{mark and '-'}{mark}"


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None, mark: str = "",
            fmt: str = "parquet") -> str:
    """Write ``df`` as a new version under ``root``; returns the version path, which ends in ``mark``."""
    path = new_version(root, mark)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version under ``root``."""
    versions = complete_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete version published under {root}")
    return spark.read.parquet(versions[-1])

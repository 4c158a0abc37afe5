"""Incremental imports of a change table, driven by a recorded mark.

* Append mode: import rows whose check column exceeds the last mark; the next
  mark is the largest value imported (or the old mark if nothing came).
* Last-modified mode: import rows changed at or after a time and merge them
  into a snapshot, one row per key (see :func:`operators.state.merge_changes`).

Marks are kept as a small append-only table (one row per run); the current mark
is the newest row for the import's name.  Landed rows are written per import
mark with dynamic partition overwrite, so re-running an import replaces its own
rows instead of adding a second copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKS_DDL = "name STRING, mark STRING, recorded_at TIMESTAMP"


def rows_after(changes: DataFrame, check_col: str, last_value) -> DataFrame:
    """Rows whose check column is strictly greater than ``last_value`` (pushed to the scan)."""
    return changes.where(F.col(check_col) > F.lit(last_value))


def rows_since(changes: DataFrame, check_col: str, since) -> DataFrame:
    """Rows whose check column is at or after ``since``."""
    return changes.where(F.col(check_col) >= F.lit(since))


def next_mark(rows: DataFrame, check_col: str, last_value):
    """Largest check value among ``rows``, or ``last_value`` if there are none."""
    top = rows.agg(F.max(check_col).alias("m")).first()["m"]
    return last_value if top is None else top


def land_increment(rows: DataFrame, landing_root: str, mark_col: str, mark_value) -> None:
    """Write one import's rows under its own mark, replacing a previous run of it."""
    (rows.withColumn(mark_col, F.lit(str(mark_value))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(mark_col).parquet(landing_root))


def record_mark(spark: SparkSession, marks_root: str, name: str, mark) -> None:
    """Append this run's mark to the marks table."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(name, str(mark), now)], MARKS_DDL) \
        .write.mode("append").parquet(marks_root)


def read_mark(spark: SparkSession, marks_root: str, name: str, default: str | None = None):
    """The newest recorded mark of ``name`` (as text), or ``default``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(marks_root)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return default
    row = (spark.read.schema(MARKS_DDL).parquet(marks_root).where(F.col("name") == name).orderBy(F.col("recorded_at").desc()).limit(1).first())
    return default if row is None else row["mark"]

"""Read the screening tables from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet``.  Only the columns a job needs
are selected by its callers, so Parquet column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("card_member", "member_score", "score_updates", "postcodes", "card_transactions",
          "transaction_stream")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One screening table as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))

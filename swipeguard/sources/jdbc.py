"""Copy tables from the card database over JDBC.

Reads are split over parallel key ranges with Spark's partitioned JDBC reader.
The bounds only shape the split: the first range is open below and the last
open above, so keys outside the bounds are still read, and every row is read
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_split(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
               num_partitions: int, properties: dict | None = None) -> DataFrame:
    """The whole table, read in ``num_partitions`` parallel ranges of ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=dict(properties or {}))


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest key, asked of the database itself (one small query)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)

"""Columnar landing, ORC staging and named external tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def land_columnar(df: DataFrame, path: str, fmt: str = "parquet", compression: str = "zstd",
                  partition_by: list[str] | None = None) -> None:
    """Write ``df`` as compressed columnar files at ``path``, replacing earlier contents."""
    if fmt not in ("parquet", "orc"):
        raise ValueError(f"columnar format must be parquet or orc, not {fmt}")
    writer = df.write.mode("overwrite").format(fmt).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_columnar(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def write_orc_snappy(df: DataFrame, path: str) -> None:
    """Stage a table as Snappy-compressed ORC (Spark's own default is zstd)."""
    land_columnar(df, path, fmt="orc", compression="snappy")


def overwrite_external_table(spark: SparkSession, name: str, location: str, df: DataFrame,
                             fmt: str = "parquet") -> DataFrame:
    """Declare ``name`` over ``location`` if absent, then replace its whole contents.

    Returns the table as read by name.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt} LOCATION '{location}'")
    df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)
    return spark.table(name)

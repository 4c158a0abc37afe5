"""Running totals over a whole table in a given order, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from swipeguard.session import work_dir


def with_running_start(df: DataFrame, order: list[str], size_col: str, start_col: str) -> DataFrame:
    """``df`` plus the sum of ``size_col`` over all rows before each row in ``order``.

    The rows are range-partitioned and stored, so that their partition numbers are
    fixed; each partition is then summed by itself and shifted by the total of the
    partitions before it.  Only those totals, one row per partition, are broadcast.
    ``order`` must name a total order, and ``df`` should be narrow.
    """
    spark = df.sparkSession
    path = work_dir(spark, "ordered")
    (df.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id())
     .write.parquet(path))
    ranged = spark.read.schema(df.withColumn("range_no", F.lit(0)).schema).parquet(path)
    totals = ranged.groupBy("range_no").agg(F.sum(size_col).alias("range_total"))
    before = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("range_no", F.coalesce(F.sum("range_total").over(before), F.lit(0))
                           .alias("range_start"))
    inside = (Window.partitionBy("range_no").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.join(F.broadcast(shifts), "range_no")
            .withColumn(start_col, F.col("range_start")
                        + F.coalesce(F.sum(size_col).over(inside), F.lit(0)))
            .drop("range_no", "range_start"))

"""The postcode dimension.

The postcode file lists five-digit, zero-padded codes; transactions carry
integer postcodes.  The dimension is keyed by the integer value ('00746' is
746).  When a code is listed more than once, the later line is a correction and
supplies every column, its nulls included.

A national postcode list is small, so joins against it broadcast it, but only after its
row count has been checked against a limit: a broadcast passes through the Spark driver
once per join.  Longer lists, such as those of many countries, meet the other side by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension the library will broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000

_COLUMNS = ["postcode", "latitude", "longitude", "city", "state_name", "post_id", "line_no"]


def postcode_dimension(postcode_file: DataFrame) -> DataFrame:
    """One row per integer postcode, taken from its last line in the file."""
    keyed = postcode_file.withColumn("postcode", F.col("postcode").try_cast("int")) \
        .where(F.col("postcode").isNotNull())
    latest = F.max_by(F.struct(*[c for c in _COLUMNS if c != "postcode"]), F.col("line_no"))
    return (keyed.groupBy("postcode").agg(latest.alias("r"))
            .select("postcode", *[F.col(f"r.{c}").alias(c) for c in _COLUMNS if c != "postcode"]))


def checked_broadcast(dim: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
                      bound: DataFrame | None = None) -> DataFrame:
    """``broadcast(dim)`` if it has at most ``limit`` rows, else ``dim`` marked for joins by key.

    ``bound`` may name a frame with at least as many rows as ``dim`` whose count
    is cheaper (the raw file, counted from Parquet footers, bounds the dimension
    built from it).
    """
    if (bound if bound is not None else dim).count() <= limit:
        return F.broadcast(dim)
    return dim.hint("shuffle_hash")


def is_broadcast(dim: DataFrame) -> bool:
    """Whether ``dim`` is marked to be broadcast, as :func:`checked_broadcast` does."""
    return dim._jdf.queryExecution().analyzed().toString().startswith("ResolvedHint (strategy=broadcast)")


def coordinates(dim: DataFrame, prefix: str = "") -> DataFrame:
    """Coordinates keyed by postcode, with column names carrying ``prefix``."""
    return dim.select(F.col("postcode").alias(f"{prefix}postcode"),
                      F.col("latitude").alias(f"{prefix}latitude"),
                      F.col("longitude").alias(f"{prefix}longitude"))

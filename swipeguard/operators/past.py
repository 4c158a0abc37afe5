"""The genuine transactions that came before each moment of a card.

A busy card's history is cut into days.  Each day is walked by itself and takes over the
newest transactions of the days before it, so no task holds all rows of a card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .profile import LAST_N


def _newest_before(groups: DataFrame, keys: list[str], at: str, n: int) -> DataFrame:
    """Add ``upto`` (the ``n`` newest so far, where the group adds any) and ``past`` (those before it).

    Each group brings its own newest entries in ``newest``; ``n`` groups that bring any are enough.
    ``groups`` should be partitioned by ``keys``, else the lists of the first window are shuffled for the second.
    """
    filled = F.size("newest") > 0
    recent = Window.partitionBy(*keys, filled).orderBy(at).rowsBetween(1 - n, 0)
    before = Window.partitionBy(*keys).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    upto = F.slice(F.flatten(F.reverse(F.collect_list("newest").over(recent))), 1, n)
    return (groups.withColumn("upto", F.when(filled, upto))
            .withColumn("past", F.last("upto", ignorenulls=True).over(before)))


def genuine_past(candidates: DataFrame, moments: DataFrame, n: int = LAST_N) -> DataFrame:
    """``moments`` with ``past``, the card's ``n`` newest genuine transactions strictly before ``at``.

    ``past`` holds their amount, postcode and time, newest first, with ties ranked as in the
    profile build; it is empty for a card's first moments.  All columns of ``moments`` travel along,
    as that takes far less than bringing the lists to them.  Moments without a card are left out.
    """
    fields = ["pos_id", "postcode", "amount"]
    known = candidates.select("card_id", F.col("transaction_time").alias("at"), *fields, F.lit(True).alias("known"))
    asked = moments.select("card_id", "at", F.struct(*[c for c in moments.columns if c != "card_id"]).alias("moment"))
    # One shuffle by card and day serves the ranking, the grouping and the windows.
    rows = (known.unionByName(asked, allowMissingColumns=True)
            .withColumn("day", F.to_date("at")).repartition("card_id", "day"))
    tied = Window.partitionBy("card_id", "day", "at", "known").orderBy(*[F.col(c).desc_nulls_last() for c in fields])
    entry = F.when(F.col("known"), F.struct("place", "amount", "postcode", "at"))
    times = (rows.withColumn("place", F.row_number().over(tied)).where(F.col("known").isNull() | (F.col("place") <= n))
             .groupBy("card_id", "day", "at")
             .agg(F.sort_array(F.collect_list(entry)).alias("newest"), F.collect_list("moment").alias("moments")))
    inside = _newest_before(times, ["card_id", "day"], "at", n)
    none = F.array().cast(inside.schema["newest"].dataType)
    days = inside.groupBy("card_id", "day").agg(
        F.coalesce(F.max_by("upto", F.when(F.col("upto").isNotNull(), F.col("at"))), none).alias("newest"))
    earlier = _newest_before(days.repartition("card_id"), ["card_id"], "day", n) \
        .select("card_id", "day", F.col("past").alias("earlier"))
    past = F.slice(F.concat(F.coalesce("past", none), F.coalesce("earlier", none)), 1, n)
    return (inside.join(earlier, ["card_id", "day"])
            .select("card_id", past.alias("past"), F.explode("moments").alias("moment"))
            .select("card_id", "moment.*", "past"))

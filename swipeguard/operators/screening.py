"""Screening: from raw messages to scorable rows, rules and verdicts.

Rules (all comparisons strict and unrounded):

* Rule 1, limit: the amount is above the card's upper control limit.
* Rule 2, score: the holder's credit score is below 200.
* Rule 3, speed: travel from the card's last genuine place is faster than
  0.25 km/s; no elapsed time (or negative time) counts as infinitely fast.

A message is ``FRAUD`` if any rule fires, else ``GENUINE``.  Messages that
cannot be scored get a ``reject_reason`` instead of a status, the first of
``bad_payload``, ``bad_timestamp``, ``no_profile``, ``unknown_postcode``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.decode import decode_payload
from ..functions.geo import SPEED_LIMIT_KMPS, distance_km, elapsed_seconds, speed_kmps
from ..sources.postcodes import coordinates, is_broadcast

SCORE_FLOOR = 200
FRAUD, GENUINE_STATUS = "FRAUD", "GENUINE"
MESSAGE_KEY = ["kafka_partition", "kafka_offset"]
ARRIVAL_ORDER = ["broker_ts", "kafka_partition", "kafka_offset"]


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per log record: rows equal in partition and offset are copies."""
    return log.dropDuplicates(MESSAGE_KEY)


def decoded_messages(log: DataFrame) -> DataFrame:
    """Distinct messages with their decoded fields, event time and ``decode_ok``."""
    return decode_payload(distinct_messages(log))


def rule_ucl(amount: Column, ucl: Column) -> Column:
    return amount > ucl


def rule_score(score: Column, floor: int = SCORE_FLOOR) -> Column:
    return score < F.lit(floor)


def rule_speed(speed: Column, limit: float = SPEED_LIMIT_KMPS) -> Column:
    return speed > F.lit(limit)


def verdict(*flags: Column) -> Column:
    """``FRAUD`` if any flag is true, else ``GENUINE``."""
    any_flag = flags[0]
    for flag in flags[1:]:
        any_flag = any_flag | flag
    return F.when(any_flag, F.lit(FRAUD)).otherwise(F.lit(GENUINE_STATUS))


def profile_columns(profile: DataFrame, keep=()) -> DataFrame:
    """The profile renamed for joining onto messages (``keep`` lists extra key columns)."""
    return profile.select("card_id", "ucl", F.col("postcode").alias("profile_postcode"),
                          F.col("transaction_time").alias("profile_time"), "score",
                          F.lit(True).alias("has_profile"), *keep)


def with_coordinates(df: DataFrame, dim: DataFrame, postcode_col: str, prefix: str) -> DataFrame:
    """Left-join coordinates of ``postcode_col`` as ``<prefix>latitude/longitude``."""
    coords = coordinates(dim, "_c_")
    joined = df.join(coords, F.col(postcode_col) == F.col("_c_postcode"), "left")
    return (joined.withColumnRenamed("_c_latitude", f"{prefix}latitude")
            .withColumnRenamed("_c_longitude", f"{prefix}longitude")
            .drop("_c_postcode"))


def score_in_force() -> Column:
    """The card's score when the message arrived: its newest step by then, else the profile's."""
    begun = F.filter("score_steps", lambda step: step.starts <= F.col("broker_ts"))
    return F.when(F.size(begun) > 0, F.get(begun, F.size(begun) - 1).getField("score")).otherwise(F.col("score"))


def reject_reason() -> Column:
    """First reason a message cannot be scored, or null."""
    no_profile = (F.col("has_profile").isNull() | F.col("ucl").isNull() | F.col("score").isNull())
    unknown = (F.col("latitude").isNull() | F.col("longitude").isNull()
               | F.col("prev_latitude").isNull() | F.col("prev_longitude").isNull())
    return (F.when(~F.col("decode_ok"), F.lit("bad_payload"))
            .when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
            .when(no_profile, F.lit("no_profile"))
            .when(unknown, F.lit("unknown_postcode")))


def screening_input(decoded: DataFrame, profile: DataFrame, dim: DataFrame,
                    join_col: str = "card_id", extra_keys=(),
                    spread: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Decoded messages joined to profile and coordinates, with reasons and static rules.

    Rules 1 and 2 depend only on the message and the profile, so they are set
    here; rule 3 depends on the card's running state.  ``join_col`` names the
    message column matched with the profile's card id (the fold joins on its
    partitioning key so the join reuses that shuffle); ``extra_keys`` are
    further columns both sides carry and must match on.  ``spread`` partitions the
    messages; nothing after it moves them again.  A profile with
    ``score_steps`` gives each message the score in force at its arrival, and ``limits``
    of a profile are passed on.
    """
    stepped = "score_steps" in profile.columns
    more = [c for c in ("score_steps", "limits") if c in profile.columns]
    prof = profile_columns(profile, [*extra_keys, *more]).withColumnRenamed("card_id", "_p_card_id")
    # A card's last place is looked up once, not for each of its messages.
    prof = with_coordinates(prof, dim, "profile_postcode", "prev_")
    if is_broadcast(dim):  # such a lookup leaves messages where they are
        df = with_coordinates(spread(decoded), dim, "postcode", "")
    else:
        df = spread(with_coordinates(decoded, dim, "postcode", ""))
    cond = F.col(join_col) == F.col("_p_card_id")
    for k in extra_keys:
        prof = prof.withColumnRenamed(k, f"_p_{k}")
        cond = cond & (F.col(k) == F.col(f"_p_{k}"))
    cond = cond & F.col("card_id").isNotNull()
    # Profiles grow with the cards, so they meet the messages by key and are never gathered whole.
    df = df.join(prof.hint("shuffle_hash"), cond, "left").drop("_p_card_id", *[f"_p_{k}" for k in extra_keys])
    if stepped:
        df = df.withColumn("score", score_in_force()).drop("score_steps")
    df = df.withColumn("reject_reason", reject_reason())
    scorable = F.col("reject_reason").isNull()
    return (df.withColumn("rule_ucl", F.when(scorable, rule_ucl(F.col("amount"), F.col("ucl"))))
            .withColumn("rule_score", F.when(scorable, rule_score(F.col("score")))))


def unscorable_rows(screen: DataFrame) -> DataFrame:
    """Messages that cannot be scored, each with its first reason and raw payload."""
    return (screen.where(F.col("reject_reason").isNotNull())
            .select(*MESSAGE_KEY, "payload", "reject_reason"))


def frozen_profile_scoring(screen: DataFrame) -> DataFrame:
    """Score every scorable message against its card's profile as built.

    No state is carried between messages: the previous place and time are the
    profile's for every message of a card.  Fully vectorised; no Python.
    """
    df = screen.where(F.col("reject_reason").isNull())
    dist = distance_km(F.col("latitude"), F.col("longitude"), F.col("prev_latitude"),
                       F.col("prev_longitude"))
    secs = elapsed_seconds(F.col("event_time"), F.col("profile_time"))
    df = (df.withColumn("distance_km", dist).withColumn("seconds", secs)
          .withColumn("speed_kmps", speed_kmps(F.col("distance_km"), F.col("seconds")))
          .withColumn("rule_speed", rule_speed(F.col("speed_kmps"))))
    df = df.withColumn("status", verdict(F.col("rule_ucl"), F.col("rule_score"), F.col("rule_speed")))
    return df.select(*MESSAGE_KEY, "card_id", "amount", "postcode", "event_time", "ucl", "score",
                     F.col("profile_postcode").alias("prev_postcode"),
                     F.col("profile_time").alias("prev_time"), "distance_km", "seconds",
                     "speed_kmps", "rule_ucl", "rule_score", "rule_speed", "status")

"""Reports for the people who look after cards and terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeparse import parse_history_time
from ..operators.profile import card_limits, genuine_candidates, last_n_genuine
from ..operators.screening import FRAUD, GENUINE_STATUS
from .inputs import Inputs


def unscreenable_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose payments can't be screened whatever they are, what is missing, and how many messages that blocked.

    The reason is the first gap: the card wasn't issued, has no member, its member no score, it has
    no genuine history or none with an amount, or its last place has no known coordinates.
    """
    inp = Inputs(spark, data_dir)
    blocked = inp.decoded.where("decode_ok").groupBy("card_id").agg(F.count("*").alias("blocked_count"))
    issued = inp.card_member.select("card_id", "member_id", F.lit(True).alias("issued"))
    scores = inp.member_score.select(F.col("member_id").alias("scored"), "score")
    limits = card_limits(last_n_genuine(genuine_candidates(inp.history))).select("card_id", "ucl", "postcode",
                                                                                  F.lit(True).alias("has_history"))
    places = inp.dim.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(F.col("postcode").alias("place"))
    cards = (issued.join(blocked, "card_id", "full_outer").join(scores, F.col("member_id") == F.col("scored"), "left")
             .join(limits, "card_id", "left").join(places, F.col("postcode") == F.col("place"), "left"))
    gaps = {"not_issued": "issued", "no_member": "member_id", "no_score": "score", "no_history": "has_history",
            "no_amount": "ucl", "unknown_postcode": "place"}
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(name)) for name, c in gaps.items()])
    return cards.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "card_id", "member_id", "reason", F.coalesce("blocked_count", F.lit(0)).alias("blocked_count"))


def compromised_terminals(spark: SparkSession, data_dir: str, window_days: int = 30) -> DataFrame:
    """Per terminal, how many cards that paid there had recorded fraud within ``window_days``, against all terminals.

    ``lift`` compares the share of such cards with the share over all visits of all terminals;
    a high one at a terminal with many cards hints that cards are copied there.
    """
    rows = (Inputs(spark, data_dir).history.select("card_id", "pos_id", "status", parse_history_time(
        F.col("transaction_dt")).alias("at")).where(F.col("at").isNotNull() & F.col("status").isin(GENUINE_STATUS, FRAUD)))
    # Each day of a card is searched by itself and then told of the next fraud after it, so that
    # a busy card's rows need not meet in one task.
    times = (rows.groupBy("card_id", "at").agg(F.max(F.col("status") == FRAUD).alias("fraud"))
             .withColumn("day", F.to_date("at")).withColumn("fraud_at", F.when(F.col("fraud"), F.col("at"))))
    later = Window.partitionBy("card_id", "day").orderBy("at").rowsBetween(1, Window.unboundedFollowing)
    days = times.groupBy("card_id", "day").agg(F.min("fraud_at").alias("first_fraud"))
    next_days = Window.partitionBy("card_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumn("after_day", F.min("first_fraud").over(next_days)).select("card_id", "day", "after_day")
    next_fraud = (times.withColumn("same_day", F.min("fraud_at").over(later)).join(days, ["card_id", "day"])
                  .select("card_id", "at", F.coalesce("same_day", "after_day").alias("next_fraud")))
    seconds = F.unix_seconds("next_fraud") - F.unix_seconds("at")
    visits = (rows.where((F.col("status") == GENUINE_STATUS) & F.col("pos_id").isNotNull())
              .join(next_fraud, ["card_id", "at"]).groupBy("pos_id", "card_id")
              .agg(F.max(F.coalesce(seconds <= window_days * 86400, F.lit(False))).alias("followed")))
    terminals = visits.groupBy("pos_id").agg(F.count("*").alias("card_count"),
                                             F.count_if("followed").alias("later_fraud_count"))
    overall = terminals.agg(F.sum("later_fraud_count").alias("f"), F.sum("card_count").alias("n"))
    share = F.col("later_fraud_count") / F.col("card_count")
    return terminals.crossJoin(F.broadcast(overall)).select(  # one row
        "pos_id", "card_count", "later_fraud_count", F.when(F.col("f") > 0, share / (F.col("f") / F.col("n"))).alias("lift"))

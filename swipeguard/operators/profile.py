"""Batch layer: build one screening profile per card.

A profile holds the card's upper control limit (mean plus three population
standard deviations of its ten latest genuine amounts), the place and time of
its latest genuine transaction, and its holder's credit score.

The whole build is one lazy plan.  The ranking window, the limit aggregate and
the last-place pick all key on ``card_id``, so they share one shuffle; the
per-card top-10 is pushed below that shuffle (``WindowGroupLimit`` runs on each
map partition first), so a very busy card ships at most ten rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparse import parse_history_time

GENUINE = "GENUINE"
LAST_N = 10


def genuine_history(history: DataFrame) -> DataFrame:
    """Past transactions whose status is exactly ``GENUINE`` (case and blanks matter).

    Five columns, copied unchanged; the time text is not parsed here.
    """
    return (history.where(F.col("status") == F.lit(GENUINE))
            .select("card_id", "amount", "postcode", "transaction_dt", "status"))


def genuine_candidates(ledger: DataFrame) -> DataFrame:
    """Genuine rows with a usable time, as ranking input.

    ``ledger`` has ``card_id, amount, postcode, pos_id, status`` and either an
    ``event_time`` column or the year-first ``transaction_dt`` text.
    """
    time_col = (F.col("event_time") if "event_time" in ledger.columns
                else parse_history_time(F.col("transaction_dt")))
    return (ledger.where(F.col("status") == F.lit(GENUINE))
            .select("card_id", "amount", "postcode", "pos_id", time_col.alias("transaction_time"))
            .where(F.col("transaction_time").isNotNull()))


def last_n_genuine(candidates: DataFrame, n: int = LAST_N) -> DataFrame:
    """Each card's ``n`` newest genuine rows, rank 1 the newest.

    Ties in time are broken by pos_id, then postcode, then amount, all
    descending with nulls last, so the ranking does not depend on input order
    except between rows equal on all four.
    """
    order = Window.partitionBy("card_id").orderBy(
        F.col("transaction_time").desc_nulls_last(), F.col("pos_id").desc_nulls_last(),
        F.col("postcode").desc_nulls_last(), F.col("amount").desc_nulls_last())
    return (candidates.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("card_id", "rank", "amount", "postcode", "pos_id", "transaction_time"))


def _ucl(amount: str = "amount", deviations: float = 3.0):
    return F.avg(amount) + F.lit(float(deviations)) * F.stddev_pop(amount)


def card_ucl(last_ten: DataFrame) -> DataFrame:
    """Upper control limit per card: mean + 3 * population stddev of its amounts."""
    return (last_ten.groupBy("card_id")
            .agg(F.count("amount").alias("n_amounts"), _ucl().alias("ucl")))


def last_location(last_ten: DataFrame) -> DataFrame:
    """Postcode and time of each card's newest genuine row (its rank-1 row)."""
    return last_ten.where(F.col("rank") == 1).select("card_id", "postcode", "transaction_time")


def card_limits(last_ten: DataFrame, multipliers: Sequence[float] = ()) -> DataFrame:
    """Limit and last place per card in one aggregate over the ranked rows.

    With ``multipliers``, ``limits`` holds the limits at so many standard deviations above the mean.
    """
    more = [F.array(*[_ucl(deviations=m) for m in multipliers]).alias("limits")] if multipliers else []
    place = F.min_by(F.struct("postcode", "transaction_time"), F.col("rank"))
    return (last_ten.groupBy("card_id")
            .agg(F.count("amount").alias("n_amounts"), _ucl().alias("ucl"), place.alias("place"), *more)
            .select("card_id", "n_amounts", "ucl", F.col("place.postcode").alias("postcode"),
                    F.col("place.transaction_time").alias("transaction_time"), *(["limits"] if more else [])))


def card_score(card_member: DataFrame, member_score: DataFrame) -> DataFrame:
    """Each card with its holder's score; cards without a score row are absent.

    Both tables grow with the customers, so neither is gathered whole for the join.
    """
    cards = card_member.where(F.col("member_id").isNotNull()).select("card_id", "member_id")
    return cards.join(member_score.select("member_id", "score").hint("merge"), "member_id", "inner") \
        .select("card_id", "member_id", "score")


def card_profile(scores: DataFrame, ucl: DataFrame, location: DataFrame) -> DataFrame:
    """Inner match of the three staged tables; a card missing any gets no profile."""
    return (scores.select("card_id", "score")
            .join(ucl.select("card_id", "ucl"), "card_id")
            .join(location.select("card_id", "postcode", "transaction_time"), "card_id")
            .select("card_id", "ucl", "postcode", "transaction_time", "score"))


def build_profile(ledger: DataFrame, card_member: DataFrame, member_score: DataFrame,
                  multipliers: Sequence[float] = ()) -> DataFrame:
    """The whole profile build as one plan: ledger and dimensions in, profiles out.

    With ``multipliers``, profiles also hold the ``limits`` that :func:`card_limits` gives for them.
    """
    limits = card_limits(last_n_genuine(genuine_candidates(ledger)), multipliers)
    scores = card_score(card_member, member_score)
    return (scores.select("card_id", "score").join(limits.hint("merge"), "card_id")
            .select("card_id", "ucl", "postcode", "transaction_time", "score", *(["limits"] if multipliers else [])))

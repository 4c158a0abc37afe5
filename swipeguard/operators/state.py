"""Moving profiles forward: last genuine place and time, and credit scores.

Both updates are per-key "newest wins" merges, expressed as one aggregate with
``max_by`` (which Spark pre-aggregates on the map side, so a key with very many
updates still ships one row per map task) followed by a left join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ["broker_ts", "kafka_partition", "kafka_offset"]


def latest_genuine(screened: DataFrame) -> DataFrame:
    """Per card, postcode and event time of its last GENUINE message in arrival order."""
    genuine = screened.where(F.upper(F.col("status")) == F.lit("GENUINE"))
    last = F.max_by(F.struct("postcode", "event_time"), F.struct(*ARRIVAL))
    return (genuine.groupBy("card_id").agg(last.alias("g"))
            .select("card_id", F.col("g.postcode").alias("new_postcode"),
                    F.col("g.event_time").alias("new_time")))


def upsert_last_genuine(profile: DataFrame, screened: DataFrame) -> DataFrame:
    """Profiles whose place and time move to their latest genuine scored message.

    Limit and score stay; cards without a profile gain none.
    """
    return move_profiles(profile, latest_genuine(screened))


def move_profiles(profile: DataFrame, places: DataFrame) -> DataFrame:
    """Profiles with the place and time that ``places(card_id, new_postcode, new_time)`` holds for their card."""
    has = F.col("new_time").isNotNull()
    return (profile.join(places.select("card_id", "new_postcode", "new_time"), "card_id", "left")
            .withColumn("postcode", F.when(has, F.col("new_postcode")).otherwise(F.col("postcode")))
            .withColumn("transaction_time", F.when(has, F.col("new_time")).otherwise(F.col("transaction_time")))
            .select(*profile.columns))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Score changes, one row per change number (equal change numbers are copies)."""
    return changes.dropDuplicates(["change_id"])


def score_snapshot(member_score: DataFrame) -> DataFrame:
    """A member-score table as a snapshot carrying the change it came from (none)."""
    return member_score.select("member_id", "score", F.lit(None).cast("timestamp").alias("updated_at"),
                               F.lit(None).cast("bigint").alias("change_id"))


def _newest():
    """Order in which a member's rows replace each other; the snapshot's own score comes first."""
    return F.struct(F.col("change_id").isNotNull().alias("is_change"),
                    F.coalesce("updated_at", F.lit("0001-01-01").cast("timestamp")).alias("t"),
                    F.coalesce("change_id", F.lit(-1).cast("bigint")).alias("c"))


def merge_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Per member, the newest of its snapshot row and its changes.

    A change beats the snapshot's own score; among changes the latest
    ``updated_at`` wins, ties broken by the larger change number.  Because the
    snapshot keeps the winning change's time and number, merging changes in
    several increments gives the same result as merging them at once.
    """
    rows = snapshot.select("member_id", "score", "updated_at", "change_id").unionByName(
        distinct_changes(changes).select("member_id", "score", "updated_at", "change_id"))
    best = F.max_by(F.struct("score", "updated_at", "change_id"), _newest())
    return (rows.groupBy("member_id").agg(best.alias("b"))
            .select("member_id", F.col("b.score").alias("score"),
                    F.col("b.updated_at").alias("updated_at"), F.col("b.change_id").alias("change_id")))


def refresh_profile_scores(profile: DataFrame, card_member: DataFrame,
                           snapshot: DataFrame) -> DataFrame:
    """Profiles with each card's score taken from its member's snapshot row.

    Limit, place and time stay; no card gains or loses a profile.  A member
    whose newest change withdrew the score gets a null score.
    """
    holders = card_member.select("card_id", "member_id")
    scores = snapshot.select("member_id", F.col("score").alias("new_score"),
                             F.col("change_id").alias("applied_change"))
    joined = profile.join(holders, "card_id", "left").join(scores, "member_id", "left")
    score = F.when(F.col("applied_change").isNotNull(), F.col("new_score")).otherwise(F.col("score"))
    return joined.select("card_id", "ucl", "postcode", "transaction_time", score.alias("score"))


def with_score_steps(profile: DataFrame, card_member: DataFrame, snapshot: DataFrame,
                     changes: DataFrame) -> DataFrame:
    """Profiles plus ``score_steps``: the scores that replace ``score`` later, and from when.

    ``changes`` carry ``starts``, the time from which screening knows them.  Changes with
    one start are merged first, so a member keeps at most one step per refresh; each step
    holds the newest score of the snapshot and all changes known by then.
    """
    changed = distinct_changes(changes)
    rows = (snapshot.join(changed.select("member_id").distinct(), "member_id", "left_semi")
            .select("member_id", "score", "updated_at", "change_id", F.lit(None).cast("timestamp").alias("starts"))
            .unionByName(changed.select("member_id", "score", "updated_at", "change_id", "starts")))
    merged = rows.groupBy("member_id", "starts").agg(
        F.max(F.struct(_newest().alias("order"), F.col("score"))).alias("newest"))
    so_far = Window.partitionBy("member_id").orderBy("starts").rowsBetween(Window.unboundedPreceding, 0)
    steps = (merged.withColumn("newest", F.max("newest").over(so_far)).where("starts IS NOT NULL")
             .groupBy("member_id")
             .agg(F.array_sort(F.collect_list(F.struct("starts", "newest.score"))).alias("score_steps")))
    holders = card_member.select("card_id", "member_id").distinct()
    return profile.join(holders.join(steps, "member_id").drop("member_id"), "card_id", "left")

"""Screening jobs over the stored message table.

The stateful verdicts come from one sorted per-card fold
(:mod:`swipeguard.operators.fold`); everything else here is built-in
DataFrame work on its output or on the decoded messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.decode import decode_payload
from ..functions.geo import distance_km
from ..functions.keys import message_rowid
from ..functions.render import transaction_line, verdict_line
from ..functions.timeparse import parse_history_time, parse_stream_time
from ..operators import screening as S
from ..operators.fold import last_genuine_state as fold
from ..operators.state import upsert_last_genuine
from ..schemas import SCREENED_COLUMNS
from ..session import work_dir
from . import ledger
from .inputs import Inputs
from .publish import publish, read_current

MESSAGE_KEY = S.MESSAGE_KEY


def postcode_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postcode file as a dimension keyed by integer postcode, last line wins."""
    return Inputs(spark, data_dir).postcodes.select(
        "postcode", "latitude", "longitude", "city", "state_name", "post_id", "line_no")


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message's payload decoded into typed fields."""
    return Inputs(spark, data_dir).decoded.select(
        *MESSAGE_KEY, "broker_ts", "card_id", "member_id", "amount", "pos_id", "postcode",
        "transaction_dt", "event_time", "decode_ok")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A replay-safe 32-hex-digit id per distinct message."""
    msgs = S.distinct_messages(Inputs(spark, data_dir).message_log.select(*MESSAGE_KEY))
    return msgs.select(*MESSAGE_KEY, message_rowid(F.col("kafka_partition"),
                                                   F.col("kafka_offset")).alias("rowid"))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (source, time text) with its strictly parsed UTC instant."""
    inp = Inputs(spark, data_dir)
    hist = inp.history.select(F.lit("history").alias("source"), "transaction_dt") \
        .where(F.col("transaction_dt").isNotNull()).distinct() \
        .withColumn("event_time", parse_history_time(F.col("transaction_dt")))
    stream = inp.decoded.where(F.col("transaction_dt").isNotNull()) \
        .select(F.lit("stream").alias("source"), "transaction_dt").distinct() \
        .withColumn("event_time", parse_stream_time(F.col("transaction_dt")))
    return hist.unionByName(stream)


def profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decodable message with its card's profile, null fields when it has none."""
    return Inputs(spark, data_dir).screen.where(F.col("decode_ok")).select(
        *MESSAGE_KEY, "card_id", "ucl", "profile_postcode", "profile_time", "score")


def postcode_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of each decodable message's postcode and its profile's last postcode."""
    return Inputs(spark, data_dir).screen.where(F.col("decode_ok")).select(
        *MESSAGE_KEY, "postcode", "latitude", "longitude",
        F.col("profile_postcode").alias("prev_postcode"), "prev_latitude", "prev_longitude")


def unscorable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be scored, with the first reason; written to quarantine."""
    inp = Inputs(spark, data_dir)
    rejects = S.unscorable_rows(inp.screen)
    path = work_dir(spark, "quarantine")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def frozen_profile_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scorable message against its card's profile as built, no carried state."""
    return S.frozen_profile_scoring(Inputs(spark, data_dir).screen)


def rule_ucl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 1 per scorable message: amount above the card's limit."""
    return frozen_profile_scoring(spark, data_dir).select(*MESSAGE_KEY, "amount", "ucl", "rule_ucl")


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 2 per scorable message: holder's score below 200."""
    return frozen_profile_scoring(spark, data_dir).select(*MESSAGE_KEY, "score", "rule_score")


def postcode_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance for each distinct (postcode, previous postcode) pair scored against profiles."""
    inp = Inputs(spark, data_dir)
    pairs = S.frozen_profile_scoring(inp.screen).select("postcode", "prev_postcode").distinct()
    dim = inp.dim
    a = dim.select(F.col("postcode").alias("pa"), F.col("latitude").alias("la"),
                   F.col("longitude").alias("oa"))
    b = dim.select(F.col("postcode").alias("pb"), F.col("latitude").alias("lb"),
                   F.col("longitude").alias("ob"))
    joined = pairs.join(a, F.col("postcode") == F.col("pa")).join(b, F.col("prev_postcode") == F.col("pb"))
    return joined.select("postcode", "prev_postcode",
                         distance_km(F.col("la"), F.col("oa"), F.col("lb"), F.col("ob")).alias("distance_km"))


def last_genuine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message scored in arrival order against per-card state, or rejected."""
    return Inputs(spark, data_dir).screened.select(*SCREENED_COLUMNS)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).screened.where(F.col("status").isNotNull())


def travel_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds and km/s from each card's last genuine transaction to each scored one."""
    return _scored(spark, data_dir).select(
        *MESSAGE_KEY, "distance_km", (F.col("event_secs") - F.col("prev_secs")).alias("seconds"),
        "speed_kmps")


def rule_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 3 per scored message: faster than 0.25 km/s since the last genuine place."""
    return _scored(spark, data_dir).select(*MESSAGE_KEY, "speed_kmps", "rule_speed")


def verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three rule flags and the verdict per scored message."""
    return _scored(spark, data_dir).select(*MESSAGE_KEY, "rule_ucl", "rule_score", "rule_speed",
                                           "status")


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored messages timed at or before their card's last genuine time."""
    df = _scored(spark, data_dir).where(F.col("event_secs") <= F.col("prev_secs"))
    return df.select(*MESSAGE_KEY, "card_id", "event_time", "prev_time",
                     (F.col("prev_secs") - F.col("event_secs")).alias("lateness_seconds"), "status")


def format_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decodable message as card,amount,member,pos,postcode,time."""
    dec = Inputs(spark, data_dir).decoded.where(F.col("decode_ok"))
    return dec.select(*MESSAGE_KEY, transaction_line(
        F.col("card_id"), F.col("amount"), F.col("member_id"), F.col("pos_id"), F.col("postcode"),
        F.col("transaction_dt")).alias("line"))


def feed_lines(screened: DataFrame) -> DataFrame:
    """``<transaction> --> <status>`` for each scored message."""
    scored = screened.where(F.col("status").isNotNull())
    line = transaction_line(F.col("card_id"), F.col("amount"), F.col("member_id"), F.col("pos_id"),
                            F.col("postcode"), F.col("transaction_dt"))
    return scored.select(*MESSAGE_KEY, verdict_line(line, F.col("status")).alias("line"))


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with last place and time moved to their latest genuine scored message."""
    inp = Inputs(spark, data_dir)
    return upsert_last_genuine(inp.profile, inp.screened)


def batch_replay_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole message table as one batch, writing ledger, quarantine and card state.

    The profile is published first and read back, so the fold and the card-state
    update share one build; the fold runs once, its output is written as a work
    table, and the three sinks and the returned rows are read from it.
    """
    inp = Inputs(spark, data_dir)
    root = work_dir(spark, "batch_replay")
    publish(inp.profile, f"{root}/profile")
    profile = read_current(spark, f"{root}/profile")
    fold(decode_payload(inp.message_log), profile, inp.dim).write.mode("overwrite") \
        .parquet(f"{root}/screened")
    screened = spark.read.parquet(f"{root}/screened")
    ledger.ledger_table(spark, f"{root}/ledger").write(ledger.stream_rows(screened, 0), 0)
    (screened.where(F.col("reject_reason").isNotNull())
     .select(*MESSAGE_KEY, "payload", "reject_reason")
     .write.mode("overwrite").parquet(f"{root}/quarantine"))
    upsert_last_genuine(profile, screened).write.mode("overwrite").parquet(f"{root}/card_state")
    return screened.select(*SCREENED_COLUMNS)


def rule_hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of scored, fraud and genuine verdicts and of each rule's hits."""
    s = _scored(spark, data_dir)

    def hits(c):
        return F.count(F.when(F.col(c), 1))

    return (s.groupBy(F.to_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("scored_count"),
                 F.count(F.when(F.col("status") == "FRAUD", 1)).alias("fraud_count"),
                 F.count(F.when(F.col("status") == "GENUINE", 1)).alias("genuine_count"),
                 hits("rule_ucl").alias("ucl_hits"), hits("rule_score").alias("score_hits"),
                 hits("rule_speed").alias("speed_hits")))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of distinct unscorable messages per reason."""
    rej = Inputs(spark, data_dir).screen.where(F.col("reject_reason").isNotNull())
    return (rej.groupBy(F.to_date("broker_ts").alias("broker_date"), "reject_reason")
            .agg(F.count(F.lit(1)).alias("message_count")))


def top_fraud_cards(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` cards with the most fraud verdicts, ties by card id."""
    per_card = (_scored(spark, data_dir).groupBy("card_id")
                .agg(F.count(F.when(F.col("status") == "FRAUD", 1)).alias("fraud_count"),
                     F.count(F.lit(1)).alias("scored_count"))
                .where(F.col("fraud_count") > 0))
    order = [F.col("fraud_count").desc(), F.col("card_id").asc()]
    top = per_card.orderBy(*order).limit(k)
    # The window runs over at most k rows, after the distributed top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "card_id",
                      "fraud_count", "scored_count")


def hot_card_report(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` busiest cards of the message log, and whether the verdict fold splits them.

    Per card: distinct decodable messages, their share of all distinct messages,
    and ``split`` when the fold's own plan for this session's shuffle partitions
    cuts the card into time slices.  Helps size partitions and slice length.
    """
    from ..operators.fold import plan_split

    inp = Inputs(spark, data_dir)
    msgs = inp.decoded
    total = msgs.count()
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    split_cards = plan_split(decode_payload(inp.message_log), n)[0]
    per_card = (msgs.where(F.col("decode_ok")).groupBy("card_id")
                .agg(F.count(F.lit(1)).alias("message_count")))
    order = [F.col("message_count").desc(), F.col("card_id").asc()]
    top = per_card.orderBy(*order).limit(k)
    split = F.col("card_id").isin(split_cards) if split_cards else F.lit(False)
    # The window runs over at most k rows, after the distributed top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "card_id",
                      "message_count", (F.col("message_count") / F.lit(max(total, 1))).alias("share"),
                      split.alias("split"))


def profile_staleness(spark: SparkSession, data_dir: str, max_age_seconds: int = 86400) -> DataFrame:
    """Age of the last genuine place and time each scored message was screened against.

    ``stale_cards`` repeats, in every row, how many cards have a message screened against a
    place older than ``max_age_seconds``.
    """
    path = work_dir(spark, "staleness")
    age = F.unix_timestamp("event_time") - F.unix_timestamp("prev_time")
    (_scored(spark, data_dir).select(*MESSAGE_KEY, "card_id", "prev_postcode", "prev_time",
                                     age.alias("age_seconds"),
                                     F.coalesce(age > max_age_seconds, F.lit(False)).alias("stale"))
     .write.parquet(path))
    aged = spark.read.schema("kafka_partition INT, kafka_offset BIGINT, card_id BIGINT, prev_postcode INT, "
                             "prev_time TIMESTAMP, age_seconds BIGINT, stale BOOLEAN").parquet(path)
    cards = aged.where("stale").agg(F.countDistinct("card_id").alias("stale_cards"))
    return aged.crossJoin(F.broadcast(cards))

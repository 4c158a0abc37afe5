"""Reports for tuning the screening rules and for checking what they flag."""

from __future__ import annotations

from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.decode import decode_payload
from ..functions.geo import SPEED_LIMIT_KMPS, distance_km
from ..functions.timeparse import parse_history_time
from ..operators.past import genuine_past
from ..operators.profile import build_profile, card_score, genuine_candidates
from ..operators.rule_counts import COUNTS, TOGETHER, rule_counts
from ..operators.screening import (ARRIVAL_ORDER, FRAUD, GENUINE_STATUS, MESSAGE_KEY, SCORE_FLOOR,
                                   with_coordinates)
from .inputs import Inputs


class RuleSetting(NamedTuple):
    """Standard deviations above the mean amount, lowest good score, and top speed in km/s."""

    limit_multiplier: float = 3.0
    score_floor: int = SCORE_FLOOR
    speed_limit: float = SPEED_LIMIT_KMPS


STANDING = RuleSetting()
#: The standing rules, and each value halved and doubled while the others stay.
SETTINGS = [STANDING, *(STANDING._replace(**{name: type(value)(value * factor)})
                        for name, value in STANDING._asdict().items() for factor in (0.5, 2))]


def rule_threshold_sweep(spark: SparkSession, data_dir: str,
                         settings: list[RuleSetting] = SETTINGS) -> DataFrame:
    """Verdict and rule counts of the whole message log under each distinct setting.

    Every setting screens all messages with a state of its own, since its verdicts decide
    which place and time the next message is compared with.  One walk over the messages
    carries the states of all settings.
    """
    inp = Inputs(spark, data_dir)
    decoded = decode_payload(inp.message_log)

    def counts(tried: tuple[RuleSetting, ...]) -> DataFrame:
        multipliers, floors, speeds = zip(*tried)
        profile = build_profile(inp.history, inp.card_member, inp.member_score, multipliers)
        found = rule_counts(decoded, profile, inp.dim, floors, speeds)
        named = spark.createDataFrame(
            [(i, float(m), int(floor), float(speed)) for i, (m, floor, speed) in enumerate(tried)],
            "setting BIGINT, limit_multiplier DOUBLE, score_floor INT, speed_limit DOUBLE")
        # A log without messages has no counts; its settings are listed all the same.
        return named.join(found, "setting", "left").select(
            "limit_multiplier", "score_floor", "speed_limit", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS])

    return reduce(DataFrame.unionByName, map(counts, batched(dict.fromkeys(settings), TOGETHER)))


def repeated_payments(screened: DataFrame) -> DataFrame:
    """FRAUD messages that repeat a payment already found GENUINE, each with that original.

    A payment is the same when all its decoded fields are, null equal to null.  It becomes
    late once it has been accepted, so a retry of it is always flagged.
    """
    earlier = (Window.partitionBy("card_id", "member_id", "amount", "pos_id", "postcode", "event_time")
               .orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1))
    accepted = F.when(F.col("status") == GENUINE_STATUS, F.struct(*MESSAGE_KEY))
    return (screened.where(F.col("status").isNotNull())
            .withColumn("original", F.last(accepted, ignorenulls=True).over(earlier))
            .where((F.col("status") == FRAUD) & F.col("original").isNotNull())
            .select(*MESSAGE_KEY, "card_id", F.col("original.kafka_partition").alias("original_partition"),
                    F.col("original.kafka_offset").alias("original_offset")))


def retry_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments flagged only because the producer sent an accepted one again."""
    return repeated_payments(Inputs(spark, data_dir).screened)


def history_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and recorded status, how many past transactions the rules would flag.

    Each usable history row is tested against its card's genuine transactions before it, as
    recorded, and its holder's score.  Rows without such a past or score count as untested.
    """
    inp = Inputs(spark, data_dir)
    at = parse_history_time(F.col("transaction_dt"))
    usable = (with_coordinates(inp.history.withColumn("at", at), inp.dim, "postcode", "")
              .where(F.col("at").isNotNull() & F.col("status").isin(GENUINE_STATUS, FRAUD)
                     & F.col("amount").isNotNull() & F.col("latitude").isNotNull()
                     & F.col("longitude").isNotNull())
              .select("card_id", "at", "status", "amount", "latitude", "longitude"))
    amounts = F.filter(F.transform("past", lambda p: p.amount), lambda a: a.isNotNull())
    count, zero = F.size("amounts"), F.lit(0.0)
    spread = F.aggregate("amounts", zero, lambda total, a: total + (a - F.col("mean")) * (a - F.col("mean")))
    tested_against = (genuine_past(genuine_candidates(inp.history), usable)
            .withColumn("amounts", amounts)
            .withColumn("mean", F.when(count > 0, F.aggregate("amounts", zero, lambda total, a: total + a) / count))
            .select(*usable.columns, (F.col("mean") + 3 * F.sqrt(spread / count)).alias("ucl"),
                    F.get("past", F.lit(0)).alias("last")))
    scores = card_score(inp.card_member, inp.member_score).select("card_id", "score")
    rows = tested_against.join(scores, "card_id", "left")
    rows = with_coordinates(rows.withColumn("last_postcode", F.col("last.postcode")), inp.dim,
                            "last_postcode", "prev_")
    tested = (F.col("ucl").isNotNull() & F.col("score").isNotNull() & F.col("prev_latitude").isNotNull()
              & F.col("prev_longitude").isNotNull())
    speed = (distance_km(F.col("latitude"), F.col("longitude"), F.col("prev_latitude"), F.col("prev_longitude"))
             / (F.unix_timestamp("at") - F.unix_timestamp("last.at")))
    # Sums in another order differ in the last digits; such amounts count as equal to the limit.
    over = F.col("amount") - F.col("ucl") > F.abs("ucl") * 1e-9
    flags = rows.select(F.trunc("at", "month").alias("month"), F.col("status").alias("recorded_status"),
                        tested.alias("tested"), (tested & over).alias("ucl_hit"),
                        (tested & (F.col("score") < SCORE_FLOOR)).alias("score_hit"),
                        (tested & (speed > SPEED_LIMIT_KMPS)).alias("speed_hit"))
    return flags.groupBy("month", "recorded_status").agg(
        F.count_if("tested").alias("tested_count"), F.count_if(~F.col("tested")).alias("untested_count"),
        F.count_if(F.col("ucl_hit") | F.col("score_hit") | F.col("speed_hit")).alias("flagged_count"),
        F.count_if("ucl_hit").alias("ucl_hits"), F.count_if("score_hit").alias("score_hits"),
        F.count_if("speed_hit").alias("speed_hits"))

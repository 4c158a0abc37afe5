"""Count the verdicts of several rule settings in one walk over the messages.

Each setting has a last genuine place of its own per card, since its verdicts decide which place
and time the next message is compared with.  But messages, their order and the starting profiles
are the same for all, so they are read, partitioned and sorted once, as for a single screening
(:mod:`swipeguard.operators.fold`), and each task returns only its counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .fold import (PLACE, PROFILE_PLACE, chunk_ends, in_walking_order, keyed_screen, left_before, of_cards, plan_split,
                   score_one, with_fold_times)
from .screening import rule_score, rule_ucl

#: Settings walked together; their flags fit in one integer per message.
TOGETHER = 32
COUNTS = ["scored_count", "fraud_count", "genuine_count", "ucl_hits", "score_hits", "speed_hits"]
_WALKED = ["fold_key", "chunk", "kafka_partition", "kafka_offset", "scorable", "over_limit", "low_score", *PLACE]


def _count(batches: Iterator[pa.RecordBatch], limits: Sequence[float], ends: list[dict]) -> Iterator[pa.RecordBatch]:
    """Counts per setting over rows in walking order; copies of a record follow each other and count once."""
    settings = list(enumerate(limits))
    key = last = None
    places: list[tuple] = []
    broken_rules: Counter = Counter()
    fast, genuine = [0] * len(limits), [0] * len(limits)
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in _WALKED]
        profile = [batch.column(c) for c in PROFILE_PLACE]
        for i, (card, chunk, part, offset, scorable, over, low, *here) in enumerate(zip(*columns)):
            if (card, chunk) != key:
                key, last = (card, chunk), None
                first = tuple(c[i].as_py() for c in profile)
                places = [left_before(left, card, chunk) or first for left in ends]
            if (part, offset) == last:
                continue
            last = part, offset
            if not scorable:
                continue
            broken_rules[over, low] += 1
            broken, here, compared = over | low, tuple(here), None
            for s, limit in settings:
                if places[s] is not compared:  # settings often agree on the last place
                    compared = places[s]
                    speed = score_one(compared, *here[1:], False, False)[1]
                if speed > limit:
                    fast[s] += 1
                elif not broken >> s & 1:
                    genuine[s] += 1
                    places[s] = here
    scored = sum(broken_rules.values())
    over, low = ([sum(n for masks, n in broken_rules.items() if masks[rule] >> s & 1) for s, _ in settings]
                 for rule in (0, 1))
    rows = [range(len(limits)), [scored] * len(limits), [scored - n for n in genuine], genuine, over, low, fast]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in rows], names=["setting", *COUNTS])


def _flags(broken: Sequence[Column]) -> Column:
    """An integer whose bit ``s`` is set where ``broken[s]`` is true."""
    return sum((F.when(rule, F.lit(1 << s)).otherwise(F.lit(0)).cast("bigint") for s, rule in enumerate(broken)),
               F.lit(0).cast("bigint"))


def rule_counts(decoded: DataFrame, profile: DataFrame, dim: DataFrame, score_floors: Sequence[int],
                speed_limits: Sequence[float]) -> DataFrame:
    """``COUNTS`` per ``setting``, numbered from 0, over all distinct scorable messages.

    ``profile`` holds each card's amount limits under the settings, in their order, in ``limits``.
    At most ``TOGETHER`` settings are counted at once.
    """
    n = int(decoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys, chunk_micros, span = plan_split(decoded, n)

    def prepared(messages: DataFrame, profiles: DataFrame) -> DataFrame:
        screen = with_fold_times(keyed_screen(messages, profiles, dim, n, hot_keys, chunk_micros, span))
        over = _flags([rule_ucl(F.col("amount"), F.get("limits", F.lit(s))) for s in range(len(speed_limits))])
        low = _flags([rule_score(F.col("score"), floor) for floor in score_floors])
        return (screen.withColumn("scorable", F.col("reject_reason").isNull())
                .withColumn("over_limit", over).withColumn("low_score", low)
                .select(*_WALKED, *PROFILE_PLACE, "broker_us", "reject_reason"))

    ends: list[dict] = [{} for _ in speed_limits]
    if hot_keys:
        hot = prepared(*of_cards(hot_keys, decoded, profile))
        ends = chunk_ends(hot.withColumn("broken", F.col("over_limit").bitwiseOR(F.col("low_score"))), list(speed_limits))
    walked = in_walking_order(prepared(decoded, profile)).drop("reject_reason").mapInArrow(
        partial(_count, limits=list(speed_limits), ends=ends), ", ".join(f"{c} BIGINT" for c in ["setting", *COUNTS]))
    return walked.groupBy("setting").agg(*[F.sum(c).alias(c) for c in COUNTS])

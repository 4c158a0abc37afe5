"""A score change counts from the import after it on, and not before."""

import datetime as dt

from pyspark.sql import functions as F

from swipeguard.functions.decode import decode_payload
from swipeguard.operators.screening import screening_input
from swipeguard.operators.state import score_snapshot, with_score_steps
from swipeguard.streaming.cycle import _import_time, import_marks

DAY = dt.datetime(2026, 1, 5)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def test_score_changes_count_from_the_next_import(spark):
    # All rows are made up for the test.
    changes = spark.createDataFrame(
        [(1, 7, 150, at(1)), (1, 7, 150, at(1)), (2, 7, 400, at(5)), (3, 7, 100, at(4.5)), (4, 7, None, at(13)),
         (5, 8, 90, at(30))],
        "change_id bigint, member_id bigint, score int, updated_at timestamp")
    marks = import_marks(changes, DAY, dt.timedelta(hours=4))
    assert marks == [(at(4), 1), (at(8), 3), (at(16), 4), (at(32), 5)]

    profile = spark.createDataFrame([(70, 900.0, 100, at(-9), 300), (80, 900.0, 100, at(-9), 300)],
                                    "card_id bigint, ucl double, postcode int, transaction_time timestamp, score int")
    members = spark.createDataFrame([(70, 7), (80, 8)], "card_id bigint, member_id bigint")
    snapshot = score_snapshot(spark.createDataFrame([(7, 300), (8, 300)], "member_id bigint, score int"))
    stepped = with_score_steps(profile, members, snapshot, changes.withColumn("starts", _import_time(marks)))

    payload = ('{"card_id":%d,"member_id":7,"amount":5.0,"pos_id":1,"postcode":100,'
               '"transaction_dt":"05-01-2026 00:00:00"}')
    times = [0, 3.99, 4, 7.99, 8, 15.99, 16]
    rows = [(0, i, at(t), "70", payload % 70) for i, t in enumerate(times)] + [(1, 0, at(20), "80", payload % 80)]
    log = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, broker_ts timestamp, "
                                      "msg_key string, payload string")
    dim = spark.createDataFrame([(100, 40.0, -70.0)], "postcode int, latitude double, longitude double")
    got = (screening_input(decode_payload(log), stepped, dim)
           .orderBy("kafka_partition", "kafka_offset").select("score", "rule_score", "reject_reason").collect())
    # Change 3 is recorded after change 2 but took effect before it, so 400 stays the newest.
    assert [r.score for r in got] == [300, 300, 150, 150, 400, 400, None, 300]
    assert [r.rule_score for r in got] == [False, False, True, True, False, False, None, False]
    assert got[6].reject_reason == "no_profile"
    assert stepped.where(F.col("score_steps").isNull()).count() == 0

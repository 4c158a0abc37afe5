"""A small hand-made screening case covering every rule boundary and reject reason.

All rows are made up for the tests.  Times are 2024, UTC.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

POSTCODES = [(1, "10001", 40.0, -74.0), (2, "10002", 41.0, -74.0), (3, "90001", 34.0, -118.0),
             (4, "33001", 27.0, -80.0)]
MEMBERS = [(1, 101), (2, 102), (3, 103), (4, 104), (5, 105), (6, 101)]
SCORES = [(101, 650), (102, 199), (103, 200), (104, 700)]


def _history():
    rows = []

    def add(card, amount, day, postcode=10001, time="12:00:00", status="GENUINE", pos=7):
        rows.append((card, 100 + card, amount, postcode, pos, f"2024-01-{day:02d} {time}", status))

    add(1, 9000.0, 1)
    add(1, 9000.0, 2)
    for day in range(3, 13):
        add(1, 90.0 if day % 2 else 110.0, day)
    add(1, 5000.0, 12, postcode=90001, time="12:30:00", status="FRAUD")
    add(2, 50.0, 12)
    add(3, 80.0, 12)
    add(4, 60.0, 12, status="FRAUD")
    add(5, 70.0, 12)
    add(6, 40.0, 12, postcode=33001)
    return rows


# (card, amount, postcode, time text) in arrival order, with the expected outcome.
STREAM = [
    (1, 120.0, 10001, "12-01-2024 13:00:00", "GENUINE"),
    (1, 131.0, 10001, "12-01-2024 14:00:00", "FRAUD"),
    (1, 50.0, 90001, "12-01-2024 15:00:00", "FRAUD"),
    (1, 50.0, 10001, "12-01-2024 15:10:00", "GENUINE"),
    (1, 50.0, 10002, "12-01-2024 15:17:24", "FRAUD"),
    (1, 50.0, 10002, "12-01-2024 15:17:25", "GENUINE"),
    (1, 50.0, 10002, "12-01-2024 15:17:25", "FRAUD"),
    (1, 50.0, 10002, "12-01-2024 15:00:00", "FRAUD"),
    (2, 10.0, 10001, "12-01-2024 13:00:00", "FRAUD"),
    (3, 80.0, 10001, "12-01-2024 13:00:00", "GENUINE"),
    (6, 40.0, 33001, "12-01-2024 12:00:01", "GENUINE"),
    (4, 10.0, 10001, "12-01-2024 13:00:00", "no_profile"),
    (2, 10.0, 99999, "12-01-2024 14:00:00", "unknown_postcode"),
    (3, 10.0, 10001, "noon", "bad_timestamp"),
]


def tables(spark: SparkSession) -> dict:
    postcodes = spark.createDataFrame(
        [(n, pc, la, lo, f"city{n}", "state", f"PO{n}") for n, pc, la, lo in POSTCODES],
        "line_no BIGINT, postcode STRING, latitude DOUBLE, longitude DOUBLE, city STRING, "
        "state_name STRING, post_id STRING")
    members = spark.createDataFrame(
        [(c, m, "2023-01-01 00:00:00", "2023-02-01 00:00:00", "United States", "Town") for c, m in MEMBERS],
        "card_id BIGINT, member_id BIGINT, member_joining_dt STRING, card_purchase_dt STRING, "
        "country STRING, city STRING")
    scores = spark.createDataFrame(SCORES, "member_id BIGINT, score INT")
    history = spark.createDataFrame(
        _history(), "card_id BIGINT, member_id BIGINT, amount DOUBLE, postcode INT, pos_id BIGINT, "
                    "transaction_dt STRING, status STRING")
    base = dt.datetime(2024, 1, 12, 16, 0, 0)
    log = []
    for seq, (card, amount, postcode, when, _) in enumerate(STREAM, start=1):
        payload = json.dumps({"card_id": card, "member_id": 100 + card, "amount": amount, "pos_id": 7,
                              "postcode": postcode, "transaction_dt": when})
        log.append((0, seq, base + dt.timedelta(seconds=seq), str(card), payload))
    messages = spark.createDataFrame(
        log, "kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, msg_key STRING, payload STRING")
    return {"postcodes": postcodes, "card_member": members, "member_score": scores,
            "card_transactions": history, "transaction_stream": messages}

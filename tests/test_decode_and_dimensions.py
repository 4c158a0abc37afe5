"""Payload decoding, strict time parsing, the postcode dimension and ranking ties."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from swipeguard.functions.decode import decode_payload
from swipeguard.functions.timeparse import parse_history_time, parse_stream_time
from swipeguard.operators.profile import genuine_candidates, genuine_history, last_n_genuine
from swipeguard.sources.postcodes import postcode_dimension

# Made-up payloads for the tests.
PAYLOADS = [
    ('{"card_id": 1, "member_id": 2, "amount": 120.0, "pos_id": 3, "postcode": 10001, '
     '"transaction_dt": "12-01-2024 13:00:00"}', True),
    ('{"card_id": "1", "amount": "11.4", "postcode": "05144", "transaction_dt": "12-01-2024 13:00:00", '
     '"channel": "swipe"}', True),
    ('{"card_id": 1, "member_id": null, "amount": 5, "postcode": 1}', True),
    ('{"card_id": 1, "amount": 5, "postcode": 1, "pos_id": "abc"}', False),
    ('{"card_id": 1, "amount": 5}', False),
    ('{"Card_id": 1, "amount": 5, "postcode": 1}', False),
    ('{"card_id": 1, "amount": "x", "postcode": 1}', False),
    ('{"card_id" 1, "amount": 5, "postcode": 1}', False),
    ('{"card_id": 1, "amount": 5, "postc', False),
    ("[1, 2]", False),
    ('{"card_id": 1, "amount": 5, "postcode": 1} junk', False),
    ('{"card_id": 1, "amount": 5, "postcode": 1}{"card_id": 2, "amount": 5, "postcode": 1}', False),
    ('{"card_id": 1, "amount": 5, "postcode": 1},"x":1', False),
    ('{"card_id": 1, "amount": 5, "postcode": 1},"end_mark":1', False),
    ('{"card_id": 1, "amount": 5, "postcode": 1},"m":{"card_id": 2, "amount": 5, "postcode": 1}', False),
    ('{"card_id": 1, "amount": 5, "postcode": 1, "note": "a }, \\"b"}', True),
    ('{"card_id": 1, "amount": 5, "postcode": 1, "more": {"a": 1}, "b": 2}', True),
    ("{'card_id': 1, 'amount': 5, 'postcode': 1}", False),
    ('[{"card_id": 1, "amount": 5, "postcode": 1}]', False),
    ('{"card_id": "1\\n", "amount": 5, "postcode": 1}', False),
    ('{"card_id": 1, "amount": "1e999", "postcode": 1}', False),
    ("", False),
    (None, False),
]


def test_decode_flags_and_values(spark):
    rows = [(0, i, dt.datetime(2024, 1, 1), None, p) for i, (p, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, "
                                     "msg_key STRING, payload STRING")
    got = {r.kafka_offset: r for r in decode_payload(df).collect()}
    for i, (_, ok) in enumerate(PAYLOADS):
        assert got[i].decode_ok is ok, (i, PAYLOADS[i][0])
        if not ok:
            assert got[i].card_id is None and got[i].event_time is None
    assert got[1].postcode == 5144 and got[1].amount == 11.4 and got[1].member_id is None
    assert got[0].event_time == dt.datetime(2024, 1, 12, 13, 0, 0)
    assert got[2].event_time is None and got[2].member_id is None


def test_strict_time_patterns(spark):
    texts = ["2025-01-05 10:00:00", "2025-1-5 10:00:00", "2025-02-30 10:00:00", "2025-01-05 24:00:00",
             " 2025-01-05 10:00:00", "05-01-2025 10:00:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = df.select(parse_history_time(F.col("t")).alias("h"), parse_stream_time(F.col("t")).alias("s")).collect()
    assert got[0].h == dt.datetime(2025, 1, 5, 10) and got[0].s is None
    assert all(r.h is None for r in got[1:])
    assert got[5].s == dt.datetime(2025, 1, 5, 10)
    assert sum(r.s is not None for r in got) == 1


def test_postcode_last_line_wins_and_integer_key(spark):
    rows = [(1, "00746", 1.0, 2.0, "a", "s", "p1"), (2, "10001", 3.0, 4.0, "b", "s", "p2"),
            (3, "00746", None, 5.0, "c", "s", "p3")]
    df = spark.createDataFrame(rows, "line_no BIGINT, postcode STRING, latitude DOUBLE, longitude DOUBLE, "
                                     "city STRING, state_name STRING, post_id STRING")
    got = {r.postcode: r for r in postcode_dimension(df).collect()}
    assert set(got) == {746, 10001}
    assert got[746].line_no == 3 and got[746].latitude is None and got[746].city == "c"


def test_genuine_is_case_sensitive_and_ties_rank_by_terminal(spark):
    rows = [(1, 1, 10.0, 5, 100, "2025-01-01 10:00:00", "GENUINE"),
            (1, 1, 20.0, 5, 300, "2025-01-01 10:00:00", "GENUINE"),
            (1, 1, 30.0, 5, None, "2025-01-01 10:00:00", "GENUINE"),
            (1, 1, 40.0, 5, 200, "2025-01-01 10:00:00", "genuine"),
            (1, 1, 50.0, 5, 200, "01-01-2025 11:00:00", "GENUINE")]
    df = spark.createDataFrame(rows, "card_id BIGINT, member_id BIGINT, amount DOUBLE, postcode INT, "
                                     "pos_id BIGINT, transaction_dt STRING, status STRING")
    assert genuine_history(df).count() == 4
    ranked = [(r.rank, r.pos_id) for r in last_n_genuine(genuine_candidates(df)).orderBy("rank").collect()]
    assert ranked == [(1, 300), (2, 100), (3, None)]


def test_empty_inputs(spark):
    df = spark.createDataFrame([], "card_id BIGINT, member_id BIGINT, amount DOUBLE, postcode INT, "
                                   "pos_id BIGINT, transaction_dt STRING, status STRING")
    assert last_n_genuine(genuine_candidates(df)).count() == 0


def test_a_filter_on_decoded_fields_parses_few_times(spark, odd):
    """Each mention of a decoded field in a filter used to parse the whole payload again, a dozen times in all."""
    decoded = decode_payload(spark.read.parquet(f"{odd}/transaction_stream.parquet")).where("decode_ok AND card_id = 7")
    filters = [line for line in decoded._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert sum(line.count("from_json(StructField(m,") for line in filters) <= 4

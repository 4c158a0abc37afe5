"""Splitting busy cards into time chunks gives exactly the sequential verdicts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import brute_force
from swipeguard.functions.decode import decode_payload
from swipeguard.operators.fold import hot_cards, last_genuine_state
from swipeguard.plans.inputs import Inputs
from swipeguard.schemas import SCREENED_COLUMNS
from test_fold_brute_force import _same


@pytest.mark.parametrize("chunk_minutes", [60 * 24, 60 * 24 * 3, 60 * 24 * 7])
def test_split_equals_sequential_walk(spark, odd, chunk_minutes):
    inp = Inputs(spark, odd)
    decoded = decode_payload(inp.message_log)
    assert hot_cards(decoded, 50), "the odd tables hold a busy card"
    split = last_genuine_state(decoded, inp.profile, inp.dim, hot_threshold=50,
                               chunk_micros=chunk_minutes * 60 * 1_000_000)
    expected, _ = brute_force.screen_tables(odd)
    _same(expected, split.select(*SCREENED_COLUMNS))


def test_chunk_length_gives_one_task_share():
    from swipeguard.operators.fold import MAX_CHUNK_MICROS, MIN_CHUNK_MICROS, chunk_length
    hour = 3_600_000_000
    # A card with a third of 3M rows over 100 hours, 300 tasks: 10k rows per task -> 1 hour chunks.
    assert chunk_length(100 * hour, 1_000_000, 3_000_000, 300) == hour
    assert chunk_length(10 ** 15, 10, 10 ** 6, 1) == MAX_CHUNK_MICROS
    assert chunk_length(1, 10 ** 9, 10, 100) == MIN_CHUNK_MICROS


def test_default_split_is_exact_on_scale_tables(spark, sf001, monkeypatch):
    from swipeguard.operators import fold
    monkeypatch.setattr(fold, "HOT_FLOOR", 100)
    inp = Inputs(spark, sf001)
    decoded = decode_payload(inp.message_log)
    assert hot_cards(decoded, 100), "the busy card is hot at this floor"
    split = last_genuine_state(decoded, inp.profile, inp.dim, partitions=64, hot_threshold=None)
    expected, _ = brute_force.screen_tables(sf001)
    _same(expected, split.select(*SCREENED_COLUMNS))


def test_report_split_flag_agrees_with_the_fold_plan(spark, sf001, monkeypatch):
    from swipeguard.operators import fold
    from swipeguard.plans.screening_jobs import hot_card_report
    monkeypatch.setattr(fold, "HOT_FLOOR", 100)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    planned, _, _ = fold.plan_split(decode_payload(Inputs(spark, sf001).message_log), n)
    flagged = [r.card_id for r in hot_card_report(spark, sf001, k=20).collect() if r.split]
    assert planned and sorted(flagged) == sorted(planned)


def test_chunks_that_depend_on_each_other_take_few_jobs(spark):
    """Made-up payments of one card at two far places in turn: only those at the place it started from are genuine."""
    log = spark.range(40 * 24 * 6).select(
        F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"),
        F.timestamp_seconds(F.lit(1_767_225_600) + F.col("id") * 600).alias("broker_ts"), F.lit("7").alias("msg_key"),
        F.format_string('{"card_id": 7, "amount": 1.0, "postcode": %d, "transaction_dt": "%s"}', F.col("id") % 2 + 1,
                        F.date_format(F.timestamp_seconds(F.lit(1_767_225_600) + F.col("id") * 600),
                                      "dd-MM-yyyy HH:mm:ss")).alias("payload"))
    profile = spark.sql("SELECT 7L card_id, 5D ucl, 1 postcode, timestamp'2025-12-31 23:00:00' transaction_time, 500 score")
    dim = spark.sql("SELECT * FROM VALUES (1, 40D, -75D), (2, 40D, -110D) AS t(postcode, latitude, longitude)")
    spark.sparkContext.setJobGroup("split", "split")
    try:
        split = last_genuine_state(decode_payload(log), profile, dim, hot_threshold=50, chunk_micros=23 * 3_600_000_000)
        counts = {tuple(r) for r in split.groupBy("postcode", "status").count().collect()}
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("split")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert counts == {(1, "GENUINE", 2880), (2, "FRAUD", 2880)}
    assert len(jobs) < 60, "the jobs don't grow with every chunk"


def test_long_postcode_lists_meet_messages_by_key(spark, odd, monkeypatch):
    """Above the limit no postcode list passes through the driver, and the verdicts stay the same."""
    from swipeguard.sources import postcodes
    inp = Inputs(spark, odd)
    monkeypatch.setattr(Inputs, "dim", postcodes.checked_broadcast(inp.postcodes, limit=1))
    for threshold in (50, None):
        split = last_genuine_state(decode_payload(inp.message_log), inp.profile, inp.dim, hot_threshold=threshold)
        assert "rightHint=(strategy=broadcast)" not in split._jdf.queryExecution().optimizedPlan().toString()
        expected, _ = brute_force.screen_tables(odd)
        _same(expected, split.select(*SCREENED_COLUMNS))
    assert postcodes.BROADCAST_ROW_LIMIT <= 100_000

"""Record lines match a plain-Python rendering; the history load keeps every line."""

from __future__ import annotations

import decimal

import pytest

from pyspark.sql import functions as F

import brute_force
from swipeguard.plans import profile_jobs, screening_jobs


def java_double(x: float) -> str:
    """Shortest round-trip decimal; scientific d.dddE<n> from 10^7 up or below 10^-3."""
    if x != 0 and (abs(x) >= 1e7 or abs(x) < 1e-3):
        t = decimal.Decimal(repr(x)).as_tuple()
        digits = "".join(map(str, t.digits)).rstrip("0") or "0"
        exp = len(t.digits) + t.exponent - 1
        return ("-" if x < 0 else "") + digits[0] + "." + (digits[1:] or "0") + "E" + str(exp)
    r = repr(x)
    return r if "." in r else r + ".0"


def text(v) -> str:
    if v is None:
        return "null"
    return java_double(v) if isinstance(v, float) else str(v)


def test_java_double_rendering():
    assert [java_double(v) for v in (120.0, 11.4, 1.0e7, 0.001, 0.0009, 12345678.9)] == \
        ["120.0", "11.4", "1.0E7", "0.001", "9.0E-4", "1.23456789E7"]


def test_transaction_lines(spark, odd):
    got = {(r.kafka_partition, r.kafka_offset): r.line for r in screening_jobs.format_records(spark, odd).collect()}
    want = {}
    for m in brute_force.rows(odd, "transaction_stream"):
        ok, d = brute_force.decode(m["payload"])
        if ok:
            want[(m["kafka_partition"], m["kafka_offset"])] = ",".join(
                text(d[c]) for c in ("card_id", "amount", "member_id", "pos_id", "postcode", "transaction_dt"))
    assert got == want


def test_profile_lines(spark, sf001):
    _, profile = brute_force.screen_tables(sf001)
    got = {r.card_id: r.line for r in profile_jobs.profile_record_lines(spark, sf001).collect()}
    assert set(got) == set(profile)
    for card, p in profile.items():
        parts = got[card].split(",")
        assert parts[0] == str(card) and parts[2] == text(p["postcode"]) and parts[3] == text(p["score"])
        assert parts[4] == p["transaction_time"].strftime("%Y-%m-%d %H:%M:%S")
        if p["ucl"] is None:
            assert parts[1] == "null"
        else:
            assert float(parts[1]) == pytest.approx(p["ucl"], rel=1e-12)


def test_verdict_feed_lines(spark, odd):
    feed = screening_jobs.feed_lines(screening_jobs.Inputs(spark, odd).screened)
    lines = feed.collect()
    assert all(" --> FRAUD" in r.line or " --> GENUINE" in r.line for r in lines)
    scored = screening_jobs.Inputs(spark, odd).screened.where(F.col("status").isNotNull()).count()
    assert len(lines) == scored


def test_hot_card_report_counts(spark, sf001):
    import collections
    report = screening_jobs.hot_card_report(spark, sf001, k=5).collect()
    counts = collections.Counter()
    seen = set()
    for m in brute_force.rows(sf001, "transaction_stream"):
        key = (m["kafka_partition"], m["kafka_offset"])
        if key in seen:
            continue
        seen.add(key)
        ok, d = brute_force.decode(m["payload"])
        if ok:
            counts[d["card_id"]] += 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert [(r.card_id, r.message_count) for r in report] == want
    assert [r.rank for r in report] == [1, 2, 3, 4, 5]
    assert report[0].share == pytest.approx(want[0][1] / len(seen))


def test_surrogate_keys_are_stable_and_distinct(spark, odd):
    first = screening_jobs.surrogate_key(spark, odd)
    again = screening_jobs.surrogate_key(spark, odd)
    assert first.exceptAll(again).count() == 0
    n = first.count()
    assert first.select("rowid").distinct().count() == n
    assert first.where(~F.col("rowid").rlike("^[0-9a-f]{32}$")).count() == 0
    distinct = spark.read.parquet(f"{odd}/transaction_stream.parquet").select(
        "kafka_partition", "kafka_offset").distinct().count()
    assert n == distinct

"""Learned fraud probabilities: held-out quality, what may influence them, and odd histories."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from swipeguard.plans import fraud_model
from swipeguard.plans.inputs import Inputs


def ranking_quality(rows, value) -> float:
    """Share of (fraud, genuine) pairs where the fraud has the higher value; ties count half."""
    fraud = [value(r) for r in rows if r.recorded_status == "FRAUD"]
    genuine = [value(r) for r in rows if r.recorded_status == "GENUINE"]
    return sum((f > g) + (f == g) / 2 for f in fraud for g in genuine) / (len(fraud) * len(genuine))


def with_history(monkeypatch, change) -> None:
    """Let the jobs see the history table as ``change`` makes it."""
    table = Inputs.table
    monkeypatch.setattr(Inputs, "table", lambda self, name: change(table(self, name)) if name == "card_transactions"
                        else table(self, name))


def scores(spark, tables):
    rows = fraud_model.learned_fraud_scores(spark, tables).collect()
    return sorted(rows, key=lambda r: [(v is None, v or 0) for v in (*r[:5], r.fraud_probability)])


def test_better_than_the_amount_and_calibrated(spark, sf001):
    rows = scores(spark, sf001)
    assert all(0 <= r.fraud_probability <= 1 for r in rows)
    known = [r for r in rows if r.amount is not None]
    assert len(known) < len(rows), "missing amounts are scored, too"
    assert ranking_quality(known, lambda r: r.fraud_probability) > ranking_quality(known, lambda r: r.amount) + 0.03
    share = sum(r.recorded_status == "FRAUD" for r in rows) / len(rows)
    assert abs(sum(r.fraud_probability for r in rows) / len(rows) - share) < 0.03


def test_later_statuses_influence_nothing(spark, odd, monkeypatch):
    before = scores(spark, odd)
    later = F.col("transaction_dt") >= "2025-10-01"
    swapped = F.when(F.col("status") == "FRAUD", "GENUINE").when(F.col("status") == "GENUINE", "FRAUD")
    with_history(monkeypatch, lambda t: t.withColumn("status", F.when(later & swapped.isNotNull(), swapped).otherwise(
        F.col("status"))))
    after = scores(spark, odd)
    assert {r.recorded_status for r in before} == {"FRAUD", "GENUINE"}
    assert [r[:5] for r in before] == [r[:5] for r in after]
    assert [r.fraud_probability for r in after] == pytest.approx([r.fraud_probability for r in before])


def test_without_known_fraud_there_is_no_probability(spark, sf0001, monkeypatch):
    with_history(monkeypatch, lambda t: t.where((F.col("transaction_dt") >= "2025-10-01") | (F.col("status") != "FRAUD")))
    rows = scores(spark, sf0001)
    assert rows and all(r.fraud_probability is None for r in rows)
    none = fraud_model.learned_fraud_scores(spark, sf0001, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    assert none.count() == 0

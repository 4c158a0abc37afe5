"""Properties: distance symmetry and range, limits above the mean, increments of score changes."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swipeguard.functions.geo import distance_km, distance_km_py
from swipeguard.operators import state as ST
from swipeguard.plans.inputs import Inputs

lat = st.floats(min_value=-90, max_value=90, allow_nan=False)
lon = st.floats(min_value=-180, max_value=180, allow_nan=False)


@settings(max_examples=200, deadline=None)
@given(lat, lon, lat, lon)
def test_distance_symmetric_finite(a1, o1, a2, o2):
    d = distance_km_py(a1, o1, a2, o2)
    assert not math.isnan(d) and d >= 0
    assert math.isclose(d, distance_km_py(a2, o2, a1, o1), rel_tol=1e-12, abs_tol=1e-9)
    assert distance_km_py(a1, o1, a1, o1) == 0.0


def test_spark_distance_matches_python_and_never_nan(spark):
    pts = [(40.0, -74.0, 41.0, -74.0), (27.0, -80.0, 27.0, -80.0), (71.9, -150.0, 71.9, -150.0),
           (34.0, -118.0, 40.0, -74.0), (None, 1.0, 2.0, 3.0), (89.9999, 10.0, -89.9999, -170.0)]
    df = spark.createDataFrame(pts, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    got = df.select(distance_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km")).collect()
    for (a, b, c, d), r in zip(pts, got):
        if a is None:
            assert r.km is None
        else:
            assert math.isclose(r.km, distance_km_py(a, b, c, d), rel_tol=1e-12, abs_tol=1e-9)
    assert got[0].km == __import__("pytest").approx(111.18957696, rel=1e-9)
    assert got[1].km == 0.0 and got[2].km == 0.0


def test_ucl_at_least_mean(spark, sf001):
    from swipeguard.operators.profile import genuine_candidates, last_n_genuine
    ten = last_n_genuine(genuine_candidates(Inputs(spark, sf001).history))
    per = ten.groupBy("card_id").agg(F.avg("amount").alias("m"),
                                     (F.avg("amount") + 3 * F.stddev_pop("amount")).alias("u"))
    assert per.where(F.col("u") < F.col("m") - 1e-9).count() == 0


def test_score_changes_in_increments_equal_all_at_once(spark, sf001):
    inp = Inputs(spark, sf001)
    base = ST.score_snapshot(inp.member_score)
    changes = inp.score_updates
    mid = changes.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY change_id)")).first()[0]
    once = ST.merge_changes(base, changes)
    first = ST.merge_changes(base, changes.where(F.col("change_id") <= mid))
    twice = ST.merge_changes(first, changes.where(F.col("change_id") > mid))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == once.select("member_id").distinct().count()


def test_removing_a_fraud_message_changes_no_other_verdict(spark, odd):
    from swipeguard.functions.decode import decode_payload
    from swipeguard.operators.fold import last_genuine_state

    inp = Inputs(spark, odd)
    full = last_genuine_state(decode_payload(inp.message_log), inp.profile, inp.dim).cache()
    frauds = full.where(F.col("status") == "FRAUD").select("kafka_partition", "kafka_offset") \
        .orderBy("kafka_partition", "kafka_offset").limit(25)
    kept_log = inp.message_log.join(frauds, ["kafka_partition", "kafka_offset"], "left_anti")
    fewer = last_genuine_state(decode_payload(kept_log), inp.profile, inp.dim)
    cols = ["kafka_partition", "kafka_offset", "status", "reject_reason", "prev_postcode", "prev_time"]
    rest = full.join(frauds, ["kafka_partition", "kafka_offset"], "left_anti").select(*cols)
    assert rest.exceptAll(fewer.select(*cols)).count() == 0
    assert fewer.select(*cols).exceptAll(rest).count() == 0

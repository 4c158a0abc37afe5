"""Plan checks: the shapes the jobs rely on at scale."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import functions as F

from swipeguard.operators.past import genuine_past
from swipeguard.operators.profile import genuine_candidates
from swipeguard.plans import ledger
from swipeguard.plans.inputs import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_build_limits_before_shuffle_and_stays_in_jvm(spark, sf001):
    plan = _plan(Inputs(spark, sf001).profile)
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_postcode_joins_are_broadcast(spark, sf001):
    plan = _plan(Inputs(spark, sf001).screen)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_fold_shuffles_messages_once(spark, sf001):
    inp = Inputs(spark, sf001)
    plan = inp.screened._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("fold_key") >= 1
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan


def _message_exchanges(plan: str) -> int:
    """Shuffles between the message-log scan and the first join above it."""
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "Scan parquet" in line and "transaction_stream" in line)
    count = 0
    for line in reversed(lines[:scan]):
        if "Join" in line:
            break
        if "Exchange" in line and "Broadcast" not in line:
            count += 1
    return count


def test_screen_and_fold_shuffle_messages_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        inp = Inputs(spark, sf001)
        for df in (inp.screen, inp.screened):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert _message_exchanges(plan) == 1, plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_only_postcodes_are_gathered_whole(spark, sf001):
    inp = Inputs(spark, sf001)
    for df, postcode_joins in ((inp.profile, 0), (inp.screen, 2), (inp.screened, 2)):
        df.collect()  # joins are settled while a query runs
        plan = _plan(df).split("== Initial Plan ==")[0]
        assert plan.count("BroadcastHashJoin") == postcode_joins, plan


def test_lists_of_earlier_transactions_are_not_shuffled_to_the_moments(spark, sf001):
    candidates = genuine_candidates(Inputs(spark, sf001).history)
    moments = candidates.select("card_id", F.col("transaction_time").alias("at"), "amount")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(genuine_past(candidates, moments).where(F.size("past") > 0))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    keys = [re.findall(r"(\w+)#", found) for found in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)]
    assert keys and all(found in (["card_id"], ["card_id", "day"]) for found in keys), plan

"""Rule settings and retry reports equal what a plain-Python walk of the messages gives."""

from __future__ import annotations

import brute_force
from swipeguard.functions.decode import decode_payload
from swipeguard.operators import fold
from swipeguard.plans import tuning_jobs
from swipeguard.plans.inputs import Inputs
from swipeguard.plans.tuning_jobs import RuleSetting

TRIED = [RuleSetting(), RuleSetting(1.5, 400, 0.01), RuleSetting()]


def _counts(setting, data_dir):
    rows, _ = brute_force.screen_tables(data_dir, setting.limit_multiplier, score_floor=setting.score_floor,
                                        speed_limit=setting.speed_limit)
    scored = [r for r in rows.values() if r["status"]]
    return (*setting, len(scored), sum(r["status"] == "FRAUD" for r in scored),
            sum(r["status"] == "GENUINE" for r in scored),
            *(sum(r[rule] for r in scored) for rule in ("rule_ucl", "rule_score", "rule_speed")))


def test_settings_are_screened_apart(spark, odd):
    got = sorted(map(tuple, tuning_jobs.rule_threshold_sweep(spark, odd, TRIED).collect()))
    assert got == sorted(_counts(s, odd) for s in set(TRIED))


def test_standing_rules_come_first_of_seven():
    assert tuning_jobs.SETTINGS[0] == (3.0, 200, 0.25)
    assert {(1.5, 200, 0.25), (6.0, 200, 0.25), (3.0, 100, 0.25), (3.0, 400, 0.25), (3.0, 200, 0.125),
            (3.0, 200, 0.5)} == set(tuning_jobs.SETTINGS[1:])


def test_split_cards_follow_the_setting(spark, odd):
    inp = Inputs(spark, odd)
    rows, _ = brute_force.screen_tables(odd, score_floor=400, speed_limit=0.01)
    split = fold.last_genuine_state(decode_payload(inp.message_log), inp.profile, inp.dim, hot_threshold=200,
                                    chunk_micros=3_600_000_000, score_floor=400, speed_limit=0.01)
    got = {(r.kafka_partition, r.kafka_offset): r.status
           for r in split.select("kafka_partition", "kafka_offset", "status").collect()}
    assert got == {k: r["status"] for k, r in rows.items()}


def test_retries_point_to_their_accepted_original(spark, odd):
    rows, _ = brute_force.screen_tables(odd)
    arrival = {(m["kafka_partition"], m["kafka_offset"]): m["broker_ts"]
               for m in brute_force.rows(odd, "transaction_stream")}
    accepted, expected = {}, set()
    for key in sorted(rows, key=lambda k: (arrival[k], k)):
        r = rows[key]
        payment = tuple(r[c] for c in ("card_id", "member_id", "amount", "pos_id", "postcode", "event_time"))
        if r["status"] == "GENUINE":
            accepted[payment] = key
        elif r["status"] == "FRAUD" and payment in accepted:
            expected.add((*key, r["card_id"], *accepted[payment]))
    assert expected
    assert {tuple(r) for r in tuning_jobs.retry_false_alarms(spark, odd).collect()} == expected


def test_one_walk_serves_all_settings_and_split_cards(spark, odd, monkeypatch):
    monkeypatch.setattr(fold, "HOT_FLOOR", 50)
    monkeypatch.setattr(fold, "SAMPLED_MESSAGES", 10**6)
    assert fold.plan_split(decode_payload(Inputs(spark, odd).message_log), int(spark.conf.get("spark.sql.shuffle.partitions")))[0]
    sweep = tuning_jobs.rule_threshold_sweep(spark, odd)
    assert sweep._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sorted(map(tuple, sweep.collect())) == sorted(_counts(s, odd) for s in tuning_jobs.SETTINGS)

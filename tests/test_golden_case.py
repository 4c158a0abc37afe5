"""The hand-made screening case: profile values, verdicts, rejects and final state."""

from __future__ import annotations

import datetime as dt

import pytest

import golden
from swipeguard.functions.decode import decode_payload
from swipeguard.operators.fold import last_genuine_state
from swipeguard.operators.profile import build_profile
from swipeguard.operators.state import upsert_last_genuine
from swipeguard.sources.postcodes import postcode_dimension


@pytest.fixture(scope="module")
def case(spark):
    t = golden.tables(spark)
    profile = build_profile(t["card_transactions"], t["card_member"], t["member_score"])
    dim = postcode_dimension(t["postcodes"])
    screened = last_genuine_state(decode_payload(t["transaction_stream"]), profile, dim, partitions=3)
    return profile, screened


def test_profile_values(case):
    profile, _ = case
    got = {r.card_id: (round(r.ucl, 9), r.postcode, r.score, r.transaction_time)
           for r in profile.collect()}
    noon = dt.datetime(2024, 1, 12, 12, 0, 0)
    assert got == {1: (130.0, 10001, 650, noon), 2: (50.0, 10001, 199, noon),
                   3: (80.0, 10001, 200, noon), 6: (40.0, 33001, 650, noon)}


def test_verdicts_in_arrival_order(case):
    _, screened = case
    rows = {r.kafka_offset: r for r in screened.collect()}
    assert len(rows) == len(golden.STREAM)
    for seq, (*_, expected) in enumerate(golden.STREAM, start=1):
        r = rows[seq]
        outcome = r.status if r.status else r.reject_reason
        assert outcome == expected, (seq, r)
        if r.reject_reason:
            assert r.status is None and r.prev_postcode is None and r.rule_speed is None


def test_speed_boundary_and_zero_elapsed(case):
    _, screened = case
    rows = {r.kafka_offset: r for r in screened.collect()}
    assert rows[5].speed_kmps == pytest.approx(111.18957696 / 444, rel=1e-6)
    assert rows[6].speed_kmps == pytest.approx(111.18957696 / 445, rel=1e-6)
    assert rows[7].speed_kmps == 1.7976931348623157e308 and rows[7].distance_km == 0.0
    assert rows[11].distance_km == 0.0
    assert rows[2].rule_ucl and not rows[10].rule_ucl and not rows[10].rule_score
    # Row 3 (fraud) did not move the card: row 4 compares with row 1.
    assert rows[4].prev_time == dt.datetime(2024, 1, 12, 13, 0, 0)


def test_final_state(case):
    profile, screened = case
    state = {r.card_id: (r.postcode, r.transaction_time, r.ucl, r.score)
             for r in upsert_last_genuine(profile, screened).collect()}
    assert state[1][:2] == (10002, dt.datetime(2024, 1, 12, 15, 17, 25))
    assert state[2][:2] == (10001, dt.datetime(2024, 1, 12, 12, 0, 0))
    assert state[3][:2] == (10001, dt.datetime(2024, 1, 12, 13, 0, 0))
    assert state[6][:2] == (33001, dt.datetime(2024, 1, 12, 12, 0, 1))
    assert state[1][2] == pytest.approx(130.0) and state[1][3] == 650
    assert sum(1 for r in screened.collect() if r.status) == 11

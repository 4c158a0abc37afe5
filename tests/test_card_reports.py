"""Reports on cards and terminals against plain-Python versions, and the stored recent transactions."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict

import pytest

import brute_force
from swipeguard.plans import card_reports, ledger
from swipeguard.plans.inputs import Inputs


def test_unscreenable_cards(spark, odd):
    rows = {r.card_id: r for r in card_reports.unscreenable_cards(spark, odd).collect()}
    screened, profile = brute_force.screen_tables(odd)
    dim = brute_force.postcode_dim(brute_force.rows(odd, "postcodes"))

    def usable(p) -> bool:
        place = dim.get(p["postcode"])
        return (p["ucl"] is not None and p["score"] is not None and place is not None
                and place["latitude"] is not None and place["longitude"] is not None)

    named = Counter(r["card_id"] for r in screened.values() if r["card_id"] is not None)
    cards = {r["card_id"] for r in brute_force.rows(odd, "card_member")} | set(named)
    assert set(rows) == {c for c in cards if c not in profile or not usable(profile[c])}
    assert all(r.blocked_count == named[c] for c, r in rows.items())
    assert {r.reason for r in rows.values()} >= {"not_issued", "no_member", "no_score", "no_history"}


@pytest.mark.parametrize("window_days", [1, 30])
def test_compromised_terminals(spark, odd, window_days):
    frauds, payments = defaultdict(set), defaultdict(set)
    for r in brute_force.rows(odd, "card_transactions"):
        try:
            at = dt.datetime.strptime(r["transaction_dt"] or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if r["status"] == "FRAUD":
            frauds[r["card_id"]].add(at)
        elif r["status"] == "GENUINE" and r["pos_id"] is not None:
            payments[r["pos_id"], r["card_id"]].add(at)
    followed = {key: any(0 < (f - at).total_seconds() <= window_days * 86400 for at in times for f in frauds[key[1]])
                for key, times in payments.items()}
    share = sum(followed.values()) / len(followed)
    got = {r.pos_id: r for r in card_reports.compromised_terminals(spark, odd, window_days).collect()}
    assert set(got) == {pos for pos, _ in followed}
    counts, hits = Counter(p for p, _ in followed), Counter(p for (p, _), hit in followed.items() if hit)
    for pos, r in got.items():
        assert (r.card_count, r.later_fraud_count) == (counts[pos], hits[pos])
        assert r.lift == pytest.approx(hits[pos] / counts[pos] / share)

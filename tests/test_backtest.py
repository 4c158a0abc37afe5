"""The backtest equals a plain-Python pass over each card's history."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import brute_force as plain
from swipeguard.plans import tuning_jobs


def _expected(data_dir):
    dim = plain.postcode_dim(plain.rows(data_dir, "postcodes"))
    place = {p: (r["latitude"], r["longitude"]) for p, r in dim.items()
             if r["latitude"] is not None and r["longitude"] is not None}
    member_scores = {r["member_id"]: r["score"] for r in plain.rows(data_dir, "member_score")}
    scores = {r["card_id"]: member_scores.get(r["member_id"]) for r in plain.rows(data_dir, "card_member")}
    cards = defaultdict(list)
    for r in plain.rows(data_dir, "card_transactions"):
        if (at := plain.hist_time(r["transaction_dt"])) is not None:
            cards[r["card_id"]].append((at, r))
    counts = defaultdict(Counter)
    for card, timed in cards.items():
        genuine = sorted(((at, *(-1 if r[c] is None else r[c] for c in ("pos_id", "postcode", "amount")), i)
                          for i, (at, r) in enumerate(timed) if r["status"] == "GENUINE"), reverse=True)
        for at, r in timed:
            if r["status"] not in ("GENUINE", "FRAUD") or r["amount"] is None or r["postcode"] not in place:
                continue
            month = counts[at.date().replace(day=1), r["status"]]
            past = [timed[g[-1]] for g in genuine if g[0] < at][:10]
            amounts = [p["amount"] for _, p in past if p["amount"] is not None]
            if not amounts or scores.get(card) is None or past[0][1]["postcode"] not in place:
                month["untested"] += 1
                continue
            mean = sum(amounts) / len(amounts)
            ucl = mean + 3 * math.sqrt(sum((a - mean) ** 2 for a in amounts) / len(amounts))
            km = plain.km(place[r["postcode"]], place[past[0][1]["postcode"]])
            hits = (r["amount"] - ucl > 1e-9 * abs(ucl), scores[card] < 200,
                    km / (plain.secs(at) - plain.secs(past[0][0])) > 0.25)
            month.update(tested=1, flagged=any(hits), ucl=hits[0], score=hits[1], speed=hits[2])
    return {(*key, *(c[n] for n in ("tested", "untested", "flagged", "ucl", "score", "speed")))
            for key, c in counts.items()}


def test_backtest_equals_plain_pass(spark, odd):
    expected = _expected(odd)
    assert expected
    assert {tuple(r) for r in tuning_jobs.history_backtest(spark, odd).collect()} == expected

"""A plain-Python screening implementation used as a test oracle.

It follows the rules directly, row by row, with the standard library only
(json, re, datetime, math), and shares no code with the Spark implementation.
It is meant for test-sized tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

HIST_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
STREAM_RE = re.compile(r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
INT_RE = re.compile(r"^-?[0-9]+$")
NUM_RE = re.compile(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$")
EPOCH = dt.datetime(1970, 1, 1)
BIG = 1.7976931348623157e308


def rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse(text, fmt, shape):
    if text is None or not shape.match(text):
        return None
    try:
        return dt.datetime.strptime(text, fmt)
    except ValueError:
        return None


def hist_time(text):
    return parse(text, "%Y-%m-%d %H:%M:%S", HIST_RE)


def stream_time(text):
    return parse(text, "%d-%m-%Y %H:%M:%S", STREAM_RE)


def secs(t):
    return int((t - EPOCH).total_seconds())


def build_profile(history, card_member, member_score, last_n=10, deviations=3):
    cands = {}
    for r in history:
        t = r.get("event_time") if "event_time" in r else hist_time(r["transaction_dt"])
        if r["status"] == "GENUINE" and t is not None:
            cands.setdefault(r["card_id"], []).append((t, r["pos_id"], r["postcode"], r["amount"]))

    def desc_nulls_last(v):
        return (v is None, -v if v is not None else 0)

    limits = {}
    for card, cs in cands.items():
        cs.sort(key=lambda c: (-secs(c[0]), desc_nulls_last(c[1]), desc_nulls_last(c[2]),
                               desc_nulls_last(c[3])))
        top = cs[:last_n]
        amounts = [c[3] for c in top if c[3] is not None]
        if amounts:
            mean = sum(amounts) / len(amounts)
            var = sum((a - mean) ** 2 for a in amounts) / len(amounts)
            ucl = mean + deviations * math.sqrt(var)
        else:
            ucl = None
        limits[card] = (ucl, top[0][2], top[0][0])
    scores = {r["member_id"]: r["score"] for r in member_score}
    profile = {}
    for r in card_member:
        m = r["member_id"]
        if m is not None and m in scores and r["card_id"] in limits:
            ucl, pc, t = limits[r["card_id"]]
            profile[r["card_id"]] = {"ucl": ucl, "postcode": pc, "transaction_time": t,
                                     "score": scores[m]}
    return profile


def postcode_dim(postcodes):
    best = {}
    for r in postcodes:
        try:
            code = int(r["postcode"])
        except (TypeError, ValueError):
            continue
        if code not in best or r["line_no"] > best[code]["line_no"]:
            best[code] = r
    return best


def decode(payload):
    fields = ["card_id", "member_id", "amount", "pos_id", "postcode", "transaction_dt"]
    bad = dict.fromkeys(fields + ["event_time"], None)
    try:
        obj = json.loads(payload)
    except (TypeError, ValueError):
        return False, bad
    if not isinstance(obj, dict):
        return False, bad

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float, str)):
            return str(v)
        return json.dumps(v)

    t = {k: text(obj.get(k)) for k in fields}

    def as_int(s):
        return int(s) if s is not None and INT_RE.match(s) else None

    def as_num(s):
        return float(s) if s is not None and NUM_RE.match(s) else None

    out = {"card_id": as_int(t["card_id"]), "member_id": as_int(t["member_id"]),
           "amount": as_num(t["amount"]), "pos_id": as_int(t["pos_id"]),
           "postcode": as_int(t["postcode"]), "transaction_dt": t["transaction_dt"]}
    ok = (out["card_id"] is not None and out["amount"] is not None and out["postcode"] is not None
          and (t["member_id"] is None or out["member_id"] is not None)
          and (t["pos_id"] is None or out["pos_id"] is not None))
    if not ok:
        return False, bad
    out["event_time"] = stream_time(out["transaction_dt"])
    return True, out


def km(a, b):
    (la1, lo1), (la2, lo2) = a, b
    if la1 == la2 and lo1 == lo2:
        return 0.0
    r = math.pi / 180
    c = math.sin(la1 * r) * math.sin(la2 * r) + math.cos(la1 * r) * math.cos(la2 * r) * math.cos((lo1 - lo2) * r)
    return math.acos(max(-1.0, min(1.0, c))) * 180 / math.pi * 60 * 1.1515 * 1.609344


def screen(messages, profile, dim, score_floor=200, speed_limit=0.25, score_at=None, limit_at=None):
    """Rows keyed by (partition, offset), scored in arrival order per card.

    ``score_at(card, broker_ts, score)`` gives the score in force, if it differs from the profile's;
    ``limit_at(card, broker_ts, rows so far)`` the limit.
    """
    seen = {}
    for m in messages:
        seen.setdefault((m["kafka_partition"], m["kafka_offset"]), m)
    ordered = sorted(seen.values(), key=lambda m: (m["broker_ts"], m["kafka_partition"], m["kafka_offset"]))

    def coord(pc):
        r = dim.get(pc) if pc is not None else None
        if r is None or r["latitude"] is None or r["longitude"] is None:
            return None
        return (r["latitude"], r["longitude"])

    state, out = {}, {}
    for m in ordered:
        ok, d = decode(m["payload"])
        row = {k: d[k] for k in ("card_id", "member_id", "amount", "pos_id", "postcode", "event_time")}
        row.update(dict.fromkeys(["prev_postcode", "prev_time", "distance_km", "speed_kmps", "rule_ucl",
                                  "rule_score", "rule_speed", "status", "reject_reason"]))
        key = (m["kafka_partition"], m["kafka_offset"])
        out[key] = row
        prof = profile.get(d["card_id"]) if ok else None
        if prof and score_at:
            prof = {**prof, "score": score_at(d["card_id"], m["broker_ts"], prof["score"])}
        if prof and limit_at:
            prof = {**prof, "ucl": limit_at(d["card_id"], m["broker_ts"], out)}
        if not ok:
            row["reject_reason"] = "bad_payload"
        elif d["event_time"] is None:
            row["reject_reason"] = "bad_timestamp"
        elif prof is None or prof["ucl"] is None or prof["score"] is None:
            row["reject_reason"] = "no_profile"
        elif coord(d["postcode"]) is None or coord(prof["postcode"]) is None:
            row["reject_reason"] = "unknown_postcode"
        if row["reject_reason"]:
            continue
        pc, t = state.get(d["card_id"], (prof["postcode"], prof["transaction_time"]))
        dist = km(coord(d["postcode"]), coord(pc))
        elapsed = secs(d["event_time"]) - secs(t)
        speed = dist / elapsed if elapsed > 0 else BIG
        row.update(prev_postcode=pc, prev_time=t, distance_km=dist, speed_kmps=speed,
                   rule_ucl=d["amount"] > prof["ucl"], rule_score=prof["score"] < score_floor,
                   rule_speed=speed > speed_limit)
        fraud = row["rule_ucl"] or row["rule_score"] or row["rule_speed"]
        row["status"] = "FRAUD" if fraud else "GENUINE"
        if not fraud:
            state[d["card_id"]] = (d["postcode"], d["event_time"])
    return out


def screen_tables(data_dir, deviations=3, **rules):
    hist = rows(data_dir, "card_transactions")
    profile = build_profile(hist, rows(data_dir, "card_member"), rows(data_dir, "member_score"),
                            deviations=deviations)
    dim = postcode_dim(rows(data_dir, "postcodes"))
    msgs = rows(data_dir, "transaction_stream")
    for m in msgs:
        m["broker_ts"] = m["broker_ts"].replace(tzinfo=None)
    return screen(msgs, profile, dim, **rules), profile

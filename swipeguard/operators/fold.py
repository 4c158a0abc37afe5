"""Score each card's messages in arrival order against its last genuine place.

The speed rule compares a message with the card's *last genuine* transaction,
and only a GENUINE verdict moves that state, so each verdict depends on the
verdicts before it.  That is a recurrence, not a window function: ``lag()``
would compare with the previous message whatever its verdict.

Plan on tables (one shuffle of the messages):

1. every message gets a ``fold_key``: its card id when it decoded, otherwise a
   hash of its log position (bad payloads need no state; hashing spreads them
   instead of piling them into one null group), and a ``chunk``: -1, or for a
   *hot* card (one holding more than half of an evenly spread task's share of
   the messages) the time slice of its broker time, sized so each slice holds
   about one task's share, so the card is spread over many tasks;
2. ``repartition(fold_key, chunk)`` (just ``fold_key`` when no card is hot);
   the profile joins on the same keys (a hot card's one profile row is
   repeated once per chunk), so it reuses that partitioning; postcodes are
   looked up once per message and once per profile, before this step unless
   their list is broadcast;
3. ``sortWithinPartitions`` by key and arrival and one ``mapInArrow`` pass that
   walks the rows, carrying state across Arrow batches (memory stays bounded
   by one batch).  Copies of a record sort next to each other and are dropped.

A hot card's chunks can be walked in parallel once it is known where each starts: at the card's
last GENUINE message before it.  Only messages that break neither of the first two rules can be
GENUINE, and finding out which are takes no more of them than place and time.  These narrow rows
are walked first, some chunks at a time (see :func:`chunk_ends`).  So verdicts are exact, and no
task ever holds more than one chunk of a hot card's whole messages.  All messages then go through
one pass, hot or not.

The micro-batches of :mod:`swipeguard.streaming.scoring` are screened by the same
fold, with profiles whose last place and time carry the earlier batches' verdicts.
"""
from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import MAX_SPEED, SPEED_LIMIT_KMPS, distance_km_py
from ..plans.publish import list_names
from ..session import work_dir
from .screening import FRAUD, GENUINE_STATUS, SCORE_FLOOR, rule_score, screening_input

# Buckets that spread undecodable messages (which carry no card) over tasks.
REJECT_BUCKETS = 1 << 20
# A card is hot (split into time chunks) when it holds more than half of an
# evenly spread task's share of the messages, and at least this many.
HOT_FLOOR = 500_000
# Bounds of the chunk length for hot cards, in microseconds of broker time.
MIN_CHUNK_MICROS = 1_000_000
MAX_CHUNK_MICROS = 86_400_000_000
# Sampled messages by which a card at the hot threshold is recognised.
SAMPLED_MESSAGES = 10_000

# Columns handed to the fold.  Times travel as integers (epoch seconds or
# microseconds) so Arrow types are the same on the way in and out.
FOLD_INPUT = [
    "fold_key", "kafka_partition", "kafka_offset", "broker_us", "card_id", "member_id", "amount",
    "pos_id", "postcode", "transaction_dt", "payload", "event_secs", "reject_reason", "ucl", "score",
    "rule_ucl", "rule_score", "latitude", "longitude", "profile_postcode", "profile_secs", "prev_latitude",
    "prev_longitude",
]
PASS_THROUGH = [
    "kafka_partition", "kafka_offset", "broker_us", "card_id", "member_id", "amount", "pos_id",
    "postcode", "transaction_dt", "payload", "event_secs", "reject_reason", "ucl", "score",
    "rule_ucl", "rule_score",
]
COMPUTED = ["prev_postcode", "prev_secs", "distance_km", "speed_kmps", "rule_speed", "status"]
FOLD_OUTPUT_DDL = (
    "kafka_partition INT, kafka_offset BIGINT, broker_us BIGINT, card_id BIGINT, member_id BIGINT, "
    "amount DOUBLE, pos_id BIGINT, postcode INT, transaction_dt STRING, payload STRING, "
    "event_secs BIGINT, reject_reason STRING, ucl DOUBLE, score INT, rule_ucl BOOLEAN, rule_score BOOLEAN, "
    "prev_postcode INT, prev_secs BIGINT, distance_km DOUBLE, speed_kmps DOUBLE, "
    "rule_speed BOOLEAN, status STRING"
)
# Chunks whose narrow rows are walked at once in search of the places where chunks start.
LEG_CHUNKS = 8
PLACE = ["postcode", "latitude", "longitude", "event_secs"]
PROFILE_PLACE = ["profile_postcode", "prev_latitude", "prev_longitude", "profile_secs"]
CHUNK_END_DDL = "fold_key BIGINT, chunk BIGINT, setting INT, postcode INT, latitude DOUBLE, longitude DOUBLE, event_secs BIGINT"
# Up to this many busy cards are looked for in the payload's text before it is decoded.
SOUGHT_CARDS = 8


def fold_key():
    """Card id for decoded messages, else a negative bucket from the log position."""
    bucket = F.lit(-1) - F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(REJECT_BUCKETS))
    return F.when(F.col("decode_ok") & F.col("card_id").isNotNull(), F.col("card_id")) \
        .otherwise(bucket)


class Carry:
    """State carried from one row to the next within a task."""

    __slots__ = ("key", "last_pos", "state", "ends")

    def __init__(self, key=None, last_pos=None, state=None, ends=None):
        self.key = key
        self.last_pos = last_pos
        # (postcode, latitude, longitude, epoch seconds) of the last genuine row
        self.state = state
        # of cards cut into chunks: the chunks that moved the state, and the states they left
        self.ends = ends

    def begin(self, key):
        """Start a card, or a (card, chunk), from what came before it."""
        self.key, self.last_pos = key, None
        self.state = left_before(self.ends, *key) if self.ends else None


def left_before(ends: dict, card: int, chunk: int) -> tuple | None:
    """The state that the chunks of ``card`` before ``chunk`` left; None if none of them moved it."""
    chunks, states = ends.get(card, ((), ()))
    before = bisect_left(chunks, chunk)
    return states[before - 1] if before else None


def score_one(st, lat, lon, secs, r_ucl, r_score, limit: float = SPEED_LIMIT_KMPS):
    """Score one message against state ``st``: (distance, speed, fast, genuine)."""
    d = distance_km_py(lat, lon, st[1], st[2])
    elapsed = secs - st[3]
    sp = d / elapsed if elapsed > 0 else MAX_SPEED
    fast = sp > limit
    return d, sp, fast, not (r_ucl or r_score or fast)


def advance(cols: dict, n: int, carry: Carry, limit: float = SPEED_LIMIT_KMPS):
    """Walk ``n`` rows sorted by (key, arrival order), updating ``carry``.

    ``cols`` maps the fold input names to Python lists (``fold_key`` may hold
    any comparable key, such as (card, chunk) pairs).  Returns the kept-row
    mask and the computed output lists.
    """
    key, part, off = cols["fold_key"], cols["kafka_partition"], cols["kafka_offset"]
    reject, r_ucl, r_score = cols["reject_reason"], cols["rule_ucl"], cols["rule_score"]
    pc, lat, lon, secs = cols["postcode"], cols["latitude"], cols["longitude"], cols["event_secs"]
    p_pc, p_lat, p_lon, p_secs = (cols["profile_postcode"], cols["prev_latitude"],
                                  cols["prev_longitude"], cols["profile_secs"])
    keep = [True] * n
    prev_pc, prev_secs = [None] * n, [None] * n
    dist, speed, fast_out, status = [None] * n, [None] * n, [None] * n, [None] * n
    for i in range(n):
        if key[i] != carry.key:
            carry.begin(key[i])
        pos = (part[i], off[i])
        if pos == carry.last_pos:
            keep[i] = False
            continue
        carry.last_pos = pos
        if reject[i] is not None:
            continue
        st = carry.state
        if st is None:
            st = (p_pc[i], p_lat[i], p_lon[i], p_secs[i])
        d, sp, fast, genuine = score_one(st, lat[i], lon[i], secs[i], r_ucl[i], r_score[i], limit)
        prev_pc[i], prev_secs[i], dist[i], speed[i], fast_out[i] = st[0], st[3], d, sp, fast
        status[i] = GENUINE_STATUS if genuine else FRAUD
        carry.state = (pc[i], lat[i], lon[i], secs[i]) if genuine else st
    return keep, prev_pc, prev_secs, dist, speed, fast_out, status


_NEEDED = ("fold_key", "kafka_partition", "kafka_offset", "reject_reason", "rule_ucl", "rule_score",
           "postcode", "latitude", "longitude", "event_secs", "profile_postcode", "prev_latitude",
           "prev_longitude", "profile_secs")


def _computed_arrays(batch, prev_pc, prev_secs, dist, speed, fast, status):
    text_type = batch.column("reject_reason").type
    return [pa.array(prev_pc, type=pa.int32()), pa.array(prev_secs, type=pa.int64()),
            pa.array(dist, type=pa.float64()), pa.array(speed, type=pa.float64()),
            pa.array(fast, type=pa.bool_()), pa.array(status, type=text_type)]


def _fold_batches(batches: Iterator[pa.RecordBatch], limit: float = SPEED_LIMIT_KMPS,
                  ends: dict | None = None) -> Iterator[pa.RecordBatch]:
    """Walk rows in arrival order per card; with ``ends``, per chunk of a card from where the ones before it ended."""
    carry = Carry(ends=ends)
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        cols = {name: batch.column(name).to_pylist() for name in _NEEDED}
        if ends is not None:
            cols["fold_key"] = list(zip(cols["fold_key"], batch.column("chunk").to_pylist()))
        keep, *computed = advance(cols, n, carry, limit)
        arrays = [batch.column(c) for c in PASS_THROUGH] + _computed_arrays(batch, *computed)
        mask = pa.array(keep, type=pa.bool_())
        yield pa.RecordBatch.from_arrays([a.filter(mask) for a in arrays], names=PASS_THROUGH + COMPUTED)


def _chunk_expr(hot_keys: list[int], chunk_micros: int):
    if not hot_keys:
        return F.lit(-1).cast("bigint")
    return F.when(F.col("fold_key").isin(hot_keys),
                  F.floor(F.unix_micros("broker_ts") / F.lit(chunk_micros)).cast("bigint")) \
        .otherwise(F.lit(-1).cast("bigint"))


def message_counts(messages: DataFrame, floor: int, most: int | None = None) -> tuple[int, list[tuple[int, int]]]:
    """All messages, and (card, messages) for cards with more than ``floor``, the busiest first.

    One job: a rollup over the decoded card gives the per-card counts and the grand
    total together.  ``most`` bounds how many cards are brought to the driver.
    """
    rows = (messages.select(F.when(F.col("decode_ok"), F.col("card_id")).alias("k"))
            .rollup("k").agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g"))
            .where((F.col("g") == 1) | (F.col("k").isNotNull() & (F.col("n") > floor)))
            .orderBy(F.desc("g"), F.desc("n"), "k"))
    found = (rows if most is None else rows.limit(most + 1)).collect()
    total = next((r["n"] for r in found if r["g"] == 1), 0)
    return total, [(r["k"], r["n"]) for r in found if r["g"] == 0]


def hot_cards(messages: DataFrame, threshold: int) -> list[int]:
    """Cards with more than ``threshold`` messages."""
    return [k for k, _ in message_counts(messages, threshold)[1]]


def chunk_length(span_micros: int, busiest: int, total: int, partitions: int) -> int:
    """Chunk length giving the busiest card about one task's share of rows per chunk."""
    share = max(1, total // partitions)
    length = span_micros * share // max(1, busiest)
    return int(min(MAX_CHUNK_MICROS, max(MIN_CHUNK_MICROS, length)))


def _salted_profile(profile: DataFrame, hot_keys: list[int], lo_chunk: int, hi_chunk: int) -> DataFrame:
    """One profile row per (card, chunk): chunk -1 for ordinary cards, every chunk for hot ones."""
    if not hot_keys:
        return profile.withColumn("chunk", F.lit(-1).cast("bigint"))
    chunks = F.when(F.col("card_id").isin(hot_keys),
                    F.sequence(F.lit(lo_chunk).cast("bigint"), F.lit(hi_chunk).cast("bigint"))) \
        .otherwise(F.array(F.lit(-1).cast("bigint")))
    return profile.withColumn("chunk", F.explode(chunks))


def keyed_screen(decoded: DataFrame, profile: DataFrame, dim: DataFrame, partitions: int | None = None,
                 hot_keys: list[int] | None = None, chunk_micros: int = MAX_CHUNK_MICROS,
                 span_micros: tuple[int, int] | None = None) -> DataFrame:
    """Decoded messages (copies included), keyed, partitioned once and screened.

    Rows are hash-partitioned on (fold_key, chunk); the profile join uses the
    same keys, so it adds no shuffle of the messages.  ``span_micros`` is the
    (first, last) broker time in epoch microseconds, computed here when hot
    cards are given without it.
    """
    spark = decoded.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = decoded.withColumn("fold_key", fold_key())
    if not hot_keys:
        # Nothing to slice: partition and join on the card key alone (a constant
        # slice column would be folded away and cost a second exchange).
        return screening_input(keyed, profile, dim, join_col="fold_key",
                               spread=lambda rows: rows.repartition(n, "fold_key")) \
            .withColumn("chunk", F.lit(-1).cast("bigint"))
    keyed = keyed.withColumn("chunk", _chunk_expr(hot_keys, chunk_micros))
    lo_us, hi_us = span_micros or broker_span(decoded)
    salted = _salted_profile(profile, hot_keys, lo_us // chunk_micros, hi_us // chunk_micros)
    return screening_input(keyed, salted, dim, join_col="fold_key", extra_keys=["chunk"],
                           spread=lambda rows: rows.repartition(n, "fold_key", "chunk"))


def with_fold_times(screen: DataFrame) -> DataFrame:
    """Screened messages with the integer times that the fold works with."""
    return (screen.withColumn("broker_us", F.unix_micros("broker_ts"))
            .withColumn("event_secs", F.unix_seconds("event_time"))
            .withColumn("profile_secs", F.unix_seconds("profile_time")))


def in_walking_order(rows: DataFrame) -> DataFrame:
    """Each task's rows sorted by card, chunk and arrival."""
    return rows.sortWithinPartitions("fold_key", "chunk", "broker_us", "kafka_partition", "kafka_offset")


def fold_input(decoded: DataFrame, profile: DataFrame, dim: DataFrame, partitions: int | None = None,
               hot_keys: list[int] | None = None, chunk_micros: int = MAX_CHUNK_MICROS,
               span_micros: tuple[int, int] | None = None, score_floor: int = SCORE_FLOOR) -> DataFrame:
    """Screened messages (copies included) with the fold's columns, partitioned for it."""
    screen = keyed_screen(decoded, profile, dim, partitions, hot_keys, chunk_micros, span_micros)
    return (with_fold_times(screen)
            .withColumn("rule_score", F.when(F.col("reject_reason").isNull(),
                                             rule_score(F.col("score"), score_floor)))
            .withColumn("ucl", F.when(F.col("reject_reason").isNull(), F.col("ucl")))
            .withColumn("score", F.when(F.col("reject_reason").isNull(), F.col("score")))
            # Only the quarantine needs the raw payload, and only of rejected messages.
            .withColumn("payload", F.when(F.col("reject_reason").isNotNull(), F.col("payload")))
            .select(*FOLD_INPUT, "chunk"))


def broker_span(messages: DataFrame) -> tuple[int, int]:
    """First and last broker time in epoch microseconds (0, 0 when empty)."""
    row = messages.agg(F.unix_micros(F.min("broker_ts")).alias("lo"),
                       F.unix_micros(F.max("broker_ts")).alias("hi")).first()
    return (row["lo"] or 0, row["hi"] or 0)


def finish(folded: DataFrame) -> DataFrame:
    """Turn the fold's integer times back into timestamps."""
    return (folded.withColumn("event_time", F.timestamp_seconds("event_secs"))
            .withColumn("prev_time", F.timestamp_seconds("prev_secs"))
            .withColumn("broker_ts", F.timestamp_micros("broker_us")))


def plan_split(decoded: DataFrame, partitions: int, hot_threshold: int | None = None,
               chunk_micros: int | None = None):
    """Hot cards, slice length and broker-time span for spreading busy cards over tasks.

    A card is hot when it holds more than half of one task's even share of the
    messages (and at least HOT_FLOOR); slices give the busiest card about one
    task's share each.  Returns (hot card ids, slice length, span or None).
    """
    every = 1
    if hot_threshold is None:
        total = decoded.count()  # needs no decoding
        hot_threshold = max(HOT_FLOOR, total // (2 * partitions))
        if total <= hot_threshold:
            return [], chunk_micros or MAX_CHUNK_MICROS, None
        every = max(1, hot_threshold // SAMPLED_MESSAGES)
    # The counts only steer the plan, so a sample by log position will do; verdicts cover all messages.
    # At most ``2 * partitions`` cards can each hold over 1 / (2 * partitions) of the messages.
    sampled = decoded if every == 1 else decoded.where(
        F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(every)) == 0)
    total, counts = message_counts(sampled, hot_threshold // every, 2 * partitions if every > 1 else None)
    if not counts:
        return [], chunk_micros or MAX_CHUNK_MICROS, None
    span = broker_span(decoded)
    if chunk_micros is None:
        chunk_micros = chunk_length(span[1] - span[0], counts[0][1], total, partitions)
    return [k for k, _ in counts], chunk_micros, span


def distinct_screen(decoded: DataFrame, profile: DataFrame, dim: DataFrame,
                    partitions: int | None = None) -> DataFrame:
    """Screened distinct messages with one shuffle of the messages.

    Copies of a record share its card key and broker time, so they land in
    the same (fold_key, chunk) partition; dropping them after the profile join
    needs no further exchange.
    """
    n = partitions or int(decoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys, chunk_micros, span = plan_split(decoded, n)
    screen = keyed_screen(decoded, profile, dim, n, hot_keys, chunk_micros, span)
    return screen.dropDuplicates(["fold_key", "chunk", "kafka_partition", "kafka_offset"]) \
        .drop("fold_key", "chunk")


def _walk_places(batches: Iterator[pa.RecordBatch], known: list[dict], limits: list[float]) -> Iterator[pa.RecordBatch]:
    """The last GENUINE place of each card's chunks that have one, for each setting of the rules.

    Rows are sorted by card and arrival; bit ``s`` of ``broken`` is set if one breaks the first or
    second rule of setting ``s``, whose speed limit is ``limits[s]``.  ``known`` holds the places
    that earlier chunks left.  A copy of a record changes nothing, as no time has passed.
    """
    key = chunk = None
    places: list[tuple] = []
    moved: set[int] = set()

    def ended() -> list:
        return [(key, chunk, s, *places[s]) for s in sorted(moved)]

    for batch in batches:
        found = []
        columns = [batch.column(c).to_pylist() for c in ("fold_key", "chunk", "broken", *PLACE)]
        profile = [batch.column(c) for c in PROFILE_PLACE]
        for i, (card, part, broken, *here) in enumerate(zip(*columns)):
            if card != key or part != chunk:
                found += ended()
                if card != key:
                    first = tuple(c[i].as_py() for c in profile)
                    places = [left.get(card, first) for left in known]
                key, chunk, moved = card, part, set()
            here = tuple(here)
            for s, limit in enumerate(limits):
                if not broken >> s & 1 and score_one(places[s], *here[1:], False, False, limit)[3]:
                    places[s] = here
                    moved.add(s)
        yield _chunk_end_batch(found)
    yield _chunk_end_batch(ended())


def _chunk_end_batch(found: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.int64()]
    columns = zip(*found) if found else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                      names=["fold_key", "chunk", "setting", *PLACE])


def chunk_ends(rows: DataFrame, limits: list[float]) -> list[dict[int, tuple[list[int], list[tuple]]]]:
    """Per setting and hot card, its chunks with a GENUINE message and the place and time of the last one in each.

    ``rows`` are screened messages of hot cards, with ``broken`` as :func:`_walk_places` reads it.
    Which message is GENUINE depends on the one before, so chunks follow each other; but the rows
    are narrow, and ``LEG_CHUNKS`` chunks of them are walked in one go, all cards in parallel.  The
    result is small: a chunk stands for about one task's share of messages.
    """
    spark = rows.sparkSession
    arrival = ["broker_us", "kafka_partition", "kafka_offset"]
    candidates = rows.where(F.col("reject_reason").isNull() & (F.col("broken") < (1 << len(limits)) - 1))
    narrow = candidates.select("fold_key", "chunk", "broken", *arrival, *PLACE, *PROFILE_PLACE)
    folder = work_dir(spark, "places")
    leg = F.floor(F.col("chunk") / LEG_CHUNKS)
    narrow.withColumn("leg", leg).hint("rebalance", "leg").write.partitionBy("leg").parquet(folder)
    known: list[dict] = [{} for _ in limits]
    ends: list[dict] = [{} for _ in limits]
    for leg in sorted(int(name.split("=")[1]) for name in list_names(spark, folder) if name.startswith("leg=")):
        walked = (spark.read.schema(narrow.schema).parquet(f"{folder}/leg={leg}")
                  .repartition("fold_key").sortWithinPartitions("fold_key", *arrival)
                  .mapInArrow(partial(_walk_places, known=known, limits=limits), CHUNK_END_DDL))
        for card, chunk, setting, *place in sorted(walked.collect(), key=lambda end: end[:2]):
            chunks, places = ends[setting].setdefault(card, ([], []))
            chunks.append(chunk)
            places.append(tuple(place))
            known[setting][card] = places[-1]
    return ends


def of_cards(cards: list[int], decoded: DataFrame, profile: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The messages and the profiles of ``cards``; few other messages may be among them, but no other profiles.

    A payload names its card in digits or escapes them, so most others are told without decoding.
    """
    profiles = profile.where(F.col("card_id").isin(cards))
    if len(cards) > SOUGHT_CARDS:
        return decoded.where(F.coalesce(F.col("decode_ok") & F.col("card_id").isin(cards), F.lit(False))), profiles
    payload = F.col("payload")
    named = payload.isNull() | payload.contains("\\")
    for card in cards:
        named = named | payload.contains(str(abs(card)))
    return decoded.where(named), profiles


def last_genuine_state(decoded: DataFrame, profile: DataFrame, dim: DataFrame,
                       partitions: int | None = None, hot_threshold: int | None = None,
                       chunk_micros: int | None = None, score_floor: int = SCORE_FLOOR,
                       speed_limit: float = SPEED_LIMIT_KMPS, keep_payload: bool = True) -> DataFrame:
    """Every distinct message, scored in arrival order per card or rejected.

    Returns the screening columns plus ``broker_ts``, ``transaction_dt`` and, of rejected
    messages, ``payload`` for the sinks that need them.  By default a card is hot when
    it holds more than half of one task's even share of the messages, and a hot
    card's chunks are sized to hold about one task's share each.  Scores below
    ``score_floor`` and travel faster than ``speed_limit`` (km/s) are fraud.  Without
    ``keep_payload``, the payload is null throughout and need not travel with the messages.
    """
    n = partitions or int(decoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys, chunk_micros, span = plan_split(decoded, n, hot_threshold, chunk_micros)

    def prepared(messages: DataFrame, profiles: DataFrame) -> DataFrame:
        return fold_input(messages, profiles, dim, n, hot_keys, chunk_micros, span, score_floor)

    walk = partial(_fold_batches, limit=speed_limit)
    messages = decoded if keep_payload else decoded.withColumn("payload", F.lit(None).cast("string"))
    rows = in_walking_order(prepared(messages, profile))
    if not hot_keys:
        return finish(rows.drop("chunk").mapInArrow(walk, FOLD_OUTPUT_DDL))
    broken = (F.col("rule_ucl") | F.col("rule_score")).cast("int")
    hot = prepared(*of_cards(hot_keys, decoded, profile)).withColumn("broken", broken)
    ends, = chunk_ends(hot, [speed_limit])
    return finish(rows.mapInArrow(partial(walk, ends=ends), FOLD_OUTPUT_DDL))

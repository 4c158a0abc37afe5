"""Reference SQL (DuckDB dialect) stating what the screening queries return.

Each constant computes one query's result over the screening tables registered
as views under their own names.  The test suite runs them in DuckDB and
compares with the Spark jobs.  The per-card recurrence is written as a
recursive CTE that steps through each card's messages in arrival order, an
independent statement of the same rules.
"""

from __future__ import annotations


def _hist_time(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END")


def _stream_time(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({text}, '%d-%m-%Y %H:%M:%S') END")


def _distance(la1: str, lo1: str, la2: str, lo2: str) -> str:
    rad = "pi() / 180.0"
    cos_arc = (f"sin({la1} * {rad}) * sin({la2} * {rad}) + cos({la1} * {rad}) * cos({la2} * {rad})"
               f" * cos(({lo1} - {lo2}) * {rad})")
    km = "(CAST(60 AS DOUBLE) * CAST(1.1515 AS DOUBLE) * CAST(1.609344 AS DOUBLE))"
    return (f"CASE WHEN {la1} IS NULL OR {lo1} IS NULL OR {la2} IS NULL OR {lo2} IS NULL THEN NULL "
            f"WHEN {la1} = {la2} AND {lo1} = {lo2} THEN 0.0 "
            f"ELSE acos(least(greatest({cos_arc}, -1.0), 1.0)) * 180.0 / pi() * {km} END")


MAX_SPEED = "1.7976931348623157e308"

# --- profile build -----------------------------------------------------------

PROFILE_CTES = f"""
candidates AS (
  SELECT card_id, amount, postcode, pos_id, {_hist_time('transaction_dt')} AS transaction_time
  FROM card_transactions WHERE status = 'GENUINE'
),
last_ten AS (
  SELECT * FROM (
    SELECT card_id,
           CAST(row_number() OVER (PARTITION BY card_id ORDER BY transaction_time DESC NULLS LAST,
                pos_id DESC NULLS LAST, postcode DESC NULLS LAST, amount DESC NULLS LAST) AS INTEGER) AS rank,
           amount, postcode, pos_id, transaction_time
    FROM candidates WHERE transaction_time IS NOT NULL) ranked
  WHERE rank <= 10
),
card_ucl AS (
  SELECT card_id, count(amount) AS n_amounts, avg(amount) + 3 * stddev_pop(amount) AS ucl
  FROM last_ten GROUP BY card_id
),
last_location AS (SELECT card_id, postcode, transaction_time FROM last_ten WHERE rank = 1),
card_score AS (
  SELECT cm.card_id, cm.member_id, ms.score
  FROM card_member cm JOIN member_score ms ON cm.member_id = ms.member_id
),
profile AS (
  SELECT s.card_id, u.ucl, l.postcode, l.transaction_time, s.score
  FROM card_score s JOIN card_ucl u ON s.card_id = u.card_id JOIN last_location l ON s.card_id = l.card_id
)"""

GENUINE_HISTORY = """
SELECT card_id, amount, postcode, transaction_dt, status FROM card_transactions WHERE status = 'GENUINE'
"""
LAST_TEN_GENUINE = f"WITH {PROFILE_CTES} SELECT * FROM last_ten"
CARD_UCL = f"WITH {PROFILE_CTES} SELECT * FROM card_ucl"
LAST_LOCATION = f"WITH {PROFILE_CTES} SELECT * FROM last_location"
CARD_SCORE = f"WITH {PROFILE_CTES} SELECT * FROM card_score"
CARD_PROFILE = f"WITH {PROFILE_CTES} SELECT * FROM profile"
STAGING_COUNTS = f"""WITH {PROFILE_CTES}
SELECT 'card_score' AS table_name, count(*) AS row_count FROM card_score
UNION ALL SELECT 'card_last_ten', count(*) FROM last_ten
UNION ALL SELECT 'card_ucl', count(*) FROM card_ucl
UNION ALL SELECT 'card_zipcode', count(*) FROM last_location
"""
PROFILE_LINES_TIME = f"""WITH {PROFILE_CTES}
SELECT card_id, strftime(transaction_time, '%Y-%m-%d %H:%M:%S') AS time_text FROM profile
"""
TIMED_HISTORY_KEYS = f"""
SELECT CAST(card_id AS VARCHAR) || '_' || strftime(t, '%Y%m%d%H%M%S') AS composite_key, card_id,
       t AS transaction_time, count(*) AS row_count
FROM (SELECT card_id, {_hist_time('transaction_dt')} AS t FROM card_transactions) x
WHERE t IS NOT NULL GROUP BY card_id, t
"""
HISTORY_TABLE = "SELECT card_id, member_id, amount, postcode, pos_id, transaction_dt, status FROM card_transactions"
CARD_MEMBER_TABLE = "SELECT * FROM card_member"

# --- postcode dimension and history checks -------------------------------------

DIM_CTE = """
dim AS (
  SELECT postcode, latitude, longitude, city, state_name, post_id, line_no FROM (
    SELECT TRY_CAST(postcode AS INTEGER) AS postcode, latitude, longitude, city, state_name, post_id,
           line_no, row_number() OVER (PARTITION BY TRY_CAST(postcode AS INTEGER) ORDER BY line_no DESC) AS rn
    FROM postcodes WHERE TRY_CAST(postcode AS INTEGER) IS NOT NULL) d
  WHERE rn = 1
)"""
POSTCODE_DIMENSION = f"WITH {DIM_CTE} SELECT * FROM dim"
HISTORY_PROBLEMS = f"""WITH {DIM_CTE}
SELECT * FROM (
  SELECT h.card_id, h.member_id, h.amount, h.postcode, h.pos_id, h.transaction_dt, h.status,
    CASE WHEN ({_hist_time('h.transaction_dt')}) IS NULL THEN 'bad_time'
         WHEN h.status IS NULL OR h.status NOT IN ('GENUINE', 'FRAUD') THEN 'bad_status'
         WHEN h.amount IS NULL THEN 'null_amount'
         WHEN d.latitude IS NULL OR d.longitude IS NULL THEN 'unknown_postcode' END AS problem
  FROM card_transactions h LEFT JOIN dim d ON h.postcode = d.postcode) x
WHERE problem IS NOT NULL
"""

# --- score changes -------------------------------------------------------------

CHANGES_AFTER_ZERO = """
SELECT DISTINCT change_id, member_id, score, updated_at, source FROM score_updates WHERE change_id > 0
"""
NEWEST_CHANGE_CTE = """
changes AS (SELECT DISTINCT change_id, member_id, score, updated_at FROM score_updates),
newest AS (
  SELECT member_id, score, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY updated_at DESC, change_id DESC) AS rn
    FROM changes) c WHERE rn = 1
)"""
MERGED_MEMBER_SCORES = f"""WITH {NEWEST_CHANGE_CTE}
SELECT coalesce(n.member_id, m.member_id) AS member_id,
       CASE WHEN n.member_id IS NOT NULL THEN n.score ELSE m.score END AS score, n.updated_at
FROM member_score m FULL OUTER JOIN newest n ON m.member_id = n.member_id
"""
REFRESHED_PROFILE = f"""WITH {PROFILE_CTES}, {NEWEST_CHANGE_CTE}
SELECT p.card_id, p.ucl, p.postcode, p.transaction_time,
       CASE WHEN n.member_id IS NOT NULL THEN n.score ELSE p.score END AS score
FROM profile p JOIN card_member cm ON p.card_id = cm.card_id LEFT JOIN newest n ON cm.member_id = n.member_id
"""

# --- messages --------------------------------------------------------------------

_INT = "'-?[0-9]+'"
_NUM = r"'-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?'"

DECODE_CTES = f"""
msgs AS (
  SELECT * FROM transaction_stream
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY broker_ts) = 1
),
valid AS (
  SELECT kafka_partition, kafka_offset, broker_ts, payload,
         CASE WHEN json_valid(payload) THEN payload END AS json_text
  FROM msgs
),
raw AS (
  SELECT kafka_partition, kafka_offset, broker_ts, payload,
         CASE WHEN coalesce(json_type(json_text) = 'OBJECT', false) THEN json_text END AS obj,
         coalesce(json_type(json_text) = 'OBJECT', false) AS is_obj
  FROM valid
),
txt AS (
  SELECT *,
    json_extract_string(obj, '$.card_id') AS t_card,
    json_extract_string(obj, '$.member_id') AS t_member,
    json_extract_string(obj, '$.amount') AS t_amount,
    json_extract_string(obj, '$.pos_id') AS t_pos,
    json_extract_string(obj, '$.postcode') AS t_postcode,
    json_extract_string(obj, '$.transaction_dt') AS t_dt
  FROM raw
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_card, {_INT}) THEN TRY_CAST(t_card AS BIGINT) END AS v_card,
    CASE WHEN regexp_full_match(t_member, {_INT}) THEN TRY_CAST(t_member AS BIGINT) END AS v_member,
    CASE WHEN regexp_full_match(t_amount, {_NUM}) THEN TRY_CAST(t_amount AS DOUBLE) END AS v_amount,
    CASE WHEN regexp_full_match(t_pos, {_INT}) THEN TRY_CAST(t_pos AS BIGINT) END AS v_pos,
    CASE WHEN regexp_full_match(t_postcode, {_INT}) THEN TRY_CAST(t_postcode AS INTEGER) END AS v_postcode
  FROM txt
),
checked AS (
  SELECT *, coalesce(is_obj AND v_card IS NOT NULL AND v_amount IS NOT NULL AND v_postcode IS NOT NULL
                     AND (t_member IS NULL OR v_member IS NOT NULL)
                     AND (t_pos IS NULL OR v_pos IS NOT NULL), false) AS decode_ok
  FROM typed
),
decoded AS (
  SELECT kafka_partition, kafka_offset, broker_ts, payload, decode_ok,
    CASE WHEN decode_ok THEN v_card END AS card_id,
    CASE WHEN decode_ok THEN v_member END AS member_id,
    CASE WHEN decode_ok THEN v_amount END AS amount,
    CASE WHEN decode_ok THEN v_pos END AS pos_id,
    CASE WHEN decode_ok THEN v_postcode END AS postcode,
    CASE WHEN decode_ok THEN t_dt END AS transaction_dt,
    CASE WHEN decode_ok THEN {_stream_time('t_dt')} END AS event_time
  FROM checked
)"""

DECODED_MESSAGES = f"""WITH {DECODE_CTES}
SELECT kafka_partition, kafka_offset, broker_ts, card_id, member_id, amount, pos_id, postcode,
       transaction_dt, event_time, decode_ok
FROM decoded
"""
EVENT_TIME_TEXTS = f"""WITH {DECODE_CTES}
SELECT 'history' AS source, transaction_dt, {_hist_time('transaction_dt')} AS event_time
FROM (SELECT DISTINCT transaction_dt FROM card_transactions WHERE transaction_dt IS NOT NULL) h
UNION ALL
SELECT 'stream', transaction_dt, {_stream_time('transaction_dt')}
FROM (SELECT DISTINCT transaction_dt FROM decoded WHERE transaction_dt IS NOT NULL) s
"""

SCREEN_CTES = f"""{PROFILE_CTES}, {DIM_CTE}, {DECODE_CTES},
screen AS (
  SELECT d.*, p.ucl, p.postcode AS profile_postcode, p.transaction_time AS profile_time, p.score,
         p.card_id IS NOT NULL AS has_profile, c.latitude, c.longitude,
         pc.latitude AS prev_latitude, pc.longitude AS prev_longitude
  FROM decoded d LEFT JOIN profile p ON d.card_id = p.card_id
  LEFT JOIN dim c ON d.postcode = c.postcode LEFT JOIN dim pc ON p.postcode = pc.postcode
),
reasons AS (
  SELECT *,
    CASE WHEN NOT decode_ok THEN 'bad_payload'
         WHEN event_time IS NULL THEN 'bad_timestamp'
         WHEN NOT has_profile OR ucl IS NULL OR score IS NULL THEN 'no_profile'
         WHEN latitude IS NULL OR longitude IS NULL OR prev_latitude IS NULL OR prev_longitude IS NULL
           THEN 'unknown_postcode' END AS reject_reason
  FROM screen
)"""

PROFILE_LOOKUP = f"""WITH {PROFILE_CTES}, {DECODE_CTES}
SELECT d.kafka_partition, d.kafka_offset, d.card_id, p.ucl, p.postcode AS profile_postcode,
       p.transaction_time AS profile_time, p.score
FROM decoded d LEFT JOIN profile p ON d.card_id = p.card_id WHERE d.decode_ok
"""
ENRICHED_POSTCODES = f"""WITH {SCREEN_CTES}
SELECT kafka_partition, kafka_offset, postcode, latitude, longitude, profile_postcode AS prev_postcode,
       prev_latitude, prev_longitude
FROM screen WHERE decode_ok
"""
UNSCORABLE_MESSAGES = f"""WITH {SCREEN_CTES}
SELECT kafka_partition, kafka_offset, payload, reject_reason FROM reasons WHERE reject_reason IS NOT NULL
"""
REJECTS_PER_DAY = f"""WITH {SCREEN_CTES}
SELECT CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS broker_date, reject_reason, count(*) AS message_count
FROM reasons WHERE reject_reason IS NOT NULL GROUP BY 1, 2
"""

FROZEN_CTES = f"""{SCREEN_CTES},
frozen_base AS (
  SELECT *, {_distance('latitude', 'longitude', 'prev_latitude', 'prev_longitude')} AS distance_km,
         CAST(epoch(event_time) AS BIGINT) - CAST(epoch(profile_time) AS BIGINT) AS seconds
  FROM reasons WHERE reject_reason IS NULL
),
frozen AS (
  SELECT kafka_partition, kafka_offset, card_id, amount, postcode, event_time, ucl, score,
         profile_postcode AS prev_postcode, profile_time AS prev_time, distance_km, seconds,
         speed_kmps, amount > ucl AS rule_ucl, score < 200 AS rule_score, speed_kmps > 0.25 AS rule_speed,
         CASE WHEN amount > ucl OR score < 200 OR speed_kmps > 0.25 THEN 'FRAUD' ELSE 'GENUINE' END AS status
  FROM (SELECT *, CASE WHEN seconds > 0 THEN distance_km / seconds ELSE {MAX_SPEED} END AS speed_kmps
        FROM frozen_base) f
)"""
FROZEN_PROFILE_VERDICTS = f"WITH {FROZEN_CTES} SELECT * FROM frozen"
FROZEN_RULE_UCL = f"WITH {FROZEN_CTES} SELECT kafka_partition, kafka_offset, amount, ucl, rule_ucl FROM frozen"
FROZEN_RULE_SCORE = f"WITH {FROZEN_CTES} SELECT kafka_partition, kafka_offset, score, rule_score FROM frozen"
PAIR_DISTANCES = f"""WITH {FROZEN_CTES}, pairs AS (SELECT DISTINCT postcode, prev_postcode FROM frozen)
SELECT p.postcode, p.prev_postcode,
       {_distance('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km
FROM pairs p JOIN dim a ON p.postcode = a.postcode JOIN dim b ON p.prev_postcode = b.postcode
"""

# --- the per-card recurrence -------------------------------------------------------


def _step(source: str) -> str:
    """One scoring step: rows of ``source`` carry a message and the state before it."""
    fires = "(r_ucl OR r_score OR sp > 0.25)"
    return f"""
    SELECT card_id, rn, kafka_partition, kafka_offset, st_pc AS prev_postcode, st_time AS prev_time,
           d AS distance_km, sp AS speed_kmps, r_ucl, r_score, sp > 0.25 AS r_speed,
           CASE WHEN {fires} THEN 'FRAUD' ELSE 'GENUINE' END AS status,
           CASE WHEN {fires} THEN st_pc ELSE postcode END AS nx_pc,
           CASE WHEN {fires} THEN st_la ELSE latitude END AS nx_la,
           CASE WHEN {fires} THEN st_lo ELSE longitude END AS nx_lo,
           CASE WHEN {fires} THEN st_t ELSE ev END AS nx_t,
           CASE WHEN {fires} THEN st_time ELSE event_time END AS nx_time
    FROM (SELECT *, CASE WHEN ev - st_t > 0 THEN d / (ev - st_t) ELSE {MAX_SPEED} END AS sp
          FROM (SELECT *, {_distance('latitude', 'longitude', 'st_la', 'st_lo')} AS d FROM ({source}) s0) s1) s2"""


FOLD_CTES = f"""{SCREEN_CTES},
base AS (
  SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY broker_ts, kafka_partition, kafka_offset) AS rn,
         CAST(epoch(event_time) AS BIGINT) AS ev, CAST(epoch(profile_time) AS BIGINT) AS pv,
         amount > ucl AS r_ucl, score < 200 AS r_score
  FROM reasons WHERE reject_reason IS NULL
),
walk AS (
  {_step("SELECT *, profile_postcode AS st_pc, prev_latitude AS st_la, prev_longitude AS st_lo, "
         "pv AS st_t, profile_time AS st_time FROM base WHERE rn = 1")}
  UNION ALL
  {_step("SELECT b.*, w.nx_pc AS st_pc, w.nx_la AS st_la, w.nx_lo AS st_lo, w.nx_t AS st_t, "
         "w.nx_time AS st_time FROM walk w JOIN base b ON b.card_id = w.card_id AND b.rn = w.rn + 1")}
),
screened AS (
  SELECT r.kafka_partition, r.kafka_offset, r.card_id, r.member_id, r.amount, r.pos_id, r.postcode,
         r.event_time, w.prev_postcode, w.prev_time, w.distance_km, w.speed_kmps,
         w.r_ucl AS rule_ucl, w.r_score AS rule_score, w.r_speed AS rule_speed, w.status, r.reject_reason,
         r.broker_ts, CAST(epoch(r.event_time) AS BIGINT) - CAST(epoch(w.prev_time) AS BIGINT) AS seconds
  FROM reasons r LEFT JOIN walk w ON r.kafka_partition = w.kafka_partition AND r.kafka_offset = w.kafka_offset
)"""

_SCREENED_COLUMNS = ("kafka_partition, kafka_offset, card_id, member_id, amount, pos_id, postcode, "
                     "event_time, prev_postcode, prev_time, distance_km, speed_kmps, rule_ucl, "
                     "rule_score, rule_speed, status, reject_reason")
SCREENED_IN_ARRIVAL_ORDER = f"WITH RECURSIVE {FOLD_CTES} SELECT {_SCREENED_COLUMNS} FROM screened"
TRAVEL_SPEEDS = f"""WITH RECURSIVE {FOLD_CTES}
SELECT kafka_partition, kafka_offset, distance_km, seconds, speed_kmps FROM screened WHERE status IS NOT NULL
"""
SPEED_RULE = f"""WITH RECURSIVE {FOLD_CTES}
SELECT kafka_partition, kafka_offset, speed_kmps, rule_speed FROM screened WHERE status IS NOT NULL
"""
RULE_FLAGS_AND_VERDICT = f"""WITH RECURSIVE {FOLD_CTES}
SELECT kafka_partition, kafka_offset, rule_ucl, rule_score, rule_speed, status
FROM screened WHERE status IS NOT NULL
"""
LATE_MESSAGES = f"""WITH RECURSIVE {FOLD_CTES}
SELECT kafka_partition, kafka_offset, card_id, event_time, prev_time, -seconds AS lateness_seconds, status
FROM screened WHERE status IS NOT NULL AND seconds <= 0
"""
DAILY_RULE_HITS = f"""WITH RECURSIVE {FOLD_CTES}
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS scored_count,
       count(*) FILTER (WHERE status = 'FRAUD') AS fraud_count,
       count(*) FILTER (WHERE status = 'GENUINE') AS genuine_count,
       count(*) FILTER (WHERE rule_ucl) AS ucl_hits, count(*) FILTER (WHERE rule_score) AS score_hits,
       count(*) FILTER (WHERE rule_speed) AS speed_hits
FROM screened WHERE status IS NOT NULL GROUP BY 1
"""
TOP_FRAUD_CARDS = f"""WITH RECURSIVE {FOLD_CTES}
SELECT CAST(row_number() OVER (ORDER BY fraud_count DESC, card_id) AS INTEGER) AS rank, card_id,
       fraud_count, scored_count
FROM (SELECT card_id, count(*) FILTER (WHERE status = 'FRAUD') AS fraud_count, count(*) AS scored_count
      FROM screened WHERE status IS NOT NULL GROUP BY card_id) c
WHERE fraud_count > 0 ORDER BY fraud_count DESC, card_id LIMIT 100
"""
PROFILE_AFTER_STREAM = f"""WITH RECURSIVE {FOLD_CTES},
last_genuine AS (
  SELECT card_id, postcode, event_time FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY broker_ts DESC, kafka_partition DESC,
                                 kafka_offset DESC) AS k
    FROM screened WHERE upper(status) = 'GENUINE') g WHERE k = 1
)
SELECT p.card_id, p.ucl, coalesce(g.postcode, p.postcode) AS postcode,
       CASE WHEN g.card_id IS NOT NULL THEN g.event_time ELSE p.transaction_time END AS transaction_time, p.score
FROM profile p LEFT JOIN last_genuine g ON p.card_id = g.card_id
"""
NO_DISAGREEMENT = """
SELECT CAST(NULL AS INTEGER) AS kafka_partition, CAST(NULL AS BIGINT) AS kafka_offset,
       CAST(NULL AS VARCHAR) AS stream_status, CAST(NULL AS VARCHAR) AS batch_status,
       CAST(NULL AS VARCHAR) AS stream_reason, CAST(NULL AS VARCHAR) AS batch_reason
WHERE false
"""

# --- rebuild from the ledger (history plus streamed verdicts) -------------------

REBUILD_CTES = f"""{FOLD_CTES},
ledger_genuine AS (
  SELECT card_id, amount, postcode, pos_id, {_hist_time('transaction_dt')} AS t
  FROM card_transactions WHERE status = 'GENUINE'
  UNION ALL
  SELECT card_id, amount, postcode, pos_id, event_time FROM screened WHERE status = 'GENUINE'
),
r_last_ten AS (
  SELECT * FROM (
    SELECT card_id, amount, postcode, t,
           row_number() OVER (PARTITION BY card_id ORDER BY t DESC NULLS LAST, pos_id DESC NULLS LAST,
                              postcode DESC NULLS LAST, amount DESC NULLS LAST) AS rank
    FROM ledger_genuine WHERE t IS NOT NULL) r
  WHERE rank <= 10
),
rebuilt AS (
  SELECT s.card_id, u.ucl, l.postcode, l.t AS transaction_time, s.score
  FROM card_score s
  JOIN (SELECT card_id, avg(amount) + 3 * stddev_pop(amount) AS ucl FROM r_last_ten GROUP BY card_id) u
    ON s.card_id = u.card_id
  JOIN (SELECT card_id, postcode, t FROM r_last_ten WHERE rank = 1) l ON s.card_id = l.card_id
)"""
REBUILT_PROFILE = f"WITH RECURSIVE {REBUILD_CTES} SELECT * FROM rebuilt"
PROFILE_CHANGES = f"""WITH RECURSIVE {REBUILD_CTES}
SELECT coalesce(o.card_id, n.card_id) AS card_id,
       CASE WHEN o.card_id IS NULL THEN 'added' WHEN n.card_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.ucl AS old_ucl, n.ucl AS new_ucl, o.postcode AS old_postcode, n.postcode AS new_postcode,
       o.transaction_time AS old_time, n.transaction_time AS new_time, o.score AS old_score, n.score AS new_score
FROM profile o FULL OUTER JOIN rebuilt n ON o.card_id = n.card_id
WHERE o.card_id IS NULL OR n.card_id IS NULL
   OR o.postcode IS DISTINCT FROM n.postcode OR o.transaction_time IS DISTINCT FROM n.transaction_time
   OR o.score IS DISTINCT FROM n.score
   OR NOT ((o.ucl IS NULL AND n.ucl IS NULL)
           OR coalesce(abs(o.ucl - n.ucl) <= 1e-9 * greatest(abs(o.ucl), abs(n.ucl)), false))
"""

# Copies of a log record are identical rows, so each record once is a DISTINCT.
LOG_RECORDS_ONCE = """
SELECT DISTINCT kafka_partition, kafka_offset, broker_ts, msg_key, payload FROM transaction_stream
"""

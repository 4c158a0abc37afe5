"""Declared schemas.  Nothing in the library infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# Source files and tables.
HISTORY_DDL = ("card_id BIGINT, member_id BIGINT, amount DOUBLE, postcode INT, pos_id BIGINT, "
               "transaction_dt STRING, status STRING")
CARD_MEMBER_DDL = ("card_id BIGINT, member_id BIGINT, member_joining_dt STRING, "
                   "card_purchase_dt STRING, country STRING, city STRING")
MEMBER_SCORE_DDL = "member_id BIGINT, score INT"
SCORE_UPDATES_DDL = "change_id BIGINT, member_id BIGINT, score INT, updated_at TIMESTAMP, source STRING"
POSTCODE_FILE_DDL = ("line_no BIGINT, postcode STRING, latitude DOUBLE, longitude DOUBLE, city STRING, "
                     "state_name STRING, post_id STRING")
MESSAGE_LOG_DDL = ("kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, msg_key STRING, "
                   "payload STRING")

# The JSON payload of one point-of-sale message, every field read as text so
# that quoted numbers survive and can be checked before casting.
PAYLOAD_TEXT_SCHEMA = T.StructType([
    T.StructField("card_id", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("pos_id", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("transaction_dt", T.StringType()),
])

# Published profile, one row per card.
PROFILE_COLUMNS = ["card_id", "ucl", "postcode", "transaction_time", "score"]

# Outcome of screening one message: scored (status set) or rejected (reason set).
SCREENED_COLUMNS = [
    "kafka_partition", "kafka_offset", "card_id", "member_id", "amount", "pos_id", "postcode",
    "event_time", "prev_postcode", "prev_time", "distance_km", "speed_kmps", "rule_ucl",
    "rule_score", "rule_speed", "status", "reject_reason",
]

# Time text patterns: the history file is year-first, stream messages day-first.
HISTORY_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
STREAM_TIME_PATTERN = "dd-MM-yyyy HH:mm:ss"

"""The transaction ledger: every past and screened transaction with its status.

The history file is loaded once as batch ``-1``; each screening batch writes a batch of its
own (see :mod:`swipeguard.sources.batch_table`), so replaying a batch replaces its rows
instead of adding them.  Stream rows are keyed by their log position, history rows by
their place in the load, so ids are distinct across the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import history_rowid, message_rowid
from ..functions.timeparse import parse_history_time
from ..sources.batch_table import BatchTable, drop_replaced

HISTORY_BATCH = -1
# ``replaces`` names the batch that holds the message's earlier verdict, if it was corrected.
LEDGER_SCHEMA = ("rowid STRING, card_id BIGINT, member_id BIGINT, amount DOUBLE, postcode INT, "
                 "pos_id BIGINT, transaction_dt STRING, event_time TIMESTAMP, status STRING, "
                 "kafka_partition INT, kafka_offset BIGINT, load_batch BIGINT, replaces BIGINT")


def history_rows(history: DataFrame) -> DataFrame:
    """History lines as ledger rows: every line kept, with an id and a parsed time."""
    return history.select(
        history_rowid().alias("rowid"), "card_id", "member_id", "amount", "postcode", "pos_id",
        "transaction_dt", parse_history_time(F.col("transaction_dt")).alias("event_time"),
        "status", F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"),
        F.lit(HISTORY_BATCH).cast("bigint").alias("load_batch"), F.lit(None).cast("bigint").alias("replaces"))


def stream_rows(scored: DataFrame, batch_id: int) -> DataFrame:
    """Scored messages as ledger rows of one load batch (rejected rows excluded)."""
    replaces = "replaces" if "replaces" in scored.columns else F.lit(None).cast("bigint").alias("replaces")
    return (scored.where(F.col("status").isNotNull())
            .select(message_rowid(F.col("kafka_partition"), F.col("kafka_offset")).alias("rowid"),
                    "card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt",
                    "event_time", "status", "kafka_partition", "kafka_offset",
                    F.lit(batch_id).cast("bigint").alias("load_batch"), replaces))


def ledger_table(spark: SparkSession, ledger_root: str) -> BatchTable:
    return BatchTable(spark, ledger_root, LEDGER_SCHEMA,
                      lambda rows: drop_replaced(rows, ["kafka_partition", "kafka_offset"], "load_batch"))


def load_history(history: DataFrame, ledger_root: str) -> None:
    ledger_table(history.sparkSession, ledger_root).write(history_rows(history), HISTORY_BATCH)


def scan_ledger(spark: SparkSession, ledger_root: str) -> DataFrame:
    """The ledger with an ``origin`` column: 'history' for batch -1, else 'stream'."""
    origin = F.when(F.col("load_batch") == HISTORY_BATCH, F.lit("history")).otherwise(F.lit("stream"))
    return ledger_table(spark, ledger_root).read().withColumn("origin", origin)

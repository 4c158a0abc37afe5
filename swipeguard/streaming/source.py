"""Streaming sources of point-of-sale messages.

Both sources yield the message-log columns ``kafka_partition, kafka_offset,
broker_ts, msg_key, payload``.  Progress is recorded in the query's checkpoint,
never by automatic offset commits, so a restart resumes exactly after the last
committed micro-batch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..schemas import MESSAGE_LOG_DDL


# Default cap on records per micro-batch: a busy card's rows of one batch are
# folded together in one task, so the batch size bounds that task's memory.
MAX_OFFSETS_PER_TRIGGER = 2_000_000


def kafka_source(spark: SparkSession, bootstrap_servers: str, topic: str,
                 max_offsets_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER,
                 **options: str) -> DataFrame:
    """Subscribe to one topic from the earliest offset of every partition.

    Needs the Spark Kafka connector on the classpath.  Each micro-batch takes at
    most ``max_offsets_per_trigger`` records (None for no cap).
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"))


def file_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Message-log rows from Parquet files landing in ``path``, oldest file first.

    ``path`` is a folder, a glob, or a single file (read through a glob over its
    folder).
    """
    reader = spark.readStream.schema(MESSAGE_LOG_DDL).option("latestFirst", "false")
    if path.rstrip("/").endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{name[:-1]}[t]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep per-card state in RocksDB (off-heap, spills to disk) unless a store was chosen.

    The choice is recorded in a new query's checkpoint; restarts keep it.
    """
    current = spark.conf.get(_PROVIDER_KEY, None)
    if current in (None, "", _DEFAULT_PROVIDER):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


# Offsets of one log partition that are checked together, as a power of two: large enough for few
# entries in the state, small enough for many tasks to share a long partition.
BLOCK_BITS = 16
RECORD_COLUMNS = ["kafka_partition", "kafka_offset", "broker_ts", "msg_key", "payload"]


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges ``[start, end)`` in order, with ``offsets`` added and ranges that touch joined."""
    starts, ends = np.concatenate([starts, offsets]), np.concatenate([ends, offsets + 1])
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    opens = np.append(True, starts[1:] > reach[:-1])[:len(starts)]
    return starts[opens], reach[np.append(opens[1:], True)[:len(starts)]]


def _unseen(_, pdfs, state):
    """The block's records that no earlier batch or chunk held."""
    starts, ends = (np.array(side, np.int64) for side in (state.get if state.exists else ((), ())))
    for pdf in pdfs:
        pdf = pdf.drop_duplicates("kafka_offset")
        offsets = pdf["kafka_offset"].to_numpy(np.int64)
        at = np.searchsorted(starts, offsets, side="right") - 1
        new = (at < 0) | (offsets >= np.append(ends, 0)[at])
        starts, ends = add_offsets(starts, ends, offsets[new])
        yield pdf.loc[new, RECORD_COLUMNS]
    state.update((starts.tolist(), ends.tolist()))


def distinct_records(stream: DataFrame) -> DataFrame:
    """Each record once, however late or often it is delivered again.

    State holds the ranges of offsets seen in each block of a partition: one range while records
    come in order, and more only around those still missing.  Blocks are checked in parallel.
    """
    # Times pass through pandas as integers.
    rows = stream.select(*[F.unix_micros(c).alias(c) if c == "broker_ts" else F.col(c) for c in RECORD_COLUMNS],
                         F.shiftright("kafka_offset", BLOCK_BITS).alias("block"))
    once = rows.groupBy("kafka_partition", "block").applyInPandasWithState(
        _unseen, "kafka_partition INT, kafka_offset BIGINT, broker_ts BIGINT, msg_key STRING, payload STRING",
        "starts ARRAY<BIGINT>, ends ARRAY<BIGINT>", "append", GroupStateTimeout.NoTimeout)
    return once.withColumn("broker_ts", F.timestamp_micros("broker_ts"))

"""The screening stream equals the table fold for any micro-batch split, and replays are harmless."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from swipeguard.plans.inputs import Inputs
from swipeguard.streaming.source import add_offsets, distinct_records, file_source, use_rocksdb_state


def _write_in_order(log, folder: str, pieces: int) -> None:
    """Write the log as ``pieces`` folders, one after another, in broker-time order."""
    cuts = log.select(F.percentile_approx("broker_ts", [i / pieces for i in range(1, pieces)]).alias("q")) \
        .first()["q"]
    bounds = [None, *cuts, None]
    for i in range(pieces):
        part = log
        if bounds[i] is not None:
            part = part.where(F.col("broker_ts") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col("broker_ts") < F.lit(bounds[i + 1]))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/piece{i:03d}")


def test_screening_cycle_screens_every_message_once(spark, odd):
    import datetime as dt

    from swipeguard.streaming.cycle import screening_cycle
    out = screening_cycle(spark, odd, rebuild=dt.timedelta(days=11)).cache()
    distinct = Inputs(spark, odd).message_log.select("kafka_partition", "kafka_offset").distinct().count()
    assert out.count() == distinct
    assert out.select("kafka_partition", "kafka_offset").distinct().count() == distinct
    assert out.where(F.col("status").isNull() & F.col("reject_reason").isNull()).count() == 0
    assert out.where(F.col("profile_version").isNull()).count() == 0
    assert out.select("profile_version").distinct().count() >= 3


def test_cycle_first_period_equals_batch_fold_of_its_messages(spark, odd):
    import datetime as dt

    from swipeguard.functions.decode import decode_payload
    from swipeguard.operators.fold import last_genuine_state
    from swipeguard.streaming.cycle import screening_cycle

    inp = Inputs(spark, odd)
    log = inp.message_log
    span = log.agg(F.min("broker_ts").alias("lo"), F.max("broker_ts").alias("hi")).first()
    period = (span["hi"] - span["lo"]) / 2 + dt.timedelta(seconds=1)
    out = screening_cycle(spark, odd, refresh=period, rebuild=period).cache()
    first_version = out.agg(F.min("profile_version")).first()[0]
    first = out.where(F.col("profile_version") == first_version).drop("profile_version")
    early = log.where(F.col("broker_ts") < F.lit(span["lo"] + period))
    batch = last_genuine_state(decode_payload(early), inp.profile, inp.dim).select(*first.columns)
    assert first.count() == early.select("kafka_partition", "kafka_offset").distinct().count()
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0


def _same_rows(got, want) -> None:
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_offset_ranges():
    starts = ends = np.array([], np.int64)
    for offsets, ranges in (([2, 0, 1], [(0, 3)]), ([7, 5], [(0, 3), (5, 6), (7, 8)]), ([6], [(0, 3), (5, 8)]),
                            ([], [(0, 3), (5, 8)]), ([4, 3], [(0, 8)])):
        starts, ends = add_offsets(starts, ends, np.array(offsets, np.int64))
        assert list(zip(starts.tolist(), ends.tolist())) == ranges


def test_long_partition_is_shared_by_tasks(spark):
    """One log partition's records, some delivered again later, are checked in several groups."""
    root = tempfile.mkdtemp(prefix="long-partition-test-")
    # Made up for the test: records without a message.
    log = spark.range(200_000).select(
        F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"), F.timestamp_seconds("id").alias("broker_ts"),
        F.lit(None).cast("string").alias("msg_key"), F.lit(None).cast("string").alias("payload"))
    log.coalesce(1).write.parquet(f"{root}/src/piece0")
    log.where("kafka_offset % 1000 = 0").coalesce(1).write.parquet(f"{root}/src/piece1")
    use_rocksdb_state(spark)
    query = (distinct_records(file_source(spark, f"{root}/src/*/*.parquet", 1)).writeStream.format("parquet")
             .option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4
    kept = spark.read.parquet(f"{root}/out").select("kafka_offset")
    assert kept.count() == kept.distinct().count() == 200_000

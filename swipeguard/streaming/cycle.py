"""The full screening cycle: build, screen, refresh scores, rebuild, restart.

Two periods run side by side:

* every *refresh* (four hours) the score changes recorded since the last one are
  imported, by change number, and screening uses them from then on;
* every *rebuild* (a week) profiles are built again from the whole ledger (history
  plus every streamed verdict) with the refreshed scores and published as a new
  version, and the stream restarts from its checkpoint to pick that version up.

Between restarts the profile carries each card's coming scores with the time from
which they are known, so the refreshes need no restart of their own.  The per-card
last place and time live in the stream's state and survive the restarts.  The
arrivals of each rebuild period are read from the message log as new files of the
stream source, so the whole log is screened exactly once over the cycle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import state as ST
from ..operators.profile import build_profile
from ..plans import ledger
from ..plans.inputs import Inputs
from ..plans.publish import complete_versions, publish, read_current
from ..schemas import SCREENED_COLUMNS
from ..session import work_dir
from ..sources.incremental import record_mark
from ..sources.postcodes import checked_broadcast
from .jobs import run_available
from .scoring import VERDICT_DDL, partitioned_profile

REFRESH = dt.timedelta(hours=4)
REBUILD = dt.timedelta(days=7)


def _land_period(log: DataFrame, lo, hi, path: str) -> None:
    """Write the messages with broker time in [lo, hi) as one new source folder.

    All files of the folder arrive in the same micro-batch, and the stream
    orders each card's rows itself, so the write stays parallel.
    """
    part = log.where((F.col("broker_ts") >= F.lit(lo)) & (F.col("broker_ts") < F.lit(hi)))
    part.write.mode("overwrite").parquet(path)


def import_marks(changes: DataFrame, first: dt.datetime, refresh: dt.timedelta) -> list[tuple[dt.datetime, int]]:
    """``(time, last change number)`` of each import that brings new changes, in order.

    Changes are recorded in the order of their numbers, so one that took effect earlier
    than those before it was recorded late and comes with them.  Changes from before
    ``first`` come with the first import.  The list has at most one entry per ``refresh``.
    """
    length = refresh // dt.timedelta(microseconds=1)
    past = F.unix_micros("updated_at") - F.unix_micros(F.lit(first).cast("timestamp"))
    slots = (changes.groupBy(F.greatest(F.floor(past / length), F.lit(0)).alias("slot"))
             .agg(F.max("change_id").alias("mark")).orderBy("slot").collect())
    marks: list[tuple[dt.datetime, int]] = []
    for slot, mark in slots:
        if not marks or mark > marks[-1][1]:
            marks.append((first + (slot + 1) * refresh, mark))
    return marks


def _import_time(marks: list[tuple[dt.datetime, int]]) -> Column:
    """The time of the import that brings a change; null after the last one."""
    found = F.lit(None).cast("timestamp")
    for time, mark in reversed(marks):
        found = F.when(F.col("change_id") <= mark, F.lit(time).cast("timestamp")).otherwise(found)
    return found


def screening_cycle(spark: SparkSession, data_dir: str, refresh: dt.timedelta = REFRESH,
                    rebuild: dt.timedelta = REBUILD) -> DataFrame:
    """Run the cycle over the whole message log; returns every screened row with its profile version.

    Every message is screened once.  An empty log gives no rows.
    """
    inp = Inputs(spark, data_dir)
    log = inp.message_log
    span = log.agg(F.min("broker_ts").alias("lo"), F.max("broker_ts").alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], VERDICT_DDL).select(
            *SCREENED_COLUMNS, F.lit(None).cast("string").alias("profile_version"))
    root = work_dir(spark, "cycle")
    ledger_root, snapshot_root = f"{root}/ledger", f"{root}/score_snapshot"
    ledger.load_history(inp.history.select("card_id", "member_id", "amount", "postcode", "pos_id",
                                           "transaction_dt", "status"), ledger_root)
    publish(build_profile(inp.history, inp.card_member, inp.member_score), f"{root}/profile")
    publish(inp.postcodes, f"{root}/postcodes")
    dim = checked_broadcast(read_current(spark, f"{root}/postcodes"))
    publish(ST.score_snapshot(inp.member_score), snapshot_root)
    marks = import_marks(inp.score_updates, span["lo"], refresh)
    source = f"{root}/source/*/*.parquet"
    start, index, versions, done, mark = span["lo"], 0, [], -1, None
    while start <= span["hi"]:
        end = start + rebuild
        last = end > span["hi"]
        # Imports of this period; the last one also takes what is recorded after the log's end.
        due = [(time, number) for time, number in marks if start < time and (last or time <= end)]
        fresh = inp.score_updates if mark is None else inp.score_updates.where(F.col("change_id") > mark)
        changes = fresh.where(F.col("change_id") <= due[-1][1]) if due else fresh.limit(0)
        _land_period(log, start, end, f"{root}/source/period{index:06d}")
        profile_path = complete_versions(spark, f"{root}/profile")[-1]
        snapshot = read_current(spark, snapshot_root)
        profile = partitioned_profile(ST.with_score_steps(
            spark.read.parquet(profile_path), inp.card_member, snapshot,
            changes.withColumn("starts", _import_time(due))))
        sink = run_available(spark, source, profile, dim, f"{root}/stream")
        profile.unpersist()
        top = sink.verdicts.last_batch()
        top = done if top is None else top
        versions += [(b, profile_path.rsplit("/", 1)[-1]) for b in range(done + 1, top + 1)]
        done = top
        if due:
            publish(ST.merge_changes(snapshot, changes), snapshot_root)
            mark = due[-1][1]
            record_mark(spark, f"{root}/marks", "score_updates", mark)
        # Rebuild from the ledger: history plus every streamed verdict so far.
        streamed = sink.ledger.read()
        full = ledger.scan_ledger(spark, ledger_root).select(
            "card_id", "amount", "postcode", "pos_id", "event_time", "status").unionByName(
            streamed.select("card_id", "amount", "postcode", "pos_id", "event_time", "status"))
        scores = read_current(spark, snapshot_root).select("member_id", "score")
        publish(build_profile(full, inp.card_member, scores), f"{root}/profile")
        start, index = end, index + 1
    # One row per stream batch: small, bounded by the number of restarts.
    version_of = spark.createDataFrame(versions, "batch_id BIGINT, profile_version STRING")
    return sink.results().select(*SCREENED_COLUMNS, "batch_id").join(
        F.broadcast(version_of), "batch_id", "left").drop("batch_id")

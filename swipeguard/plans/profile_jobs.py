"""Batch-layer jobs: history to staged tables to a published profile.

Each function takes a session and the folder holding the screening tables and
returns the job's result as a DataFrame.  Jobs that write (staging, ledger,
profile versions) put their files under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import composite_key
from ..functions.render import profile_line
from ..functions.timeparse import parse_history_time
from ..operators import profile as P
from ..session import work_dir
from ..sources.columnar import overwrite_external_table, read_columnar, write_orc_snappy
from .inputs import Inputs
from .publish import publish, read_current

PROFILE_COLUMNS = ["card_id", "ucl", "postcode", "transaction_time", "score"]


def genuine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past transactions with status exactly GENUINE, five columns."""
    return P.genuine_history(Inputs(spark, data_dir).history)


def last_n_genuine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's ten newest genuine past transactions, ranked newest first."""
    return P.last_n_genuine(P.genuine_candidates(Inputs(spark, data_dir).history))


def card_ucl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper control limit per card from its last ten genuine amounts."""
    return P.card_ucl(last_n_genuine(spark, data_dir))


def last_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcode and time of each card's newest genuine past transaction."""
    return P.last_location(last_n_genuine(spark, data_dir))


def card_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card with its holder's credit score."""
    inp = Inputs(spark, data_dir)
    return P.card_score(inp.card_member, inp.member_score)


def card_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile assembled from the three staged tables (score, limit, last place)."""
    inp = Inputs(spark, data_dir)
    last_ten = P.last_n_genuine(P.genuine_candidates(inp.history))
    return P.card_profile(P.card_score(inp.card_member, inp.member_score), P.card_ucl(last_ten),
                          P.last_location(last_ten))


def stage_tables(inp: Inputs, root: str) -> dict[str, str]:
    """Write the four staging tables as Snappy ORC; returns their paths.

    The last ten are ranked once and staged; limit and last place are then
    computed from the staged copy, so the ranking window runs a single time.
    Rewriting a staging folder replaces its earlier contents.
    """
    spark = inp.spark
    paths = {name: f"{root}/{name}" for name in ("card_score", "card_last_ten", "card_ucl",
                                                  "card_zipcode")}
    write_orc_snappy(P.card_score(inp.card_member, inp.member_score), paths["card_score"])
    write_orc_snappy(P.last_n_genuine(P.genuine_candidates(inp.history)), paths["card_last_ten"])
    last_ten = read_columnar(spark, paths["card_last_ten"], "orc")
    write_orc_snappy(P.card_ucl(last_ten), paths["card_ucl"])
    write_orc_snappy(P.last_location(last_ten), paths["card_zipcode"])
    return paths


def orc_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the four batch tables as Snappy ORC and count what reads back."""
    inp = Inputs(spark, data_dir)
    paths = stage_tables(inp, work_dir(spark, "staging"))
    counts = None
    for name, path in paths.items():
        one = read_columnar(spark, path, "orc").agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def profile_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch layer: stage, assemble and publish one profile per card.

    The staged tables are written as Snappy ORC and read back for the final
    join, as the batch layer hands tables from stage to stage; the profile is
    published as a new complete version and returned as read through it.
    """
    inp = Inputs(spark, data_dir)
    root = work_dir(spark, "profile_build")
    paths = stage_tables(inp, f"{root}/staging")
    staged = {name: read_columnar(spark, path, "orc") for name, path in paths.items()}
    profile = P.card_profile(staged["card_score"], staged["card_ucl"], staged["card_zipcode"])
    publish(profile, f"{root}/profile")
    return read_current(spark, f"{root}/profile").select(*PROFILE_COLUMNS)


def profile_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the built profile as a version and read it back by its published name."""
    inp = Inputs(spark, data_dir)
    root = work_dir(spark, "profile_publish")
    publish(inp.profile, root)
    return read_current(spark, root).select(*PROFILE_COLUMNS)


def profile_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile as one text line: card,ucl,postcode,score,time."""
    prof = Inputs(spark, data_dir).profile
    return prof.select("card_id", profile_line(F.col("card_id"), F.col("ucl"), F.col("postcode"),
                                               F.col("score"), F.col("transaction_time")).alias("line"))


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare a named external card-score table and replace its contents, twice."""
    scores = card_score(spark, data_dir)
    location = work_dir(spark, "card_score_table")
    name = "card_score_" + location.rsplit("/", 1)[-1]
    overwrite_external_table(spark, name, location, scores)
    return overwrite_external_table(spark, name, location, scores)


def composite_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key past transactions by card and second, counting rows per key."""
    hist = Inputs(spark, data_dir).history
    timed = hist.select("card_id", parse_history_time(F.col("transaction_dt")).alias("transaction_time")) \
        .where(F.col("transaction_time").isNotNull())
    return (timed.groupBy("card_id", "transaction_time").agg(F.count(F.lit(1)).alias("row_count"))
            .select(composite_key(F.col("card_id"), F.col("transaction_time")).alias("composite_key"),
                    "card_id", "transaction_time", "row_count"))

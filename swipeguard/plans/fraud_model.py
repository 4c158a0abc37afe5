"""A learned second opinion: the probability that a payment is fraud.

The model looks at what the screening rules look at, but weighs it: the amount against the card's
earlier payments, the travel from their places, and the holder's credit score.  Earlier payments
count whatever their status, as the status of recent ones is not known yet when a payment arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import SPEED_LIMIT_KMPS, distance_km, elapsed_seconds
from ..functions.timeparse import parse_history_time
from ..operators.past import genuine_past
from ..operators.profile import card_score
from ..operators.screening import FRAUD, GENUINE_STATUS, SCORE_FLOOR, with_coordinates
from ..session import work_dir
from .inputs import Inputs

CUT = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
PAYMENT = ["card_id", "transaction_time", "amount", "postcode", "pos_id", "recorded_status"]
FEATURES = ["amount_size", "no_amount", "excess", "over_limit", "no_past", "unreachable", "share_unreachable", "nearest",
            "no_place", "score_part", "low_score", "no_score"]


def _size(amount: Column) -> Column:
    """Amounts differ by factors, so they are compared as logarithms; null if there is none."""
    return F.when(amount.isNotNull() & ~F.isnan(amount), F.log1p(F.greatest(amount, F.lit(0.0))))


def payment_features(payments: DataFrame, scores: DataFrame, dim: DataFrame) -> DataFrame:
    """``payments`` with the model's features, none of them null.

    Each payment is compared with up to ten of its card's payments strictly before it.  What a
    missing amount, place, score or past would have told is 0, and a feature of its own says so.
    """
    placed = with_coordinates(payments, dim, "postcode", "")
    # The place of an earlier payment travels with it, so that it needs no lookup of its own.
    earlier = placed.select("card_id", "transaction_time", "amount", "pos_id",
                            F.struct("latitude", "longitude").alias("postcode"))
    scored = placed.join(scores.select("card_id", "score"), "card_id", "left")
    rows = genuine_past(earlier, scored.withColumn("at", F.col("transaction_time")))
    # What each earlier payment tells: the size of its amount, and the way from its place.
    here = F.col("latitude"), F.col("longitude")
    rows = (rows.withColumn("size", _size(F.col("amount")))
            .withColumn("sizes", F.filter(F.transform("past", lambda p: _size(p.amount)), lambda size: size.isNotNull()))
            .withColumn("distances", F.transform("past", lambda p: distance_km(*here, p.postcode.latitude, p.postcode.longitude)))
            .withColumn("speeds", F.filter(F.zip_with("distances", "past", lambda km, p: km / elapsed_seconds(
                F.col("transaction_time"), p["at"])), lambda speed: speed.isNotNull())))
    zero, mean = F.lit(0.0), F.col("mean")
    count = F.nullif(F.size("sizes"), F.lit(0))
    rows = rows.withColumn("mean", F.aggregate("sizes", zero, lambda total, size: total + size) / count)
    squares = F.aggregate("sizes", zero, lambda total, size: total + (size - mean) * (size - mean))
    too_fast = F.size(F.filter("speeds", lambda speed: speed > SPEED_LIMIT_KMPS))
    features = {
        "amount_size": F.col("size"),
        "no_amount": F.col("size").isNull(),
        "excess": F.col("size") - mean,
        "over_limit": F.col("size") > mean + 3 * F.sqrt(squares / count),
        "no_past": F.size("past") == 0,
        "unreachable": F.get("speeds", F.lit(0)) > SPEED_LIMIT_KMPS,
        "share_unreachable": too_fast / F.nullif(F.size("speeds"), F.lit(0)),
        "nearest": F.log1p(F.array_min("distances")),
        "no_place": F.col("latitude").isNull() | F.col("longitude").isNull(),
        "score_part": F.col("score") / 1000,
        "low_score": F.col("score") < SCORE_FLOOR,
        "no_score": F.col("score").isNull(),
    }
    return rows.select(*payments.columns, *[F.coalesce(features[name].cast("double"), zero).alias(name)
                                            for name in FEATURES])


def fit_fraud_model(known: DataFrame, path: str) -> bool:
    """Learn from featured payments of known status and store the model under ``path``.

    Returns False, and stores nothing, unless both statuses occur.
    """
    labelled = known.withColumn("label", (F.col("recorded_status") == FRAUD).cast("double"))
    if labelled.select("label").distinct().count() < 2:
        return False
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=1e-4)]
    Pipeline(stages=steps).fit(labelled).write().save(path)
    return True


def fraud_probability(featured: DataFrame, path: str) -> DataFrame:
    """Featured payments with the ``fraud_probability`` that the model stored under ``path`` gives them."""
    scored = PipelineModel.load(path).transform(featured)
    return scored.withColumn("fraud_probability", F.get(vector_to_array("probability"), F.lit(1)))


def learned_fraud_scores(spark: SparkSession, data_dir: str, cut: dt.datetime = CUT) -> DataFrame:
    """Fraud probabilities of all past payments from ``cut`` on, learned from all those before.

    Payments without a readable time or a known status are left out; repeated rows each count.
    If the payments before ``cut`` lack fraud or genuine ones, the probabilities are null.
    """
    inp = Inputs(spark, data_dir)
    payments = (inp.history.withColumn("transaction_time", parse_history_time(F.col("transaction_dt")))
                .withColumn("recorded_status", F.col("status"))
                .where(F.col("transaction_time").isNotNull() & F.col("status").isin(GENUINE_STATUS, FRAUD))
                .select(*PAYMENT))
    root = work_dir(spark, "fraud_model")
    scores = card_score(inp.card_member, inp.member_score)
    payment_features(payments, scores, inp.dim).write.parquet(f"{root}/features")
    featured = spark.read.parquet(f"{root}/features")
    later = featured.where(F.col("transaction_time") >= F.lit(cut))
    if fit_fraud_model(featured.where(F.col("transaction_time") < F.lit(cut)), f"{root}/model"):
        return fraud_probability(later, f"{root}/model").select(*PAYMENT, "fraud_probability")
    return later.select(*PAYMENT, F.lit(None).cast("double").alias("fraud_probability"))

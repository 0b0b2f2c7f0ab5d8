"""Predict installation propensity and lead time for referrals.

Both models train on referrals created before a cutoff date and score the rest. Features are the referral's channel,
site, and the site's city and state, never its own outcome. The propensity model also target-encodes the referrer.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchbook.functions.dates import midnight_literal
from vouchbook.operators.normalize import filter_dated_rows, select_distinct_referrals
from vouchbook.operators.skew import lookup_join
from vouchbook.plans.analytics.installs import LEAD_DAYS, with_lead_days
from vouchbook.schema import (
    CHANNEL,
    CODE,
    CREATED,
    INSTALL_VALID,
    REFERRAL_ID,
    SITE_ID,
    SITE_STATE,
    VALID,
)
from vouchbook.workspace import materialize_with_metrics, new_scratch_path

_CATEGORICAL_COLUMNS = [CHANNEL, "site", "city", "copied_state", "current_state"]
_NUM_HASHED_FEATURES = 2**13
# Regularization strength, roughly equal to adding this many average-outcome referrals per category and per referrer.
_PRIOR_REFERRALS = 10
_WEIGHTED_EXAMPLES_PER_TASK = 250_000
_SOLVER_PARAMS = {
    "weightCol": "count",
    "standardization": False,
    "maxIter": 30,
    "tol": 1e-4,
}


def predict_install_propensity(
    referrals: DataFrame, sites: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the ``probability`` of a valid installation using logistic regression.

    Return one row per referral created on or after ``cutoff``, with its actual outcome in ``is_valid``.
    """
    label, is_train = F.col("label"), F.col("is_past")
    examples, train_stats = _build_examples(
        filter_dated_rows(referrals),
        sites,
        cutoff,
        F.col(INSTALL_VALID).eqNullSafe(VALID).cast("int"),
    )
    if train_stats["varies"]:
        examples = _with_referrer_target_encoding(examples, train_stats["mean"])
        hasher = _build_feature_hasher("track_record")
        model = LogisticRegression(
            regParam=_PRIOR_REFERRALS / train_stats["size"], **_SOLVER_PARAMS
        ).fit(_build_weighted_examples(examples, hasher))
        scored = _detach_from_session(model).transform(hasher.transform(examples))
        probability = vector_to_array(F.col("probability"))[1]
    else:
        scored = examples
        probability = F.lit(train_stats["mean"] if train_stats["size"] else 0.5)
    return scored.where(~is_train).select(
        REFERRAL_ID, (label == 1).alias("is_valid"), probability.alias("probability")
    )


def predict_install_delay(
    referrals: DataFrame, sites: DataFrame, cutoff: date
) -> DataFrame:
    """Return ``predicted_days`` and ``actual_days`` of lead time for installed referrals created from ``cutoff`` on.

    Lead times are long-tailed with multiplicative effects, so the target is log-transformed. Predictions therefore
    estimate a typical lead time rather than the mean.
    """
    lead_days = F.col(LEAD_DAYS)
    is_train = F.col("is_past")
    examples, train_stats = _build_examples(
        with_lead_days(referrals).where(lead_days >= 0),
        sites,
        cutoff,
        F.log1p(lead_days),
        LEAD_DAYS,
    )
    if train_stats["varies"]:
        hasher = _build_feature_hasher()
        model = LinearRegression(
            regParam=_PRIOR_REFERRALS / train_stats["size"], **_SOLVER_PARAMS
        ).fit(_build_weighted_examples(examples, hasher))
        scored = model.transform(hasher.transform(examples))
    else:
        scored = examples.withColumn("prediction", F.lit(train_stats["mean"] or 0.0))
    predicted_days = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return scored.where(~is_train).select(
        REFERRAL_ID,
        lead_days.alias("actual_days"),
        predicted_days.alias("predicted_days"),
    )


def _build_examples(
    dated_referrals: DataFrame,
    sites: DataFrame,
    cutoff: date,
    label: Column,
    *extra_columns: str,
) -> tuple[DataFrame, dict]:
    """Return deduplicated referrals with their features and label, plus summary statistics of the training labels."""
    state = F.lower(F.trim(SITE_STATE))
    referrals = select_distinct_referrals(
        dated_referrals,
        CODE,
        CHANNEL,
        SITE_ID,
        state.alias("copied_state"),
        (F.col(CREATED) < midnight_literal(cutoff)).alias("is_past"),
        label.alias("label"),
        *extra_columns,
    )
    examples = lookup_join(
        referrals, sites.select(SITE_ID, "city", state.alias("current_state")), SITE_ID
    )
    train_label = F.when(F.col("is_past"), F.col("label"))
    return materialize_with_metrics(
        examples.withColumn("site", F.col(SITE_ID).cast("string")),
        size=F.count(train_label),
        mean=F.avg(train_label),
        varies=F.min(train_label) < F.max(train_label),
    )


def _with_referrer_target_encoding(examples: DataFrame, base_rate: float) -> DataFrame:
    """Add ``track_record``, the referrer's smoothed log odds ratio against the base rate, rounded to one decimal.

    Training rows use leave-one-out encoding to avoid target leakage.
    """
    is_train, label = F.col("is_past"), F.col("label")
    referrer_stats = (
        examples.where(is_train)
        .groupBy(CODE)
        .agg(F.count("*").alias("tries"), F.sum(label).alias("successes"))
    )
    trials = F.zeroifnull(F.col("tries") - is_train.cast("int"))
    successes = F.zeroifnull(F.col("successes") - F.when(is_train, label).otherwise(0))
    odds = (successes + _PRIOR_REFERRALS * base_rate) / (
        trials - successes + _PRIOR_REFERRALS * (1 - base_rate)
    )
    log_odds_ratio = F.rint(F.log(odds * (1 - base_rate) / base_rate) * 10) / 10
    return lookup_join(examples, referrer_stats, CODE).select(
        *examples.columns, log_odds_ratio.alias("track_record")
    )


def _detach_from_session(model: LogisticRegressionModel) -> LogisticRegressionModel:
    """Save and reload a fitted model to drop its session reference, which cannot always be serialized to executors."""
    path = new_scratch_path(SparkSession.active(), "propensity-model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def _build_feature_hasher(*numeric_columns: str) -> FeatureHasher:
    """Build the feature hasher. Hashing needs no vocabulary and handles null and unseen categories."""
    return FeatureHasher(
        inputCols=[*_CATEGORICAL_COLUMNS, *numeric_columns],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )


def _build_weighted_examples(examples: DataFrame, hasher: FeatureHasher) -> DataFrame:
    """Aggregate identical training examples into weighted rows, so solver cost scales with distinct examples only.

    Partitioning and sort order are deterministic and independent of the referrals being scored.
    """
    columns = [*hasher.getInputCols(), "label"]
    weighted, metrics = materialize_with_metrics(
        examples.where("is_past").groupBy(*columns).count(), size=F.count("*")
    )
    num_partitions = math.ceil(metrics["size"] / _WEIGHTED_EXAMPLES_PER_TASK)
    return hasher.transform(
        weighted.repartition(num_partitions, *columns).sortWithinPartitions(*columns)
    )

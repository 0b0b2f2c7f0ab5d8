"""Referrer segmentation for campaign targeting."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchbook.functions.dates import to_calendar_date
from vouchbook.operators.normalize import filter_dated_rows, select_distinct_referrals
from vouchbook.schema import CODE, CREATED, INSTALL_VALID, VALID
from vouchbook.workspace import materialize, materialize_with_metrics


def segment_referrers(referrals: DataFrame, segments: int, seed: int = 0) -> DataFrame:
    """Assign each code a k-means ``segment`` by volume, valid installation rate and days since its last referral.

    Volume is log-transformed and all three features are standardized. Segments are numbered from 0 in descending
    order of volume.
    """
    distinct_referrals = select_distinct_referrals(
        filter_dated_rows(referrals).where(F.col(CODE).isNotNull()),
        CODE,
        to_calendar_date(CREATED).alias("day"),
        F.col(INSTALL_VALID).eqNullSafe(VALID).alias("is_valid"),
    )
    referrer_stats, metrics = materialize_with_metrics(
        distinct_referrals.groupBy(CODE).agg(
            F.count("*").alias("n_referrals"),
            (F.count_if("is_valid") / F.count("*")).alias("valid_share"),
            F.max("day").alias("last_day"),
        ),
        last_day=F.max("last_day"),
    )
    days_idle = F.datediff(F.lit(metrics["last_day"]), "last_day")
    profiles = referrer_stats.withColumn("days_idle", days_idle).drop("last_day")
    if metrics["last_day"] is None:
        return profiles.withColumn("segment", F.lit(0))

    features = _standardize_features(
        profiles, [F.log("n_referrals"), F.col("valid_share"), F.col("days_idle")]
    )
    # There are far fewer distinct profiles than codes, so fit k-means on profiles weighted by count.
    weighted_profiles = materialize(
        profiles.groupBy("n_referrals", "valid_share", "days_idle").count()
    )
    kmeans = KMeans(
        k=segments, seed=seed, weightCol="count", maxIter=100, tol=0.01, solver="row"
    )
    model = kmeans.fit(weighted_profiles.withColumn("features", features))

    centroid_volumes = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_volume = sorted(
        range(len(centroid_volumes)), key=lambda cluster: -centroid_volumes[cluster]
    )
    segment = (
        F.array_position(F.lit(clusters_by_volume), F.col("prediction")) - 1
    ).cast("int")
    clustered = model.transform(profiles.withColumn("features", features))
    return clustered.select(*profiles.columns, segment.alias("segment"))


def _standardize_features(df: DataFrame, features: list[Column]) -> Column:
    """Return a vector of the features scaled to zero mean and unit variance over ``df``. Constant features become 0."""
    stats = df.select(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    return array_to_vector(F.array(*scaled))

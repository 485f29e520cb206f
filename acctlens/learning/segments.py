"""Unsupervised behavioural segmentation of accounts using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.features.aggregation import IS_NIGHT
from acctlens.functions.clock import extract_hour
from acctlens.functions.expressions import exprs
from acctlens.learning.encoding import VECTOR_COLUMN, repartition_deterministically
from acctlens.operators.cohorts import label_accounts
from acctlens.operators.ledger import to_legs
from acctlens.plans.scratch import materialize_measured, create_small_df

# Aggregates over an account's legs: log-scaled transaction and counterparty counts, and the
# fractions of incoming, night-time and domestic-currency legs.
_SEGMENT_FEATURES = {
    "activity": "ln(1 + count(*))",
    "reach": "ln(1 + count(DISTINCT partner))",
    "incoming": "count_if(is_in) / count(*)",
    "night": f"count_if({IS_NIGHT}) / count(*)",
    "domestic": "count_if(currency_type = 'TWD') / count(*)",
}
_FEATURE_INDICES = range(len(_SEGMENT_FEATURES))


def _assign_clusters(accounts_df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add the standardised features (``point``) and the k-means assignment (``cluster``)."""
    means = ", ".join(f"coalesce(avg({name}), 0D)" for name in _SEGMENT_FEATURES)
    scales = ", ".join(
        f"IF(min({name}) < max({name}), 1 / std({name}), 0D)"
        for name in _SEGMENT_FEATURES
    )
    accounts_df, row_count, means, scales = materialize_measured(
        accounts_df, "count(*)", f"array({means})", f"array({scales})"
    )
    z_scores = map("({} - {!r}D) * {!r}D".format, _SEGMENT_FEATURES, means, scales)
    points_df = accounts_df.selectExpr(
        "acct", "label", f"array({', '.join(z_scores)}) AS point"
    )
    if not any(scales):
        return points_df.withColumn("cluster", F.lit(0))
    points_df = points_df.withColumn(VECTOR_COLUMN, array_to_vector("point"))
    kmeans = KMeans(
        featuresCol=VECTOR_COLUMN,
        predictionCol="cluster",
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
        # The block solver fails when there are fewer distinct points than clusters.
        solver="row",
    )
    return kmeans.fit(
        repartition_deterministically(points_df, row_count, ["acct"])
    ).transform(points_df)


def segment_accounts(
    transfers_df: DataFrame, alerts_df: DataFrame, num_segments: int = 8, seed: int = 42
) -> DataFrame:
    """Return each account's segment, its distance to the centroid, and the segment's alert rate.

    Segments are numbered from 0 in descending order of size. Alerts are only used to profile the
    segments and do not affect clustering.
    """
    features_df = (
        to_legs(transfers_df.selectExpr("*", f"{extract_hour('txn_time')} AS txn_hour"))
        .groupBy("acct")
        .agg(*exprs(*(f"{sql} AS {name}" for name, sql in _SEGMENT_FEATURES.items())))
    )
    clustered_df = _assign_clusters(
        label_accounts(features_df, alerts_df), num_segments, seed
    )

    centroid = f"array({', '.join(f'avg(point[{i}])' for i in _FEATURE_INDICES)})"
    stats_df = clustered_df.groupBy("cluster").agg(
        *exprs(centroid, "count(*) AS size", "avg(label)")
    )
    clusters_by_size = sorted(
        stats_df.collect(), key=lambda row: (-row.size, row.cluster)
    )
    segments_df = create_small_df(
        transfers_df.sparkSession,
        [(segment_id, *row) for segment_id, row in enumerate(clusters_by_size)],
        "segment int, cluster int, centre array<double>, size long, alert_rate double",
    )
    squared_distance = " + ".join(
        f"pow(point[{i}] - centre[{i}], 2)" for i in _FEATURE_INDICES
    )
    # Safe to broadcast: the lookup table has one row per segment.
    return clustered_df.join(F.broadcast(segments_df), "cluster").selectExpr(
        "acct",
        "segment",
        f"sqrt({squared_distance}) AS distance",
        "size AS segment_size",
        "alert_rate AS segment_alert_rate",
    )

"""Behavioural segmentation of accounts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.functions.numbers import negative_part, positive_part, sum_if
from tallyroll.operators.records import is_feed_type
from tallyroll.operators.transactions import build_ledger_rows
from tallyroll.sources.feeds import CARDS, SAVINGS
from tallyroll.sources.logs import read_logs
from tallyroll.sources.workspace import materialize_with_metrics

# k-means can converge to a poor local optimum. Retry with a new seed while the fraction of
# unexplained variance exceeds this ratio, and keep the lowest-cost attempt.
ACCEPTABLE_COST_RATIO = 0.2
MAX_ATTEMPTS = 4


def account_segments(spark: SparkSession, source: str, segments: int = 5) -> DataFrame:
    """Cluster accounts with k-means on their card and savings transaction counts and amounts.

    The five features are transformed with ln(1 + x) and standardised to give them equal weight.
    """
    feature_aggs = {
        "n_card": F.count_if(is_feed_type(CARDS)),
        "n_savings": F.count_if(is_feed_type(SAVINGS)),
        "card_spend": sum_if(is_feed_type(CARDS), positive_part("amount")),
        "savings_in": sum_if(is_feed_type(SAVINGS), positive_part("amount")),
        "savings_out": sum_if(is_feed_type(SAVINGS), negative_part("amount")),
    }
    log_features = [F.log1p(name) for name in feature_aggs]
    accounts_df, (num_accounts, *stats) = materialize_with_metrics(
        build_ledger_rows(read_logs(spark, source))
        .groupBy("accountId")
        .agg(*(agg_expr.alias(name) for name, agg_expr in feature_aggs.items())),
        F.count("*"),
        *(
            stat_fn(feature)
            for feature in log_features
            for stat_fn in (F.avg, F.stddev_pop)
        ),
    )
    scaled_features = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(log_features, stats[::2], stats[1::2])
        if stddev and stddev > 1e-12
    ]
    if not scaled_features:
        return accounts_df.withColumn("segment", F.lit(0))
    features_df = accounts_df.select(
        array_to_vector(F.array(*scaled_features)).alias("features")
    )
    centroids = _fit_centroids(
        features_df, segments, total_variance=num_accounts * len(scaled_features)
    )
    return accounts_df.withColumn(
        "segment", _nearest_centroid(scaled_features, centroids)
    )


def _fit_centroids(
    features_df: DataFrame, k: int, total_variance: float
) -> list[list[float]]:
    attempts = []
    for seed in range(MAX_ATTEMPTS):
        model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-3).fit(features_df)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        attempts.append((model.summary.trainingCost, centroids))
        if model.summary.trainingCost <= ACCEPTABLE_COST_RATIO * total_variance:
            break
    return min(attempts)[1]


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    squared_distances = (
        sum((x - c) ** 2 for x, c in zip(features, centroid)) for centroid in centroids
    )
    distances = F.array(*squared_distances)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

"""K-means clustering for symbol segmentation and market regime detection."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    lit,
    ln,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from candlemill.functions.windows import rolling_window
from candlemill.models.features import feature_vector, abs_return, mean_abs_return
from candlemill.research.sessions import BENCHMARK
from candlemill.runtime import materialize

# A feature with a standard deviation below this is constant apart from floating-point noise.
_CONSTANT_FEATURE_TOLERANCE = 1e-12
_NUM_INITIALIZATIONS = 4


def segment_symbols(
    returns: DataFrame, n_segments: int = 5, min_returns: int = 100
) -> DataFrame:
    """Cluster symbols by mean absolute log return, mean log volume and mean log close.

    Segment 1 is the least volatile. Symbols with fewer than ``min_returns`` returns are excluded.
    """
    profiles = returns.groupBy("symbol").agg(
        when(count("log_return") >= min_returns, avg(F.abs("log_return"))).alias(
            "movement"
        ),
        avg(ln("volume")).alias("liquidity"),
        avg(ln("close")).alias("price_level"),
    )
    features = [col(name) for name in ("movement", "liquidity", "price_level")]
    clustered_df = _assign_clusters(profiles.dropna(), features, n_segments)
    return clustered_df.withColumnRenamed("cluster", "segment")


def label_regimes(
    returns: DataFrame, benchmark: str = BENCHMARK, lookback: int = 15
) -> DataFrame:
    """Label each of the benchmark's trading days as 'calm' or 'turbulent'.

    Days are clustered on two features over the last ``lookback`` sessions: benchmark volatility and
    the share of other symbols whose absolute return exceeds twice their mean absolute return.
    The clusters are fitted on the full history, so the labels are descriptive, not predictive.
    """
    is_benchmark = col("symbol") == benchmark
    is_large_move = when(
        ~is_benchmark, abs_return() > 2 * mean_abs_return(Window.partitionBy("symbol"))
    )
    breadth = (
        returns.withColumn("unrest", is_large_move.cast("int"))
        .groupBy("trading_date")
        .agg(
            avg((col("daily_return") > 0).cast("int")).alias("advancing_share"),
            avg("unrest").alias("unrest"),
        )
    )
    daily_metrics = returns.filter(is_benchmark).join(breadth, "trading_date")
    daily_metrics = daily_metrics.select(
        "trading_date",
        col("daily_return").alias("benchmark_return"),
        "advancing_share",
        sqrt(avg(abs_return() ** 2).over(rolling_window(lookback))).alias(
            "benchmark_volatility"
        ),
        avg("unrest").over(rolling_window(lookback)).alias("unrest_share"),
    )
    clustered_df = _assign_clusters(
        daily_metrics, [col("benchmark_volatility"), col("unrest_share")], 2
    )
    regime = when(col("cluster") == 1, "calm").otherwise("turbulent")
    return clustered_df.select(*daily_metrics.columns, regime.alias("regime"))


def _assign_clusters(
    df: DataFrame, features: Sequence[Column], n_clusters: int
) -> DataFrame:
    """Add a ``cluster`` column, numbered from 1 in ascending order of the first feature.

    Features are standardised and nulls are imputed with the mean. K-means is sensitive to
    initialisation, so several seeds are tried and the model with the lowest training cost is used.
    """
    df = materialize(df)
    moments = (struct(avg(feature), stddev_pop(feature)) for feature in features)
    row_count, *moments = df.agg(count("*"), *moments).first()
    if row_count == 0:
        return df.withColumn("cluster", lit(1))
    standardised = (
        (
            zeroifnull((feature - mean) / stddev)
            if (stddev or 0) > _CONSTANT_FEATURE_TOLERANCE
            else lit(0.0)
        )
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    )
    features_df = df.withColumn("features", feature_vector(*standardised))
    estimators = (
        KMeans(k=n_clusters, seed=seed, maxIter=100, tol=0.01)
        for seed in range(_NUM_INITIALIZATIONS)
    )
    models = (estimator.fit(features_df) for estimator in estimators)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    cluster_order = sorted(range(len(centroids)), key=lambda index: centroids[index][0])
    cluster_id = array_position(lit(cluster_order), col("prediction")).cast("int")
    return best_model.transform(features_df).select(
        *df.columns, cluster_id.alias("cluster")
    )

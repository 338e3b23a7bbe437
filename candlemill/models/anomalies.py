"""Bad tick detection based on each bar's Mahalanobis distance from normal bars.

Features are normalised against the surrounding bars, so one model covers both low- and
high-volatility symbols. A feature that cannot be computed is treated as normal: missing and invalid
values are left to the rule-based validation checks.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    avg,
    col,
    covar_pop,
    get,
    greatest,
    least,
    lit,
    ln,
    size,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from candlemill.functions.prices import clip, log_return
from candlemill.functions.windows import lead_bar, series
from candlemill.models.features import abs_return, nullify_extreme_move
from candlemill.runtime import materialize
from candlemill.schemas import BAR_KEY

BAR_FEATURES = ["spike", "level", "body", "upper_wick", "lower_wick", "volume"]

# Features are clipped to this magnitude during fitting, so bad ticks do not skew the model.
_FIT_LIMIT = 6.0
_MIN_SWING = 0.001
_MIN_VARIANCE = 0.01
# The price level on each side of a bar is the median of this many closes, tolerating two outliers.
_LEVEL_BARS = 5


@dataclass(frozen=True)
class NormalBarModel:
    """Mean vector and covariance matrix of ``BAR_FEATURES`` for normal bars."""

    means: list[float]
    covariance: np.ndarray

    @classmethod
    def fit(cls, features_df: DataFrame) -> Self:
        """Fit the model to bar features in a single aggregation."""
        clipped_features = [
            zeroifnull(clip(col(name), -_FIT_LIMIT, _FIT_LIMIT))
            for name in BAR_FEATURES
        ]
        pairs = combinations_with_replacement(clipped_features, 2)
        means, covariances = features_df.agg(
            array(*(zeroifnull(avg(feature)) for feature in clipped_features)),
            array(*(zeroifnull(covar_pop(*pair)) for pair in pairs)),
        ).first()
        upper = np.zeros((len(BAR_FEATURES), len(BAR_FEATURES)))
        upper[np.triu_indices(len(BAR_FEATURES))] = covariances
        return cls(
            means,
            upper + np.triu(upper, 1).T + _MIN_VARIANCE * np.eye(len(BAR_FEATURES)),
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return each bar's Mahalanobis distance and its feature with the largest absolute z-score."""
        centred = [
            zeroifnull(col(name) - mean) for name, mean in zip(BAR_FEATURES, self.means)
        ]
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        whitened = (
            sum(value * weight for value, weight in zip(centred, row))
            for row in whitening
        )
        stddevs = np.sqrt(self.covariance.diagonal()).tolist()
        abs_z_scores = (
            struct((F.abs(value) / stddev).alias("size"), lit(name).alias("trait"))
            for name, value, stddev in zip(BAR_FEATURES, centred, stddevs, strict=True)
        )
        return features_df.select(
            *BAR_KEY,
            sqrt(sum(component**2 for component in whitened)).alias("anomaly_score"),
            greatest(*abs_z_scores)["trait"].alias("leading_trait"),
        )


def score_bars(returns: DataFrame, threshold: float = 12.0) -> DataFrame:
    """Fit the model on all bars and score each one. A typical bar scores about 2."""
    features_df = materialize(extract_bar_features(returns))
    scored_df = NormalBarModel.fit(features_df).score(features_df)
    return scored_df.withColumn("is_suspect", col("anomaly_score") > threshold)


def extract_bar_features(returns: DataFrame) -> DataFrame:
    """Compute ``BAR_FEATURES`` for each bar, scaling price features by local volatility."""
    swing = greatest(
        abs_return(), nullify_extreme_move("ln(try_divide(high, low)) / 2")
    )
    window_cols = {
        "next_move": lead_bar("log_return"),
        "before": array(
            *(lead_bar("log_close", -step - 1) for step in range(_LEVEL_BARS))
        ),
        "after": array(
            *(lead_bar("log_close", step + 1) for step in range(_LEVEL_BARS))
        ),
        "unit": greatest(
            avg("swing").over(series().rowsBetween(-15, 15)), lit(_MIN_SWING)
        ),
        "usual_log_volume": avg(ln("volume")).over(Window.partitionBy("symbol")),
    }
    bar_return = col("log_return")
    next_return = col("next_move")
    price_features = {
        # Count only the part of a return that the next bar reverses; splits and real news persist.
        "spike": when(
            bar_return * next_return < 0, least(F.abs(bar_return), F.abs(next_return))
        ).otherwise(0),
        "level": _distance_from_levels(col("log_close"), col("before"), col("after")),
        "body": log_return(col("close"), col("open")),
        "upper_wick": log_return(col("high"), greatest("open", "close")),
        "lower_wick": log_return(least("open", "close"), col("low")),
    }
    bars = returns.withColumns({"swing": swing, "log_close": ln("close")})
    bars = bars.withColumns(window_cols)
    bars = bars.withColumns(
        {side: _median_close(col(side)) for side in ("before", "after")}
    )
    return bars.select(
        *BAR_KEY,
        *(
            (feature / col("unit")).alias(name)
            for name, feature in price_features.items()
        ),
        (ln("volume") - col("usual_log_volume")).alias("volume"),
    )


def _median_close(closes: Column) -> Column:
    """Return the median non-null close, or null if fewer than two exist to confirm a level."""
    sorted_closes = array_sort(array_compact(closes))
    return when(
        size(sorted_closes) > 1,
        get(sorted_closes, (size(sorted_closes) / 2).cast("int")),
    )


def _distance_from_levels(
    close: Column, level_before: Column, level_after: Column
) -> Column:
    """Return how far a close lies outside the range between the price levels before and after it.

    A stock split is therefore not an outlier once later bars confirm the new level. At either end
    of a series, the one available level is used.
    """
    distance = greatest(
        least(level_before, level_after) - close,
        close - greatest(level_before, level_after),
    )
    return clip(distance, 0, float("inf"))

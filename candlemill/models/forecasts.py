"""Forecast models for next-bar direction and future volatility.

Features use only current and past bars to avoid look-ahead bias. Models train on examples whose
label was known before the cutoff and score those on or after it, so predictions are out of sample.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    expr,
    lit,
    ln,
    stddev_samp,
    when,
    zeroifnull,
)

from candlemill.functions.prices import clip
from candlemill.functions.windows import (
    expanding_window,
    lead_bar,
    rolling_window,
    lag_bar,
)
from candlemill.models.features import (
    feature_vector,
    nullify_extreme_move,
    scaled_return,
    mean_abs_return,
)
from candlemill.operators.rolling import volatility
from candlemill.operators.smoothing import with_rsi
from candlemill.runtime import materialize
from candlemill.schemas import BAR_KEY

# L2 penalty on the summed loss. Regularizes small training sets and matters less as they grow.
_PRIOR_STRENGTH = 200
_MIN_PROBABILITY = 0.001
# Prices with volatility at or below this threshold are considered stale.
_MIN_VOLATILITY = 0.0001
_HORIZON_BARS = 20


def forecast_direction(returns: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Return the probability that each symbol's next close is higher, with the actual outcome.

    Fits a logistic regression on the last two returns, the RSI and the fraction of zero returns,
    and saves it to ``model_path``. If the training set does not contain both classes, no model is
    saved and the probability defaults to 0.5.
    """
    close = col("close")
    next_close = lead_bar("close")
    bars = returns.withColumns(
        {
            "move": scaled_return(rolling_window(20)),
            "stillness": avg((col("daily_return") == 0).cast("int")).over(
                rolling_window(20)
            ),
            "went_up": when(next_close > 0, next_close > close),
            "known_on": lead_bar("trading_date"),
        }
    ).withColumn("move_before", zeroifnull(lag_bar("move")))
    examples = (
        with_rsi(bars, "move", "move_before", "stillness", "went_up", "known_on")
        .filter(
            (close > 0) & col("daily_return").isNotNull() & col("rsi_14").isNotNull()
        )
        .withColumns(
            {"strength": col("rsi_14") / 50 - 1, "label": col("went_up").cast("int")}
        )
    )
    feature_cols = ["move", "move_before", "stillness", "strength"]
    train_df, score_df = _split_train_and_score(
        examples, feature_cols, ["went_up"], cutoff
    )

    label_counts = dict(train_df.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return score_df.select(*BAR_KEY, "went_up", lit(0.5).alias("probability_up"))
    reg_param = _PRIOR_STRENGTH / sum(label_counts.values())
    model = LogisticRegression(regParam=reg_param, standardization=False).fit(train_df)
    model.save(model_path)
    probability = clip(
        1 / (1 + exp(-_margin(model, feature_cols))),
        _MIN_PROBABILITY,
        1 - _MIN_PROBABILITY,
    )
    return score_df.select(*BAR_KEY, "went_up", probability.alias("probability_up"))


def forecast_volatility(returns: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Return each symbol's forecast and realized volatility over the next 20 bars.

    Volatility clusters and then reverts to the symbol's long-run level. The baseline is the
    standard deviation of recent returns, excluding outliers. A linear regression estimates the
    adjustment towards the long-run and last week's levels, and is saved to ``model_path``. If the
    training set is empty, the forecast falls back to the current volatility.
    """
    current_vol = col("volatility_20d")
    future_vol = lead_bar("volatility_20d", _HORIZON_BARS)
    month_window = rolling_window(_HORIZON_BARS)
    vol_measures = {
        "volatility_20d": volatility(_HORIZON_BARS),
        "month_deviation": stddev_samp(nullify_extreme_move()).over(month_window),
        "usual_deviation": stddev_samp(nullify_extreme_move()).over(expanding_window()),
        "week_move": mean_abs_return(rolling_window(5)),
        "month_move": mean_abs_return(month_window),
        "usual_move": mean_abs_return(expanding_window()),
    }

    def log_vol(measure: str) -> Column:
        return expr(f"ln(greatest(nvl({measure}, volatility_20d), {_MIN_VOLATILITY}))")

    log_ratios = {
        "to_usual_deviation": log_vol("usual_deviation") - log_vol("month_deviation"),
        "to_usual_move": log_vol("usual_move") - log_vol("month_move"),
        "to_week_move": log_vol("week_move") - log_vol("month_move"),
    }
    target_exprs = {
        "future_volatility": when(future_vol > _MIN_VOLATILITY, future_vol),
        "known_on": lead_bar("trading_date", _HORIZON_BARS),
    }
    # Stock splits greatly inflate measured volatility; clip the label so they don't skew the fit.
    label = clip(ln("future_volatility") - col("start"), -1.5, 1.5)
    examples = (
        returns.withColumns(vol_measures)
        .withColumns(
            {"start": log_vol("month_deviation"), **log_ratios, **target_exprs}
        )
        .filter(current_vol > _MIN_VOLATILITY)
        .withColumn("label", label)
    )
    output_cols = ["volatility_20d", "future_volatility"]
    train_df, score_df = _split_train_and_score(
        examples, list(log_ratios), [*output_cols, "start"], cutoff
    )

    if train_df.isEmpty():
        return score_df.select(*BAR_KEY, *output_cols, current_vol.alias("forecast"))
    model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
    model.save(model_path)
    forecast = exp(col("start") + _margin(model, list(log_ratios)))
    return score_df.select(*BAR_KEY, *output_cols, forecast.alias("forecast"))


def _split_train_and_score(
    examples: DataFrame,
    feature_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    cutoff: date,
) -> tuple[DataFrame, DataFrame]:
    """Split examples at ``cutoff`` into a training set with feature vectors and a scoring set."""
    materialized = materialize(
        examples.select(*BAR_KEY, *passthrough_cols, *feature_cols, "label", "known_on")
    )
    labeled = materialized.filter(col("label").isNotNull() & (col("known_on") < cutoff))
    train_df = labeled.select("label", feature_vector(*map(col, feature_cols)))
    return train_df, materialized.filter(col("trading_date") >= cutoff)


def _margin(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    """Build the linear predictor as a column expression to avoid shipping the model to tasks."""
    feature_weights = zip(
        feature_cols, model.coefficients.toArray().tolist(), strict=True
    )
    return sum(
        (col(name) * weight for name, weight in feature_weights), lit(model.intercept)
    )

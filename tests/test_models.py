"""Tests for models using brute-force references, holdout accuracy and synthetic price patterns."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, when

from candlemill.models import queries
from candlemill.models.anomalies import score_bars
from candlemill.models.clustering import label_regimes
from candlemill.models.forecasts import forecast_direction, forecast_volatility
from candlemill.models.sectors import predict_held_out
from candlemill.operators.returns import with_returns
from candlemill.sources.tables import read_bars, read_returns
from tests.building import bars, collect_column, day, make_returns_df
from tests.comparing import assert_same_rows

DIRECTION_EXAMPLES_SQL = """
    SELECT symbol, trading_date,
           CASE WHEN lead(close) OVER bars > 0 THEN lead(close) OVER bars > close END AS went_up,
           lead(trading_date) OVER bars AS known_on
    FROM indicator_mart WINDOW bars AS (PARTITION BY symbol ORDER BY trading_date)
    QUALIFY close > 0 AND daily_return IS NOT NULL AND rsi_14 IS NOT NULL"""


def prices_from_log_returns(log_returns):
    return (50 * np.exp(np.cumsum(log_returns))).tolist()


def compute_reference_garch(returns, alpha, beta):
    """Compute the mean GARCH(1,1) loss and the final variance iteratively."""
    variance = long_run_variance = np.mean(np.square(returns))
    loss = 0
    for value in returns:
        loss += np.log(variance) + value**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return loss / len(returns), variance


def log_loss(went_up, probability_up):
    return -np.mean(np.log(np.where(went_up, probability_up, 1 - probability_up)))


def relative_volatility_error(forecast_df):
    """Return the ratio of the forecast error to the error of a no-change baseline."""
    scored_pdf = forecast_df.dropna().toPandas()
    errors = np.abs(
        np.log(
            scored_pdf[["forecast", "volatility_20d"]].T / scored_pdf.future_volatility
        )
    )
    forecast_error, baseline_error = errors.mean(axis=1)
    return forecast_error / baseline_error if len(scored_pdf) else 0


def test_models_outperform_baselines_on_large_dataset(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    scored_pdf = (
        queries.next_day_direction_model(spark, dataset_dir).dropna().toPandas()
    )
    baseline_loss = log_loss(scored_pdf.went_up, scored_pdf.went_up.mean())
    assert (
        log_loss(scored_pdf.went_up, scored_pdf.probability_up) <= baseline_loss - 0.002
    )

    assert (
        relative_volatility_error(queries.volatility_forecast_model(spark, dataset_dir))
        <= 0.95
    )

    sectors_pdf = queries.sector_from_returns_model(spark, dataset_dir).toPandas()
    assert (sectors_pdf.sector == sectors_pdf.predicted_sector).mean() >= 0.8


@pytest.mark.parametrize(
    ("forecast", "score", "model"),
    [
        (forecast_direction, "probability_up", LogisticRegressionModel),
        (forecast_volatility, "forecast", LinearRegressionModel),
    ],
)
def test_forecast_has_no_lookahead_bias_and_saves_model(
    spark, awkward, tmp_path, forecast, score, model
):
    within_cutoff = col("trading_date") <= date(2025, 1, 20)
    staged_df = read_bars(spark, awkward)

    def compute_scores(model_name, bars_df):
        forecast_df = forecast(
            with_returns(bars_df), date(2025, 1, 1), str(tmp_path / model_name)
        )
        return forecast_df.where(within_cutoff).select("symbol", "trading_date", score)

    assert_same_rows(
        compute_scores("full", staged_df),
        compute_scores("cut", staged_df.where(within_cutoff)),
    )
    assert model.load(str(tmp_path / "full")).coefficients.norm(1) > 0


def test_forecasts_fall_back_to_baselines_with_insufficient_training_data(
    spark, tmp_path
):
    uptrend_df = make_returns_df(
        spark, bars("A", [10.0 + offset for offset in range(40)])
    )
    direction_df = forecast_direction(uptrend_df, day(30), str(tmp_path / "direction"))
    assert set(collect_column(direction_df, "probability_up")) == {0.5}
    volatility_df = forecast_volatility(
        uptrend_df, day(30), str(tmp_path / "volatility")
    )
    assert (
        collect_column(volatility_df, "forecast")
        == collect_column(volatility_df, "volatility_20d")
        != []
    )


def test_holdout_sector_labels_do_not_leak_into_predictions(spark, awkward):
    returns_df = read_returns(spark, awkward)
    expected_df = predict_held_out(returns_df).drop("sector")
    is_held_out = col("symbol").isin([row.symbol for row in expected_df.collect()])
    relabeled_df = returns_df.withColumn(
        "sector", when(is_held_out, "other").otherwise(col("sector"))
    )
    assert_same_rows(predict_held_out(relabeled_df).drop("sector"), expected_df)


def test_anomaly_rate_is_at_most_two_percent(spark, tables, request):
    if request.node.callspec.params["tables"].startswith("random-"):
        pytest.skip("About a tenth of the random bars are absurd on purpose.")
    scores = queries.anomalous_bar_scores(spark, tables).toArrow()
    assert sum(scores["is_suspect"].to_pylist()) <= 0.02 * scores.num_rows


def test_flags_injected_bad_ticks_but_not_stock_split(spark):
    closes = prices_from_log_returns(np.random.default_rng(4).normal(0, 0.01, 400))
    closes[300:] = [close / 2 for close in closes[300:]]
    closes[100] *= 1.4
    rows = bars("A", closes) + bars("BLANK", [None, 0.0, -1.0])
    rows[200]["high"] *= 1.5

    anomalies_df = (
        score_bars(make_returns_df(spark, rows))
        .where("is_suspect")
        .orderBy("trading_date")
    )

    actual = [(row.trading_date, row.leading_trait) for row in anomalies_df.collect()]
    assert actual == [(day(100), "spike"), (day(200), "upper_wick")]


def test_flags_boundary_and_consecutive_10x_outliers_but_not_confirmed_split(spark):
    closes = prices_from_log_returns(np.random.default_rng(4).normal(0, 0.01, 200))
    outlier_offsets = {
        "FIRST": [0],
        "NEWEST": [199],
        "PAIR": [80, 81],
        "LAST_PAIR": [198, 199],
    }
    scaled_offsets = outlier_offsets | {"SPLIT": range(195, 200)}
    rows = [
        row
        for symbol, offsets in scaled_offsets.items()
        for row in bars(
            symbol, [close * 10 ** (i in offsets) for i, close in enumerate(closes)]
        )
    ]
    scores_df = score_bars(make_returns_df(spark, rows))
    anomalies_df = scores_df.where("is_suspect").select("symbol", "trading_date")
    assert set(anomalies_df.collect()) == {
        (symbol, day(i)) for symbol in outlier_offsets for i in outlier_offsets[symbol]
    }


def test_minimum_variance_weights_satisfy_optimality_conditions(
    spark, tables, expected
):
    result_pdf = (
        queries.minimum_variance_weights(spark, tables)
        .toArrow()
        .sort_by("symbol")
        .to_pandas()
    )
    returns_pdf = expected.sql(
        """FROM total_log_returns SEMI JOIN tickers USING (symbol)
           WINDOW own AS (PARTITION BY symbol)
           QUALIFY count(*) OVER own >= 60 AND stddev_samp(log_return) OVER own > 0.0001""",
        "total_log_returns",
    ).to_pandas()
    pivot_pdf = returns_pdf.pivot(
        index="trading_date", columns="symbol", values="log_return"
    )
    assert (
        dict(zip(result_pdf.symbol, result_pdf.observations))
        == pivot_pdf.count().to_dict()
    )
    if len(result_pdf):
        scaled_returns = (
            ((pivot_pdf - pivot_pdf.mean()) / np.sqrt(pivot_pdf.count() - 1))
            .fillna(0)
            .to_numpy()
        )
        marginal_variance = (
            scaled_returns.T
            @ scaled_returns
            * (0.9 + 0.1 * np.eye(len(result_pdf)))
            @ result_pdf.weight
        )
        assert (
            result_pdf.weight.min() >= 0
            and result_pdf.weight.sum() == pytest.approx(1, abs=1e-9)
        )
        np.testing.assert_allclose(
            result_pdf.marginal_variance, marginal_variance, rtol=1e-8
        )
        np.testing.assert_allclose(
            result_pdf.portfolio_variance,
            result_pdf.weight @ marginal_variance,
            rtol=1e-8,
        )
        assert (marginal_variance >= 0.99 * result_pdf.portfolio_variance).all()


def test_consistently_wide_ranges_are_not_flagged(spark):
    log_returns = np.random.default_rng(4).normal(0, 0.01, 4000)
    wide_range_bars = bars(
        "STEADY", [50 + offset / 100 for offset in range(60)], high=52.0, low=49.0
    )
    scores_df = score_bars(
        make_returns_df(
            spark, bars("A", prices_from_log_returns(log_returns)) + wide_range_bars
        )
    )
    assert scores_df.where("is_suspect").isEmpty()


def test_every_benchmark_trading_date_has_regime_label(spark, tables, expected):
    regimes_df = queries.market_regimes(spark, tables).where(
        "regime IN ('calm', 'turbulent')"
    )
    trading_dates_sql = (
        "SELECT DISTINCT trading_date FROM ohlcv_raw WHERE symbol = 'BNCHMK'"
    )
    assert_same_rows(regimes_df.select("trading_date"), expected.sql(trading_dates_sql))


def test_high_volatility_period_is_labeled_turbulent(spark):
    rng = np.random.default_rng(5)
    is_volatile = (np.arange(400) >= 200) & (np.arange(400) < 300)
    rows = [
        row
        for symbol in ("BNCHMK", "A", "B", "C")
        for row in bars(
            symbol,
            prices_from_log_returns(rng.normal(0, np.where(is_volatile, 0.03, 0.005))),
        )
    ]
    rows[50]["close"] *= 10
    rows[90]["close"] = None

    regimes_pdf = (
        label_regimes(make_returns_df(spark, rows)).orderBy("trading_date").toPandas()
    )

    assert ((regimes_pdf.regime == "turbulent") == is_volatile).mean() >= 0.93

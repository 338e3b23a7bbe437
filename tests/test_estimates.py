"""Test that approximate queries stay within their documented error bounds."""

import math

import numpy as np

from candlemill.audits.queries import approx_raw_cardinality
from candlemill.audits.stored import estimate_cardinality
from candlemill.research.queries import (
    approx_return_quantiles,
    approx_volatility_percentile,
)
from tests.comparing import assert_same_rows


def test_cardinalities_are_within_five_percent(spark, tables, expected):
    exact = expected.sql(
        """SELECT sector, period, count(*) AS raw_rows, count(DISTINCT symbol) AS symbols,
                  count(DISTINCT (symbol, trading_date)) AS bars
           FROM (SELECT *, unnest([strftime(trading_date, '%Y-%m'), 'all']) period FROM ohlcv_raw)
           GROUP BY ALL ORDER BY sector, period"""
    )
    result = approx_raw_cardinality(spark, tables).orderBy("sector", "period").toArrow()
    assert_same_rows(result.select([0, 1, 2]), exact.select([0, 1, 2]))
    for column in ("symbols", "bars"):
        exact_counts = exact[column].to_numpy()
        error = np.abs(result[f"approx_{column}"].to_numpy() - exact_counts)
        assert (error <= np.maximum(2, 0.05 * exact_counts)).all()


def test_cardinalities_are_independent_of_duplicates_and_row_order(spark):
    raw_df = spark.range(40_000, numPartitions=1).selectExpr(
        "string(id div 20) AS symbol",
        "date_add(date '2025-01-01', int(id % 20)) AS trading_date",
        "'food' AS sector",
    )
    duplicated_df = raw_df.union(raw_df).repartition(7)
    assert_same_rows(
        *(estimate_cardinality(df).drop("raw_rows") for df in (raw_df, duplicated_df))
    )

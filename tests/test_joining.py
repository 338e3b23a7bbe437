"""Tests that lookup joins match a regular join and avoid skew from hot keys."""

import pytest
from pyspark.sql.functions import spark_partition_id

from candlemill.operators.joining import join_lookup, filter_by_symbols
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark):
    """Skewed input: keys 0 and 1 each hold a third of the rows; key 1 is not in the lookup."""
    return spark.range(3000, numPartitions=6).selectExpr(
        "if(id % 3 < 2, id % 3, id) AS key", "id"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_rows", [10, 10_000])
def test_join_lookup_matches_regular_join(rows, lookup, how, broadcast_rows):
    joined_df = join_lookup(rows, lookup, ["key"], how, broadcast_rows)
    assert_same_rows(joined_df, rows.join(lookup, "key", how))


def test_hot_key_stays_distributed_when_lookup_exceeds_broadcast_limit(
    spark, rows, lookup
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_df = join_lookup(rows, lookup, ["key"], broadcast_rows=10)
        key_partitions = joined_df.select(
            "key", spark_partition_id().alias("task")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len({row.task for row in key_partitions if row.key == 0}) == 6


@pytest.mark.parametrize("wanted", [0, 1, 100, 101, 250])
def test_filter_by_symbols_returns_all_matching_rows(spark, wanted):
    df = spark.range(900).selectExpr("string(id % 300) AS symbol", "id")
    symbols_df = spark.range(wanted).selectExpr("string(id) AS symbol")
    assert_same_rows(
        filter_by_symbols(df, symbols_df), df.filter(f"id % 300 < {wanted}")
    )

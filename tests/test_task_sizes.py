"""Tests that stages with many bars or histories are sized by their input, not session defaults."""

import re
from pathlib import Path

import pyarrow as pa
import pytest

from candlemill.catalog import QUERIES
from candlemill.operators.tiles import compare_within_groups
from candlemill.research.pairs import compute_spread_statistics
from candlemill.runtime import TASK_BYTES_SETTING
from tests.comparing import ExpectedResults, assert_same_rows

CORPORATE_ACTION_KEY = ("symbol", "effective_date")


@pytest.fixture
def as_if_large(spark, awkward):
    """Simulate large input: split the raw table across several tasks and disable auto-broadcast."""
    input_bytes = sum(
        file.stat().st_size for file in Path(awkward, "ohlcv_raw.parquet").iterdir()
    )
    settings = {
        TASK_BYTES_SETTING: input_bytes // 4,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield spark
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def unsized_shuffles(spark, capsys, monkeypatch):
    """Return a function that finds the keys of shuffles using the session's partition count.

    Covers both the final plan and the plans of checkpointed intermediate results.
    """
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    def get_shuffle_keys(result_df):
        result_df.explain()
        keys = re.findall(
            r"hashpartitioning\((.*)\), ENSURE_REQ", capsys.readouterr().out
        )
        return {tuple(re.findall(r"(\w+)#", key)) for key in keys}

    monkeypatch.setattr(df_class, "checkpoint", explain_and_checkpoint)
    return get_shuffle_keys


def test_ticker_join_reuses_total_returns_partitioning(
    as_if_large, awkward, unsized_shuffles
):
    weights_df = QUERIES["minimum_variance_weights"](as_if_large, awkward)
    assert unsized_shuffles(weights_df) == {CORPORATE_ACTION_KEY}
    assert sum(row.weight for row in weights_df.collect()) == pytest.approx(1)


def test_total_returns_partition_raw_rows_by_input_size(
    as_if_large, awkward, unsized_shuffles
):
    closes_df = QUERIES["total_return_closes"](as_if_large, awkward)
    assert unsized_shuffles(closes_df) == {CORPORATE_ACTION_KEY}
    assert_same_rows(closes_df, ExpectedResults(awkward).table("total_return_closes"))


def test_pair_history_join_sizes_partitions_from_input(
    as_if_large, awkward, unsized_shuffles
):
    closes_df = QUERIES["total_return_closes"](as_if_large, awkward)
    pairs_df = as_if_large.sql(
        "SELECT 'BNCHMK' AS symbol, 'BNCHMK' AS peer"
    ).checkpoint()
    symbol_only_shuffles = {("peer",), ("peer", "share")}
    assert unsized_shuffles(compute_spread_statistics(pairs_df, closes_df)) == {
        CORPORATE_ACTION_KEY,
        *symbol_only_shuffles,
    }


def test_sharding_pairs_per_peer_does_not_change_results(
    as_if_large, awkward, monkeypatch
):
    monkeypatch.setattr("candlemill.research.pairs._PAIRS_PER_SHARE", 2)
    result_df = QUERIES["pair_mean_reversion"](as_if_large, awkward)
    assert_same_rows(result_df, ExpectedResults(awkward).table("pair_mean_reversion"))


def test_task_count_scales_quadratically_with_group_size(spark):
    def count_tasks(num_symbols):
        vectors_df = spark.range(num_symbols).selectExpr(
            "string(id) AS symbol", "id % 1 AS sector"
        )
        tiles_df = compare_within_groups(
            vectors_df, ["sector"], lambda _: pa.table({"n": [1]}), "n long", 1
        )
        return tiles_df.rdd.getNumPartitions()

    assert (count_tasks(12), count_tasks(24)) == (9, 36)

"""Tests for physical plan properties that affect scalability on a cluster."""

import re
from pathlib import Path

import pytest

from candlemill.catalog import QUERIES
from candlemill.runtime import CHECKPOINT_SETTING, TASK_BYTES_SETTING, fresh_folder
from candlemill.sources.tables import read_table
from candlemill.storage.layout import Grain
from candlemill.storage.warehouse import Warehouse
from tests.building import bar, bars, day, make_source_df, corrupt_files, write_tables


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan_text, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "crossover_rule_returns",
        "indicator_window_sweep",
        "max_drawdown",
        "period_bars",
        "sma_crossovers",
        "trailing_performance",
        "yearly_risk_summary",
    ],
)
def test_per_symbol_queries_shuffle_once_after_staging(spark, awkward, plan, name):
    assert count_plan_operators(plan(QUERIES[name](spark, awkward)), "Exchange") == 2


@pytest.mark.parametrize(
    "name",
    [
        "corporate_action_study",
        "minimum_variance_weights",
        "pair_mean_reversion",
        "portfolio_backtest",
        "total_return_closes",
        "correlated_peers",
        "correlation_clusters",
        "frozen_price_runs",
    ],
)
def test_task_count_scales_with_input_size(spark, awkward, name):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    target_tasks = sc.defaultParallelism + 12
    input_bytes = sum(
        file.stat().st_size for file in Path(awkward, "ohlcv_raw.parquet").iterdir()
    )
    spark.conf.set(TASK_BYTES_SETTING, input_bytes // target_tasks)
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        QUERIES[name](spark, awkward).collect()
    finally:
        spark.conf.unset(TASK_BYTES_SETTING)
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(name))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) >= target_tasks


def test_total_return_closes_avoids_hash_aggregation(spark, awkward, plan):
    assert (
        count_plan_operators(
            plan(QUERIES["total_return_closes"](spark, awkward)), "HashAggregate"
        )
        == 0
    )


def test_top_movers_applies_partial_window_group_limit(spark, awkward, plan):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(QUERIES["top_movers"](spark, awkward))
    )


@pytest.mark.parametrize("name", ["read_landed_files"])
def test_json_is_parsed_only_once(spark, awkward, plan, name):
    (plan_line,) = (
        line
        for line in plan(QUERIES[name](spark, awkward)).split("\n")
        if "json(" in line
    )
    from_json_calls = re.findall(r"from_json\(.*?#\d+", plan_line)
    assert len(from_json_calls) == len(set(from_json_calls))


def test_run_range_scan_pushes_down_both_date_bounds(spark, tmp_path, plan):
    tables_dir = write_tables(tmp_path, ohlcv_raw=[bar("A", day(0))])
    plan_text = plan(QUERIES["run_range_scan"](spark, tables_dir))
    assert f"GreaterThanOrEqual(trading_date,{day(-1825)})" in plan_text
    assert f"LessThanOrEqual(trading_date,{day(0)})" in plan_text


@pytest.mark.parametrize(
    ("grain", "condition"),
    [
        (Grain.YEAR, "trading_date = DATE '2025-01-06'"),
        (Grain.MONTH, "month >= DATE '2025-01-01'"),
        (Grain.DAY, "trading_date > DATE '2025-01-01'"),
    ],
)
def test_date_filter_on_raw_view_prunes_partitions(
    spark, tmp_path, plan, grain, condition
):
    warehouse = Warehouse(spark, str(tmp_path), grain)
    warehouse.raw.append(
        make_source_df(spark, "ohlcv_raw", [bar("A", day(0)), bar("A", day(-30))])
    )
    corrupt_files(tmp_path.glob(f"raw_bars/*/{grain}=2024-*/*.parquet"))
    warehouse.create_views()
    filtered_df = spark.table("raw_bars").filter(condition)
    assert re.search(rf"PartitionFilters: .*{grain}#", plan(filtered_df))
    assert filtered_df.count() == 1


def test_macd_prunes_volume_and_sector_columns(spark, awkward, plan):
    assert not re.search(
        r"ReadSchema: .*(volume|sector)", plan(QUERIES["macd"](spark, awkward))
    )


def test_fresh_folder_returns_unique_paths_under_checkpoint_dir(spark):
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    first_path = fresh_folder(spark, "test")
    second_path = fresh_folder(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(
        configured_dir or spark.sparkContext.getCheckpointDir()
    )

"""Tests for stored tables: atomic writes, partition rewrites and schema enforcement."""

import re

import pyarrow.parquet as pq
import pytest

from candlemill.schemas import BAR_KEY, RAW_BARS
from candlemill.storage import versions
from candlemill.storage.folding import CompactingTable
from candlemill.storage.layout import Grain, bar_layout, by_date
from candlemill.storage.table import Table
from candlemill.storage.versions import ConcurrentWriteError, WriteMode
from tests.building import bar, bars, collect_column, day, make_source_df, corrupt_files


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path), RAW_BARS, bar_layout(Grain.DAY))
    table.append(
        make_source_df(spark, "ohlcv_raw", bars("B", [3.0]) + bars("A", [1.0, 2.0])),
        "first",
    )
    return table


def test_rows_are_partitioned_by_date_and_sorted_by_symbol(table, tmp_path):
    (file,) = tmp_path.glob(f"*/day={day(0)}/*.parquet")
    assert pq.ParquetFile(file).read()["symbol"].to_pylist() == ["A", "B"]
    assert table.read().schema["close"].metadata["comment"] == "Last price of the day"


@pytest.mark.parametrize("layout", [bar_layout, by_date])
def test_skewed_symbol_date_key_is_split_across_write_tasks(spark, layout):
    skewed_df = spark.range(400_000, numPartitions=8).selectExpr(
        "'A' AS symbol",
        "'food' AS sector",
        "date '2025-01-06' AS trading_date",
        "rand(1) AS close",
    )
    partition_ids_df = (
        layout(Grain.DAY).arrange(skewed_df).selectExpr("spark_partition_id()", "close")
    )
    assert len(partition_ids_df.toArrow()[0].unique()) > 1


def test_bar_layout_range_partitions_by_symbol(spark):
    df = spark.range(400_000, numPartitions=8).selectExpr(
        "string(id % 1000) AS symbol",
        "'food' AS sector",
        "date '2025-01-06' AS trading_date",
    )
    partitioned_df = bar_layout(Grain.DAY).arrange(
        df.selectExpr("*", "rand(1) AS close")
    )
    result_pdf = (
        partitioned_df.selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
    )
    assert result_pdf.task.nunique() > 1
    assert result_pdf.symbol.is_monotonic_increasing


def test_draft_is_not_visible_until_published(spark, table):
    snapshot_df = table.read()
    draft = table.draft(
        make_source_df(spark, "ohlcv_raw", bars("C", [9.0])),
        WriteMode.REPLACE,
        "second",
    )
    assert collect_column(table.read(), "close") == [1.0, 2.0, 3.0]
    assert not table.versions.has("second")

    table.publish(draft)
    assert collect_column(table.read(), "close") == [9.0]
    assert table.versions.has("second")
    assert collect_column(snapshot_df, "close") == [1.0, 2.0, 3.0]
    assert [".first." in path for path in table.versions.superseded()] == [True]


def test_read_with_covering_rows_prunes_other_partitions(
    spark, table, tmp_path, capsys
):
    corrupt_files(tmp_path.glob(f"*/day={day(0)}/*.parquet"))
    pruned_df = table.read(
        covering=make_source_df(spark, "ohlcv_raw", [bar("Z", day(1))])
    )
    assert collect_column(pruned_df, "close") == [2.0]
    pruned_df.explain("formatted")
    assert re.search(
        rf"PartitionFilters: .*day#\d+ = {day(1)}", capsys.readouterr().out
    )


def test_upsert_rewrites_only_affected_partitions(spark, table):
    def get_input_files():
        return {
            path for (path,) in table.read().selectExpr("input_file_name()").collect()
        }

    files_before = get_input_files()
    table.upsert(make_source_df(spark, "ohlcv_raw", [bar("A", day(0), 7.0)]), BAR_KEY)
    assert collect_column(table.read(), "close") == [7.0, 2.0, 3.0]
    assert len(files_before & get_input_files()) == 1
    assert [path.split("/")[1] for path in table.versions.superseded()] == [
        f"day={day(0)}"
    ]


def test_partition_can_be_emptied_and_repopulated(spark, table):
    bar_df = make_source_df(spark, "ohlcv_raw", [bar("C", day(0), 4.0)])
    table.rewrite(bar_df, lambda existing_df: existing_df.where("symbol = 'nobody'"))
    assert collect_column(table.read(), "close") == [2.0]
    table.append(bar_df)
    assert collect_column(table.read(), "close") == [2.0, 4.0]


def test_inherited_rows_are_visible_until_partition_is_overwritten(spark, tmp_path):
    inherited_df = make_source_df(
        spark, "ohlcv_raw", bars("A", [1.0, 2.0]) + bars("B", [3.0])
    )
    table = Table(
        spark, str(tmp_path), RAW_BARS, bar_layout(Grain.DAY), inherited=inherited_df
    )
    table.append(make_source_df(spark, "ohlcv_raw", bars("C", [4.0])))
    assert collect_column(table.read(), "close") == [1.0, 2.0, 3.0, 4.0]

    table.upsert(make_source_df(spark, "ohlcv_raw", bars("A", [7.0])), BAR_KEY)
    assert collect_column(table.read(), "close") == [7.0, 2.0, 3.0, 4.0]
    table.replace(table.read().where("symbol != 'B'"))
    assert collect_column(table.read(), "close") == [7.0, 2.0, 4.0]


def test_null_in_required_column_fails_write_and_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="Required column sector"):
        table.append(
            make_source_df(
                spark, "ohlcv_raw", bars("C", [1.0]) + bars("D", [1.0], sector=None)
            )
        )
    assert table.read().count() == 3


def test_publishing_stale_draft_raises_concurrent_write_error(spark, table):
    df = make_source_df(spark, "ohlcv_raw", bars("C", [9.0]))
    draft = table.draft(df, WriteMode.REPLACE)
    table.append(df)
    with pytest.raises(ConcurrentWriteError):
        table.publish(draft)


def test_table_keeps_existing_partition_grain_until_replaced(spark, table, tmp_path):
    yearly_table = Table(spark, str(tmp_path), RAW_BARS, bar_layout(Grain.YEAR))
    yearly_table.upsert(make_source_df(spark, "ohlcv_raw", bars("A", [7.0])), BAR_KEY)
    assert not list(tmp_path.glob("*/year=*"))
    yearly_table.replace(yearly_table.read())
    assert table.scan()[1].grain is Grain.YEAR
    assert collect_column(table.read_dates([str(day(0))]), "close") == [7.0, 3.0]


def test_compaction_preserves_rows_and_bounds_version_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "FOLD_EVERY", 3)
    table = CompactingTable(spark, str(tmp_path), RAW_BARS, by_date(Grain.DAY))
    expected_closes = {}
    for write_index, offset in enumerate([0, 1, 2, 0, 3, 1, 4, 2, 2, 5, 0]):
        bar_df = make_source_df(
            spark, "ohlcv_raw", [bar("A", day(offset), float(write_index))]
        )
        if expected_closes.pop(offset, None) is None:
            table.append(bar_df, f"write-{write_index}")
            expected_closes[offset] = write_index
        else:
            table.rewrite(
                bar_df, lambda existing_df: existing_df.limit(0), f"write-{write_index}"
            )
        assert collect_column(table.read(), "close") == [
            expected_closes[key] for key in sorted(expected_closes)
        ]
        assert len(table.versions.live()) <= 4
        assert len(list(tmp_path.iterdir())) <= 7


def test_cleanup_removes_only_versions_written_by_same_run(spark, table, tmp_path):
    next_run_table = Table(spark, str(tmp_path), RAW_BARS)
    for _ in range(2):
        next_run_table.replace(next_run_table.read())
    next_run_table.versions.remove_own(next_run_table.versions.superseded())
    assert [version.number for version in next_run_table.versions.all()] == [1, 3]

"""Test peers, clusters, similar pairs and factors against dense brute force, using small blocks."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    rank,
    row_number,
    spark_partition_id,
    xxhash64,
)

from candlemill.models.factors import factor_loadings
from candlemill.models.queries import return_factors
from candlemill.operators.components import find_connected_components
from candlemill.operators.numbering import number_rows, rank_rows
from candlemill.operators.tiles import compare_tiles, compare_within_groups
from candlemill.operators.vectors import BLOCK_SIZE
from candlemill.research.peers import find_closest_peers, cluster_peers
from candlemill.research.queries import approx_similar_pairs
from candlemill.research.similarity import Hashing, find_similar_pairs
from candlemill.sources.tables import read_returns
from tests.building import bars, make_returns_df
from tests.comparing import ExpectedResults, assert_same_rows


@pytest.fixture
def unmerged_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic plans for large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_correlated_group_returns_are_sent_to_single_tile(spark, monkeypatch):
    closes = np.exp(
        np.random.default_rng(3).normal(0, 0.01, (6, 120)).cumsum(axis=1)
    ).tolist()
    rows = [row for index in range(30) for row in bars(f"S{index}", closes[index % 6])]
    member_counts = []

    def count_and_compare(members_df, *args):
        member_counts.append(members_df.count())
        return compare_tiles(members_df, *args)

    monkeypatch.setattr(
        "candlemill.research.similarity.compare_tiles", count_and_compare
    )
    assert (
        find_similar_pairs(make_returns_df(spark, rows), block_size=5).count() == 6 * 10
    )
    assert member_counts == [30]


def test_lsh_candidate_fraction_decreases_with_symbol_count():
    configs = [
        Hashing.sized_for(n_symbols, 384, 0.7, 0.01)
        for n_symbols in (10**4, 10**6, 10**8)
    ]
    candidate_fractions = [hashing.bands / 2**hashing.bits for hashing in configs]
    assert (
        candidate_fractions[0]
        > 10 * candidate_fractions[1]
        > 100 * candidate_fractions[2]
    )
    assert Hashing.sized_for(1, 384, 0.7, 0.01).bits == 1


def test_peers_are_independent_of_block_size(spark, awkward):
    peers_df = find_closest_peers(read_returns(spark, awkward), block_size=2)
    assert_same_rows(peers_df, ExpectedResults(awkward).table("correlated_peers"))


def test_clusters_are_independent_of_block_size(spark, awkward):
    clusters_df = cluster_peers(read_returns(spark, awkward), block_size=2)
    assert_same_rows(
        clusters_df, ExpectedResults(awkward).table("correlation_clusters")
    )


def test_compares_all_pairs_of_large_group_in_bounded_sorted_tiles(spark):
    def compute_tile_stats(tile):
        symbols = tile.rows["symbol"].to_pylist()
        pairs, _ = tile.pairs(np.ones((len(tile.left), len(tile.right)), bool))
        columns = [[len(symbols)], [len(pairs)], [symbols == sorted(symbols)]]
        return pa.table(columns, ["size", "pairs", "is_sorted"])

    symbols_df = spark.range(5000).selectExpr(
        "string(id) AS symbol", "'food' AS sector"
    )
    schema = "size long, pairs long, is_sorted boolean"
    tile_stats = compare_within_groups(
        symbols_df, ["sector"], compute_tile_stats, schema, BLOCK_SIZE
    ).collect()
    assert sum(row.pairs for row in tile_stats) == 5000 * 4999 // 2
    assert all(row.is_sorted and row.size <= 1024 for row in tile_stats)


def test_symbol_with_constant_price_on_overlapping_days_has_no_peer(spark):
    log_returns = np.random.default_rng(1).normal(0.01, 0.01, 200)
    closes = np.exp(np.cumsum(log_returns)).tolist()
    rows = bars("HALTED", closes + closes[-1:] * 70) + bars(
        "LATE", closes[:70], first=200
    )
    assert find_closest_peers(make_returns_df(spark, rows)).isEmpty()


def test_connected_components_on_long_randomly_ordered_chain(spark):
    chain = np.random.default_rng(2).permutation(150).tolist()
    edges = [*zip(chain, chain[1:]), (501, 500), (500, 501), (600, 600)]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 150), 0) | {501: 500}


def test_number_rows_matches_row_number_window(spark):
    df = spark.range(300_000).select(
        least(col("id") % 7, lit(2)).alias("group"), xxhash64("id").alias("value")
    )
    window = Window.partitionBy("group")
    position = row_number().over(window.orderBy("value")).cast("bigint") - 1
    expected_df = df.withColumns(
        {"position": position, "group_size": count("*").over(window)}
    )
    assert (
        number_rows(df, ["group"], ["value"]).intersectAll(expected_df).count()
        == 300_000
    )


def largest_task_share(df):
    partition_ids = df.select(spark_partition_id()).toArrow()[0].to_numpy()
    return np.bincount(partition_ids).max() / len(partition_ids)


def test_skewed_group_is_ranked_exactly_across_partitions(spark, unmerged_tasks):
    skewed_value_expr = "if(id % 3 > 0, 50, id % 999) AS value"
    df = spark.range(30_000).selectExpr("0 AS group", "id", skewed_value_expr)
    ranked_df = rank_rows(df, ["group"], "value", "id")
    expected_rank = (
        rank().over(Window.partitionBy("group").orderBy("value")).cast("bigint")
    )
    assert_same_rows(ranked_df.drop("group_size"), df.withColumn("rank", expected_rank))
    assert largest_task_share(ranked_df) < 0.25


def test_large_cluster_does_not_cause_partition_skew(spark, unmerged_tasks):
    closes = [10.0 + offset % 5 for offset in range(70)]
    rows = [row for index in range(200) for row in bars(f"S{index}", closes)]
    clusters_df = cluster_peers(make_returns_df(spark, rows), block_size=16).filter(
        "cluster_size = 200"
    )
    assert clusters_df.count() == 200
    assert largest_task_share(clusters_df) < 0.25


@pytest.mark.parametrize("symbols", ["AB", "ABCD"])
def test_identical_histories_have_single_nonzero_factor(spark, symbols):
    closes = [10.0 + offset % 5 for offset in range(70)]
    returns_df = make_returns_df(
        spark, [row for symbol in symbols for row in bars(symbol, closes)]
    )
    result = factor_loadings(returns_df).orderBy("factor", "symbol").toArrow()

    n_factors = min(3, len(symbols))
    strengths = result["strength"].to_pylist()[:: len(symbols)]
    assert strengths == pytest.approx([len(symbols), 0, 0][:n_factors])
    loadings = result["loading"].to_numpy().reshape(n_factors, len(symbols))
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(n_factors), atol=1e-9)

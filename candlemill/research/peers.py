"""Find correlated symbols within a sector using the exact correlation of their log returns.

Each pair is compared on the days when both symbols have a return. The overlap differs for every
pair, which rules out an index, so each sector's pairwise correlations are computed in tiles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, desc, row_number

from candlemill.operators.components import find_connected_components
from candlemill.operators.joining import join_lookup
from candlemill.operators.tiles import Tile, compare_within_groups
from candlemill.operators.vectors import (
    BLOCK_SIZE,
    latest_sector,
    filter_nonzero_vectors,
    to_return_matrix,
    build_return_vectors,
    unpack_days,
    with_packed_days,
)
from candlemill.runtime import materialize

MIN_SHARED_DAYS = 60

# A variance below this fraction of the mean square indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-5
_DAYS_PER_CHUNK = 512


def find_closest_peers(
    returns: DataFrame,
    top_n: int = 5,
    min_shared_days: int = MIN_SHARED_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each symbol's ``top_n`` most correlated peers in its latest sector.

    Correlations are compared to nine decimal places, with ties broken by peer name.
    """

    def find_tile_peers(tile: Tile) -> pa.Table:
        counts, correlations = _correlate_tile(tile, min_shared_days)
        top_peers = _select_top_peers(
            tile, tile.left, tile.right, counts, correlations, top_n
        )
        if tile.is_diagonal:
            return top_peers
        transposed = _select_top_peers(
            tile, tile.right, tile.left, counts.T, correlations.T, top_n
        )
        return pa.concat_tables([top_peers, transposed])

    candidates = filter_nonzero_vectors(
        build_return_vectors(returns, latest_sector()), min_shared_days
    )
    vectors = materialize(with_packed_days(candidates))
    schema = "symbol string, peer string, shared_days bigint, correlation double, score double"
    rank_window = Window.partitionBy("symbol").orderBy(desc("score"), "peer")
    return (
        compare_within_groups(vectors, ["sector"], find_tile_peers, schema, block_size)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("symbol", "place", "peer", "shared_days", "correlation")
    )


def cluster_peers(
    returns: DataFrame,
    threshold: float = 0.7,
    min_shared_days: int = MIN_SHARED_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster symbols into connected components, linking pairs with correlation >= ``threshold``.

    Each cluster is labeled with its smallest symbol. However many pairs are linked, a tile emits
    at most one edge per symbol, pointing to the smallest symbol in its local component.
    """

    def find_tile_edges(tile: Tile) -> pa.Table:
        _, correlations = _correlate_tile(tile, min_shared_days)
        rows, columns = np.nonzero(correlations >= threshold)
        roots = _find_local_roots(
            tile.rows.num_rows, tile.left[rows], tile.right[columns]
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {"node": tile.symbols(non_roots), "other": tile.symbols(roots[non_roots])}
        )

    vectors = materialize(build_return_vectors(returns, latest_sector()))
    candidates = with_packed_days(filter_nonzero_vectors(vectors, min_shared_days))
    schema = "node string, other string"
    edges = compare_within_groups(
        candidates, ["sector"], find_tile_edges, schema, block_size
    )
    roots = find_connected_components(edges).withColumnsRenamed(
        {"node": "symbol", "root": "cluster"}
    )
    cluster_sizes = roots.groupBy("cluster").agg((count("*") + 1).alias("cluster_size"))
    clustered = vectors.join(roots, "symbol", "left").select(
        "symbol", "sector", coalesce("cluster", "symbol").alias("cluster")
    )
    with_sizes = join_lookup(clustered, materialize(cluster_sizes), ["cluster"], "left")
    return with_sizes.select(*clustered.columns, "cluster_size").fillna(
        {"cluster_size": 1}
    )


def _correlate_tile(tile: Tile, min_shared_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's pairwise shared-day counts and Pearson correlations (NaN if unavailable)."""
    _, matrix = to_return_matrix(unpack_days(tile.rows))
    counts, sum_x, sum_y, sum_xx, sum_yy, sum_xy = _compute_pairwise_sums(tile, matrix)
    comparable = (counts >= min_shared_days) & (sum_xx > 0) & (sum_yy > 0)
    comparable &= tile.left[:, None] != tile.right
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_xx - sum_x**2 / counts
        sq_dev_y = sum_yy - sum_y**2 / counts
        correlations = (sum_xy - sum_x * sum_y / counts) / np.sqrt(sq_dev_x * sq_dev_y)
    correlations[~comparable] = np.nan

    imprecise = (sq_dev_x < _CANCELLATION_TOLERANCE * sum_xx) | (
        sq_dev_y < _CANCELLATION_TOLERANCE * sum_yy
    )
    for row, column in np.argwhere(comparable & imprecise):
        correlations[row, column] = _correlate_pair(
            matrix[[tile.left[row], tile.right[column]]]
        )
    return counts.astype(np.int64), np.clip(correlations, -1, 1)


def _compute_pairwise_sums(tile: Tile, matrix: np.ndarray) -> np.ndarray:
    """Sum 1, x, y, x^2, y^2 and xy over each pair's shared days, processing days in chunks."""
    # Center on each symbol's median so that a constant series becomes exactly zero.
    medians = np.nanmedian(matrix, axis=1, keepdims=True)
    shared_day_idx = np.flatnonzero(len(matrix) - np.isnan(matrix).sum(axis=0) > 1)
    sums = np.zeros((6, len(tile.left), len(tile.right)))
    for start in range(0, len(shared_day_idx), _DAYS_PER_CHUNK):
        chunk = matrix.take(shared_day_idx[start : start + _DAYS_PER_CHUNK], axis=1)
        has_value = ~np.isnan(chunk)
        centered = np.where(has_value, chunk - medians, 0)
        x, y = centered[tile.left], centered[tile.right]
        has_x = has_value[tile.left].astype(float)
        has_y = has_value[tile.right].astype(float)
        operands = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x**2, has_y),
            (has_x, y**2),
            (x, y),
        ]
        for total, (left, right) in zip(sums, operands):
            total += left @ right.T
    return sums


def _correlate_pair(pair: np.ndarray) -> float:
    overlap = pair[:, ~np.isnan(pair).any(axis=0)]
    return np.corrcoef(overlap)[0, 1] if np.ptp(overlap, axis=1).all() else np.nan


def _select_top_peers(
    tile: Tile,
    symbol_idx: np.ndarray,
    peer_idx: np.ndarray,
    shared_days: np.ndarray,
    correlations: np.ndarray,
    top_n: int,
) -> pa.Table:
    """Select each row's ``top_n`` peers. Peers are in name order, so a stable sort breaks ties."""
    scores = correlations.round(9)
    top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :top_n]
    rows, ranks = np.nonzero(~np.isnan(np.take_along_axis(scores, top_idx, axis=1)))
    columns = top_idx[rows, ranks]
    return pa.table(
        {
            "symbol": tile.symbols(symbol_idx[rows]),
            "peer": tile.symbols(peer_idx[columns]),
            "shared_days": shared_days[rows, columns],
            "correlation": correlations[rows, columns],
            "score": scores[rows, columns],
        }
    )


def _find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots

"""Pairwise comparison of the symbols in a group, without a self-join.

Each group is hashed into blocks of bounded size. Each pair of blocks (a tile) is compared in one
task using matrix multiplication, so a large group becomes many evenly sized tasks. Pairs exist only
as cells of a task's matrix, and only the relevant ones are emitted. Every row is replicated to each
tile of its block, so blocks are several times larger than the sub-blocks compared at once.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    pmod,
    xxhash64,
)

from candlemill.operators.joining import join_lookup
from candlemill.runtime import materialize

_SUBBLOCKS_PER_BLOCK = 4
# Maximum rows per side in a single comparison, regardless of tile size.
_SUBBLOCK_SIZE = 512


@dataclass(frozen=True)
class Tile:
    """The ``rows`` of two blocks sorted by symbol, with the row indices of each side."""

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray

    @property
    def is_diagonal(self) -> bool:
        """Whether a block is being compared with itself."""
        return len(self.left) == self.rows.num_rows

    def symbols(self, indices: np.ndarray) -> pa.ChunkedArray:
        """Return the symbols at the given indices of ``rows``."""
        return self.rows["symbol"].take(indices)

    def pairs(self, matches: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the true indices of a left-by-right mask, without self-pairs or mirrored pairs."""
        return np.nonzero(np.triu(matches, 1) if self.is_diagonal else matches)


TileComparator = Callable[[Tile], pa.Table]


def symbol_block_id(num_blocks: Column) -> Column:
    """Hash a row's symbol into one of ``num_blocks`` blocks."""
    return pmod(xxhash64("symbol"), num_blocks)


def compare_within_groups(
    vectors: DataFrame,
    group_cols: Sequence[str],
    compare: TileComparator,
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply ``compare`` to every tile. Each pair of symbols in a group is compared in one tile.

    ``compare`` receives at most ``block_size`` rows per side. ``vectors`` is read twice, first to
    compute group sizes. The number of tiles and tasks grows quadratically with group size.
    """
    num_blocks = ceil(count("*") / (_SUBBLOCKS_PER_BLOCK * block_size))
    block_counts = vectors.groupBy(*group_cols).agg(num_blocks.alias("blocks"))
    large_groups = materialize(block_counts.filter("blocks > 1"))
    (num_block_replicas,) = large_groups.selectExpr(
        "nvl(sum(blocks * blocks), 0)"
    ).first()
    replicated = (
        join_lookup(vectors, large_groups, group_cols, "left")
        .fillna({"blocks": 1})
        .withColumn("block", symbol_block_id(col("blocks")))
        .withColumn("partner", expr("explode(sequence(0, blocks - 1))"))
    )
    subblock_size = min(block_size, _SUBBLOCK_SIZE)
    return compare_tiles(
        replicated, group_cols, compare, schema, subblock_size, num_block_replicas
    )


def compare_tiles(
    replicated: DataFrame,
    group_cols: Sequence[str],
    compare: TileComparator,
    schema: str,
    subblock_size: int = _SUBBLOCK_SIZE,
    num_partitions: int = 0,
) -> DataFrame:
    """Group rows into tiles by ``block`` and ``partner``, and apply ``compare`` to each tile.

    Repartitions to ``num_partitions`` if that exceeds the session's shuffle partition count.
    """

    def compare_tile(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        block_ids = rows["block"].to_numpy()
        left, right = (np.flatnonzero(block_ids == side.as_py()) for side in key[-2:])
        return pa.concat_tables(
            map(compare, _split_into_tiles(rows, left, right, subblock_size))
        )

    tile_keys = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
    }
    tiles = replicated.withColumns(tile_keys)
    if num_partitions > int(
        replicated.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        tiles = tiles.repartition(num_partitions, *group_cols, *tile_keys)
    return tiles.groupBy(*group_cols, *tile_keys).applyInArrow(compare_tile, schema)


def _split_into_tiles(
    rows: pa.Table, left: np.ndarray, right: np.ndarray, size: int
) -> Iterator[Tile]:
    """Yield tiles of at most ``size`` rows per side that cover each left-right pair exactly once.

    Tiles are copied out of ``rows`` and sorted lazily, one at a time.
    """
    left_chunks, right_chunks = (
        np.array_split(side, -(-len(side) // size) or 1) for side in (left, right)
    )
    is_diagonal = len(left) == len(right) == rows.num_rows
    for pair in (
        combinations_with_replacement(left_chunks, 2)
        if is_diagonal
        else product(left_chunks, right_chunks)
    ):
        indices = np.union1d(*pair)
        tile_rows = rows.filter(np.isin(np.arange(rows.num_rows), indices))
        order = pc.sort_indices(tile_rows["symbol"]).to_numpy()
        yield Tile(
            tile_rows.take(order),
            *(np.flatnonzero(np.isin(indices[order], side)) for side in pair)
        )

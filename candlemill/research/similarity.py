"""Find near-duplicate return histories across all symbols with locality-sensitive hashing (LSH).

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002). A symbol's
signature records which side of each random hyperplane its return vector lies on. Each band buckets
the signatures by a subset of their bits, and pairs in the same bucket are screened by Hamming
distance over the full signature. Only the remaining candidates have their return vectors shuffled
for exact comparison, so false negatives are possible but false positives are not. Candidates are
co-located in blocks so that most return vectors are shuffled only once.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.numbering import number_rows
from candlemill.operators.tiles import Tile, compare_tiles, compare_within_groups
from candlemill.operators.vectors import (
    BLOCK_SIZE,
    split_into_blocks,
    filter_nonzero_vectors,
    build_return_vectors,
    to_normalized_matrix,
)
from candlemill.runtime import materialize

_SIGNATURE_BITS = 1024
_DAYS_PER_DRAW = 256
# Standard deviations by which a Hamming distance may exceed its expected value at the threshold.
_SCREEN_MARGIN = 3


@dataclass(frozen=True)
class Hashing:
    """Random-hyperplane LSH with ``bands`` bands of ``bits`` signature bits each."""

    bits: int
    bands: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_symbols: int, bucket_size: int, threshold: float, miss_rate: float
    ) -> "Hashing":
        """Derive ``bits`` (at least one) from ``bucket_size`` and ``bands`` from ``miss_rate``."""
        bits = math.ceil(math.log2(max(num_symbols / bucket_size, 2)))
        collision_prob = (1 - _bit_mismatch_probability(threshold)) ** bits
        bands = (
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )
        return cls(bits, bands)

    def sides(self, days: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Compute the signature bits for each row of a symbol-by-day matrix.

        The hyperplanes depend only on the seed and the day, so all tasks agree without a broadcast.
        """
        chunk_ids, offsets = np.divmod(days.astype(np.uint32), _DAYS_PER_DRAW)
        projections = np.zeros((len(matrix), _SIGNATURE_BITS))
        for chunk_id in np.unique(chunk_ids):
            rng = np.random.default_rng([self.seed, chunk_id])
            hyperplanes = rng.standard_normal((_DAYS_PER_DRAW, _SIGNATURE_BITS))
            projections += (
                matrix[:, chunk_ids == chunk_id]
                @ hyperplanes[offsets[chunk_ids == chunk_id]]
            )
        return projections > 0

    def buckets(self, signature_bits: np.ndarray) -> np.ndarray:
        """Return each signature's bucket ID in each band."""
        rng = np.random.default_rng(self.seed)
        bit_indices = rng.integers(_SIGNATURE_BITS, size=(self.bands, self.bits))
        return signature_bits[:, bit_indices] @ (1 << np.arange(self.bits))


def find_similar_pairs(
    returns: DataFrame,
    threshold: float = 0.7,
    miss_rate: float = 0.01,
    min_returns: int = 60,
    bucket_size: int = 384,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find symbol pairs whose log returns have a cosine similarity of at least ``threshold``.

    Missing returns are treated as zero. The false-negative rate is about ``miss_rate`` for pairs
    at the threshold and lower for more similar pairs.
    """

    def find_pairs_in_tile(tile: Tile) -> pa.Table:
        _, matrix = to_normalized_matrix(tile.rows)
        similarities = matrix[tile.left] @ matrix[tile.right].T
        row_idx, col_idx = tile.pairs(similarities >= threshold)
        first_idx, second_idx = np.sort(
            [tile.left[row_idx], tile.right[col_idx]], axis=0
        )
        return pa.table(
            {
                "symbol_a": tile.symbols(first_idx),
                "symbol_b": tile.symbols(second_idx),
                "similarity": similarities[row_idx, col_idx],
            }
        )

    vectors = filter_nonzero_vectors(build_return_vectors(returns), min_returns)
    vectors = materialize(vectors.select("symbol", "days", "log_returns"))
    num_symbols = vectors.count()
    signatures = _compute_signatures(
        vectors, Hashing.sized_for(num_symbols, bucket_size, threshold, miss_rate)
    )
    block_assignments = materialize(_assign_blocks(signatures, threshold, block_size))
    candidate_vectors = _find_candidate_blocks(
        block_assignments, threshold, block_size
    ).join(vectors, "symbol")
    schema = "symbol_a string, symbol_b string, similarity double"
    return compare_tiles(candidate_vectors, [], find_pairs_in_tile, schema)


def _compute_signatures(vectors: DataFrame, hashing: Hashing) -> DataFrame:
    """Compute each symbol's ``signature``, packed into 64-bit words, and its LSH ``buckets``."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            signature_bits = hashing.sides(*to_normalized_matrix(block))
            words = np.packbits(signature_bits, axis=1).view(np.int64)
            columns = [
                block["symbol"],
                list(words),
                list(hashing.buckets(signature_bits)),
            ]
            yield pa.record_batch(columns, ["symbol", "signature", "buckets"])

    schema = "symbol string, signature array<bigint>, buckets array<bigint>"
    return materialize(vectors.mapInArrow(hash_batches, schema))


def _assign_blocks(
    signatures: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Assign a ``home`` block to each signature that has candidates, co-locating most pairs.

    A symbol's ``leader`` is the minimum of itself and its candidates. Symbols are sorted by their
    leader's leader and split into blocks, so block size stays bounded even for very large clusters.
    """

    def find_leaders(
        tile: Tile, symbol_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> pa.Table:
        leader_idx = np.arange(tile.rows.num_rows)
        matched_idx = np.unique(symbol_idx)
        np.minimum.at(leader_idx, symbol_idx, candidate_idx)
        columns = [tile.symbols(matched_idx), tile.symbols(leader_idx[matched_idx])]
        return pa.table(columns, ["symbol", "leader"])

    tile_leaders = _screen_candidates(
        signatures, threshold, block_size, find_leaders, "symbol string, leader string"
    )
    leaders = materialize(
        tile_leaders.groupBy("symbol").agg(F.min("leader").alias("leader"))
    )
    symbol_roots = leaders.join(leaders.toDF("leader", "root"), "leader")
    numbered_symbols = number_rows(symbol_roots, [], ["root", "leader", "symbol"])
    block_assignments = numbered_symbols.selectExpr(
        "symbol", f"position div {block_size} AS home"
    )
    return signatures.join(block_assignments, "symbol")


def _find_candidate_blocks(
    block_assignments: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return each symbol with its own ``block`` and every ``partner`` block containing a candidate.

    Emitting blocks instead of pairs keeps the output small even for large clusters of duplicates.
    """

    def get_block_pairs(
        tile: Tile, symbol_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> pa.Table:
        columns = [
            tile.symbols(symbol_idx),
            tile.rows["home"].take(symbol_idx),
            tile.rows["home"].take(candidate_idx),
        ]
        names = ["symbol", "block", "partner"]
        return pa.table(columns, names).group_by(names, use_threads=False).aggregate([])

    schema = "symbol string, block bigint, partner bigint"
    return _screen_candidates(
        block_assignments, threshold, block_size, get_block_pairs, schema
    ).distinct()


def _screen_candidates(
    signatures: DataFrame,
    threshold: float,
    block_size: int,
    summarize: Callable[[Tile, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``summarize`` to each tile's candidate pairs, given as row indices in both orders."""
    mismatch_prob = _bit_mismatch_probability(threshold)
    margin = _SCREEN_MARGIN * math.sqrt(
        _SIGNATURE_BITS * mismatch_prob * (1 - mismatch_prob)
    )

    def screen_tile(tile: Tile) -> pa.Table:
        words = pc.list_flatten(tile.rows["signature"]).to_numpy().view(np.uint64)
        hamming_distances = np.zeros((len(tile.left), len(tile.right)), np.int16)
        for word in words.reshape(tile.rows.num_rows, -1).T:
            hamming_distances += np.bitwise_count(
                word[tile.left, None] ^ word[tile.right]
            )
        row_idx, col_idx = tile.pairs(
            hamming_distances <= _SIGNATURE_BITS * mismatch_prob + margin
        )
        pair_idx = np.stack([tile.left[row_idx], tile.right[col_idx]])
        return summarize(tile, pair_idx.ravel(), pair_idx[::-1].ravel())

    banded_signatures = signatures.selectExpr(
        "* EXCEPT (buckets)", "posexplode(buckets) AS (band, bucket)"
    )
    return compare_within_groups(
        banded_signatures, ["band", "bucket"], screen_tile, schema, block_size
    )


def _bit_mismatch_probability(similarity: float) -> float:
    """Return the probability that a random hyperplane separates vectors of this cosine similarity."""
    return math.acos(similarity) / math.pi

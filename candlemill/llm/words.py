"""Dictionary-encoded word arrays for vectorized processing of text batches."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The base must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C13
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text ``i`` consists of the ``vocabulary`` entries ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace. A null text has no words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> Self:
        """Dictionary-encode lists of strings, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        bounds = group_offsets(word_lists.value_lengths().to_numpy())
        is_empty = codes == encoded.dictionary.index("").as_py()
        bounds -= np.searchsorted(np.flatnonzero(is_empty), bounds)
        return cls(encoded.dictionary, codes[~is_empty], bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return group_indices(self.counts)

    def hashes(
        self, hash_fn: Callable[[bytes], int] = xxhash.xxh3_64_intdigest
    ) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(hash_fn, entries), np.uint64, len(entries)).take(
            self.codes
        )


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, plus the end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, for consecutive groups of the given sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])`` into one array."""
    offsets = group_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def rolling_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the Rabin-Karp hash modulo 2**64 of each word range using prefix sums."""
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * _powers(_HASH_BASE, len(word_hashes)), out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        _INVERSE_HASH_BASE, len(word_hashes)
    )[starts]


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the ``n_bits`` most significant bits of each hash as an index."""
    return (hashes >> np.uint64(64 - n_bits)).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))

"""Convert texts to sets of hashed word n-grams (shingles), in a corpus-wide, rarest-first order."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.llm.tasks import sum_over_texts
from candlemill.llm.words import (
    Words,
    group_offsets,
    concat_ranges,
    rolling_hashes,
    run_bounds,
    top_bits,
)

_SLOT_BITS = 20
# Shingle id layout, high to low bits: zero sign bit, frequency level, mean word frequency level, hash.
_LEVEL_BITS = 5
_WORD_LEVEL_BITS = 6
_HASH_BITS = 52


@dataclass(frozen=True)
class _Shingles:
    """The n-grams of a batch of texts, stored as word ranges with a count per text."""

    word_hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> Self:
        words = Words.of(pc.ascii_lower(texts))
        lengths = np.minimum(words.counts, length)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        return cls(words.hashes(), starts, starts + np.repeat(lengths, counts), counts)

    def hashes(self) -> np.ndarray:
        return rolling_hashes(self.word_hashes, self.starts, self.ends)


@dataclass(frozen=True)
class ShingleOrder:
    """Assigns ids to shingles of ``length`` words so that rare shingles sort first.

    Shingle and word frequencies are counted across the corpus in a fixed number of hash slots.
    Shingles in high-frequency slots sort last, and the rest are ordered by word frequency. The
    ordering never changes a join's result, but a good one yields fewer candidate pairs.
    """

    length: int
    shingle_levels: np.ndarray
    word_levels: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, length: int) -> Self:
        """Fit the ordering to the ``text`` column. The result takes two megabytes of memory."""
        count_slots = partial(_slot_counts, length=length)
        shingle_counts, word_counts = sum_over_texts(
            documents, count_slots, (2, 2**_SLOT_BITS)
        )
        p90_count = max(np.quantile(shingle_counts, 0.9), 1)
        levels = np.ceil(np.log2(np.maximum(shingle_counts / p90_count, 1))).clip(
            max=2**_LEVEL_BITS - 1
        )
        word_levels = (
            np.log1p(word_counts) / np.log(word_counts.max() + 2) * 2**_WORD_LEVEL_BITS
        )
        return cls(length, levels.astype(np.uint8), word_levels.astype(np.uint8))

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle ids in ascending order.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``length``
        words yields one shingle, and a text with no words yields none.
        """
        shingles = _Shingles.of(texts, self.length)
        hashes = shingles.hashes()
        prefix_sums = group_offsets(
            self.word_levels[top_bits(shingles.word_hashes, _SLOT_BITS)]
        )
        widths = shingles.ends - shingles.starts
        mean_word_level = (
            prefix_sums[shingles.ends] - prefix_sums[shingles.starts]
        ) // widths
        level = self.shingle_levels[top_bits(hashes, _SLOT_BITS)].astype(np.int64)
        rank = level << _WORD_LEVEL_BITS | mean_word_level
        shingle_ids = rank << _HASH_BITS | top_bits(hashes, _HASH_BITS)
        bounds = pairwise(group_offsets(shingles.counts))
        sorted_ids = (np.sort(shingle_ids[start:end]) for start, end in bounds)
        return [ids[run_bounds(ids)[:-1]] for ids in sorted_ids]


def _slot_counts(texts: pa.Array, length: int) -> np.ndarray:
    shingles = _Shingles.of(texts, length)
    shingle_slots = top_bits(shingles.hashes(), _SLOT_BITS)
    word_slots = top_bits(shingles.word_hashes, _SLOT_BITS) + 2**_SLOT_BITS
    return np.bincount(
        np.concatenate([shingle_slots, word_slots]), minlength=2 * 2**_SLOT_BITS
    )

"""Exact n-gram matching in passages, regardless of surrounding context or term frequency."""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

from candlemill.llm.latent import BLOCK_WORDS, Passages
from candlemill.llm.words import top_bits

_HASH_BASE = 0x9E3779B97F4A7C13
_SLOT_BITS = 22


class QuoteIndex:
    """An inverted index from the 64-bit hash of a term id n-gram to all items that contain it."""

    def __init__(self, ngrams_by_item: Iterable[Iterable[tuple[int, ...]]]):
        self._items: dict[int, list[int]] = defaultdict(list)
        self._lengths: set[int] = set()
        for item, ngrams in enumerate(ngrams_by_item):
            for ngram in set(ngrams):
                self._items[_hash_ngram(ngram)].append(item)
                self._lengths.add(len(ngram))
        # Prefilter: empty hash slots reject nearly all n-grams before the dictionary lookup.
        self._is_used = np.zeros(2**_SLOT_BITS, bool)
        self._is_used[top_bits(np.fromiter(self._items, np.uint64), _SLOT_BITS)] = True

    def items_by_passage(self, passages: Passages) -> dict[int, set[int]]:
        """Map each passage in which indexed n-grams start to the items that contain them."""
        terms = passages.blocks.ravel().astype(np.uint64)
        hashes = np.zeros(len(terms) + 1, np.uint64)
        matches: dict[int, set[int]] = defaultdict(set)
        for length in range(1, max(self._lengths, default=0) + 1):
            hashes = hashes[:-1]
            hashes += terms[length - 1 :]
            hashes *= np.uint64(_HASH_BASE)
            if length in self._lengths:
                starts = np.flatnonzero(
                    self._is_used.take(top_bits(hashes, _SLOT_BITS))
                )
                passage_ids = (
                    np.searchsorted(passages.firsts, starts // BLOCK_WORDS, "right") - 1
                )
                text_ends = (
                    passages.bounds[passages.owners[passage_ids] + 1] * BLOCK_WORDS
                )
                in_bounds = starts + length <= text_ends
                for passage, key in zip(
                    passage_ids[in_bounds].tolist(), hashes[starts[in_bounds]].tolist()
                ):
                    if key in self._items:
                        matches[passage].update(self._items[key])
        return matches


def _hash_ngram(ngram: tuple[int, ...]) -> int:
    value = 0
    for term in ngram:
        value = (value + term) * _HASH_BASE % 2**64
    return value

"""Jaccard similarity join of two bounded lists of sorted sets, using a trie built on one side."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from candlemill.llm.words import group_offsets, group_indices


class _Node(NamedTuple):
    """A trie node covering sorted paths ``first:last``, whose shared edge starts at ``depth``."""

    first: int
    last: int
    depth: int


class _Trie:
    """A path-compressed trie, stored as sorted paths and their longest common prefix (LCP) array."""

    def __init__(self, paths: Sequence[np.ndarray]):
        self.order = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        self.paths = [paths[i] for i in self.order]
        self.lengths = np.array([len(path) for path in self.paths])
        self._forks = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self.paths)], int
        )

    def expand(self, node: _Node) -> tuple[np.ndarray, list[_Node]]:
        """Return the elements on a node's incoming edge, and its children. A leaf has one path."""
        path = self.paths[node.first]
        prefix_lengths = self._forks[node.first : node.last - 1]
        if not len(prefix_lengths):
            return path[node.depth :], []
        depth = prefix_lengths.min()
        bounds = [
            node.first,
            *(node.first + 1 + np.flatnonzero(prefix_lengths == depth)),
            node.last,
        ]
        return path[node.depth : depth], [
            _Node(*span, depth) for span in pairwise(bounds)
        ]


class _ProbeSets:
    """Probe-side sets of integers below ``universe_size``, indexed for vectorized lookups."""

    def __init__(self, paths: Sequence[np.ndarray], universe_size: int):
        lengths = np.array([len(path) for path in paths])
        set_ids = group_indices(lengths)
        elements = np.concatenate(paths)
        self.has = np.zeros((universe_size, len(paths)), bool)
        self.has[elements, set_ids] = True
        self._keys = set_ids * universe_size + elements
        self._ends = group_offsets(lengths)[1:]

    def remaining(self, probes: np.ndarray, element: int) -> np.ndarray:
        """Count the elements greater than ``element`` in each of the given probe sets."""
        offsets = np.searchsorted(
            self._keys, probes * len(self.has) + element, side="right"
        )
        return self._ends[probes] - offsets


def find_similar_sets(
    sets: Sequence[np.ndarray],
    exclusion_keys: Sequence[np.ndarray],
    build_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield build-side sets with the other probe-side sets that meet the Jaccard ``threshold``.

    ``sets`` are ascending arrays, and ``build_ids`` and ``probe_ids`` index into that list. Sets
    that share any of their ``exclusion_keys`` are not compared: those keys prefix every path.

    All probes traverse the trie together, so an edge's overlap is counted once for its whole
    subtree. A probe is pruned when even the upper bound on its overlap misses the threshold, and a
    subtree is skipped when no active probes remain.
    """
    sizes = np.array([len(elements) for elements in sets])
    n_keys, prefixes = _reindex_shared_elements(
        [np.sort(keys) for keys in exclusion_keys]
    )
    n_elements, suffixes = _reindex_shared_elements(sets)
    paths = [
        np.concatenate([prefix, n_keys + suffix])
        for prefix, suffix in zip(prefixes, suffixes)
    ]
    trie = _Trie([paths[i] for i in build_ids])
    probes = _ProbeSets([paths[i] for i in probe_ids], n_keys + n_elements)
    build_ids = build_ids[trie.order]
    build_sizes = sizes[build_ids]
    probe_sizes = sizes[probe_ids]
    numerator, denominator = threshold.as_integer_ratio()

    stack = [
        (
            _Node(0, len(build_ids), 0),
            np.arange(len(probe_ids)),
            np.zeros(len(probe_ids), int),
        )
    ]
    while stack:
        node, active, overlap = stack.pop()
        edge, children = trie.expand(node)
        subtree = slice(node.first, node.last)
        remaining = trie.lengths[subtree].max() - node.depth - len(edge)
        if len(edge):
            hits = probes.has[edge][:, active]
            keep = ~hits[edge < n_keys].any(axis=0)
            active, overlap = active[keep], (overlap + hits.sum(axis=0))[keep]
            remaining = np.minimum(remaining, probes.remaining(active, edge[-1]))

        max_overlap = overlap + remaining
        keep = denominator * max_overlap >= numerator * (
            build_sizes[subtree].min() + probe_sizes[active] - max_overlap
        )
        active, overlap = active[keep], overlap[keep]
        if len(active):
            stack.extend((child, active, overlap) for child in children)
            if not children:
                matches = probe_ids[active]
                yield build_ids[node.first], matches[matches != build_ids[node.first]]


def _reindex_shared_elements(
    sets: Sequence[np.ndarray],
) -> tuple[int, list[np.ndarray]]:
    """Return the number of elements found in multiple sets, and each set as indices into those.

    Unshared elements add no overlap, and dropping them lets near-duplicates share long prefixes.
    """
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    reindexed = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[inverse]
    paths = np.split(reindexed, np.cumsum([len(elements) for elements in sets])[:-1])
    return np.count_nonzero(counts > 1), [path[path >= 0] for path in paths]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())

"""Latent semantic analysis of TF-IDF passage vectors, using a distributed randomised SVD.

See Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011). The passage matrix is
never materialized: each task multiplies its passages by a thin matrix, and Spark sums the results.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.llm.tasks import share, sum_over_texts
from candlemill.llm.terms import hash_terms
from candlemill.llm.words import group_offsets, group_indices, concat_ranges, top_bits

# A passage spans two adjacent blocks, so consecutive passages overlap by half.
BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS

_OOV_HASH_BITS = 20
_OVERSAMPLING = 8
# Small enough for the running sums to fit in the CPU cache.
_BLOCK_BATCH_SIZE = 64


@dataclass(frozen=True)
class Passages:
    """Texts encoded as blocks of term ids and grouped into overlapping passages.

    Id 0 pads the end of a text. The ``known`` vocabulary terms have ids starting at 1, and
    out-of-vocabulary terms are hashed into buckets after them. Text ``i`` spans blocks
    ``bounds[i]:bounds[i + 1]``. Passage ``j`` starts at block ``firsts[j]`` and belongs to text
    ``owners[j]``.
    """

    known: int
    blocks: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> Self:
        """Split full texts into passages, given a ``vocabulary`` of known term hashes."""
        hashes, term_counts = hash_terms(texts)
        vocab_indices = pc.index_in(hashes, vocabulary).fill_null(-1).to_numpy()
        oov_buckets = len(vocabulary) + top_bits(hashes, _OOV_HASH_BITS).astype(
            np.int32
        )
        term_ids = 1 + np.where(vocab_indices >= 0, vocab_indices, oov_buckets)

        block_counts = np.where(
            term_counts > 0, np.maximum(-(-term_counts // BLOCK_WORDS), 2), 0
        )
        blocks = _pad_to_blocks(term_ids, term_counts, block_counts)
        bounds = group_offsets(block_counts)
        passage_counts = np.maximum(block_counts - 1, 0)
        start_blocks = concat_ranges(bounds[:-1], passage_counts)
        return cls(
            len(vocabulary), blocks, bounds, start_blocks, group_indices(passage_counts)
        )

    def terms(self, text_index: int) -> np.ndarray:
        """Return the term ids of one text, in order."""
        padded = self.blocks[
            self.bounds[text_index] : self.bounds[text_index + 1]
        ].ravel()
        return padded[padded > 0]

    def frequencies(self) -> np.ndarray:
        """Count the passages containing each term id. Index 0 holds the total passage count."""
        term_ids, is_first_occurrence = self._sorted_terms()
        counts = np.bincount(
            term_ids[is_first_occurrence], minlength=_num_term_ids(self.known)
        )
        counts[0] = len(self.firsts)
        return counts

    def norms(self, weights: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, including out-of-vocabulary terms."""
        term_ids, is_first_occurrence = self._sorted_terms()
        positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
        prior_occurrences = positions - np.maximum.accumulate(
            positions * is_first_occurrence, axis=1
        )
        # Square each term count n by summing the first n odd numbers.
        return np.sqrt(
            np.einsum(
                "pt,pt->p", weights.take(term_ids) ** 2, 2 * prior_occurrences + 1
            )
        )

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage-term count matrix by a matrix with one row per known term."""
        block_sums = _sum_rows(term_matrix, self.blocks * (self.blocks <= self.known))
        return (block_sums[:-1] + block_sums[1:]).take(self.firsts, axis=0)

    def transposed_times(self, passage_matrix: np.ndarray) -> np.ndarray:
        """Multiply the transposed count matrix by a matrix with one row per passage."""
        block_matrix = np.zeros((len(self.blocks), passage_matrix.shape[1]), np.float32)
        block_matrix[self.firsts] = passage_matrix
        block_matrix[self.firsts + 1] += passage_matrix

        term_ids = self.blocks.ravel()
        positions = np.flatnonzero((term_ids > 0) & (term_ids <= self.known))
        term_ids = (term_ids[positions] - 1).astype(np.min_scalar_type(self.known))
        term_counts = np.bincount(term_ids, minlength=self.known)
        rows_per_term = -(-term_counts // BLOCK_WORDS)
        block_indices = _pad_to_blocks(
            1 + positions[np.argsort(term_ids, kind="stable")] // BLOCK_WORDS,
            term_counts,
            rows_per_term,
        )
        result = np.zeros((self.known, passage_matrix.shape[1]), np.float32)
        starts = group_offsets(rows_per_term)[:-1][term_counts > 0]
        result[term_counts > 0] = np.add.reduceat(
            _sum_rows(block_matrix, block_indices), starts
        )
        return result

    def _sorted_terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's term ids in ascending order, and a mask of first occurrences."""
        term_ids = np.hstack([self.blocks[self.firsts], self.blocks[self.firsts + 1]])
        term_ids.sort(axis=1)
        return term_ids, np.diff(term_ids, axis=1, prepend=np.int32(-1)) != 0


@dataclass(frozen=True)
class LatentSpace:
    """IDF ``weights`` indexed by term id, and the top right singular vectors (``axes``).

    ``strengths`` holds the corresponding squared singular values.
    """

    vocabulary: pa.Array
    weights: np.ndarray
    axes: np.ndarray
    strengths: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, targets: pa.Array, rank: int, passes: int
    ) -> Self:
        """Fit a latent space for searching ``documents`` for the texts in ``targets``.

        The matrix has one L2-normalized row per document or target passage, and the targets carry
        the same total weight as the documents. Only target terms get a column, since no other term
        contributes to a dot product with a target. The documents are scanned once for the IDF
        weights and ``passes`` times for the SVD; each additional pass is a power iteration.
        """
        vocabulary = pc.unique(hash_terms(targets)[0])
        target_passages = Passages.of(targets, vocabulary)
        frequencies = sum_over_texts(
            documents,
            lambda texts: Passages.of(texts, vocabulary).frequencies(),
            (_num_term_ids(len(vocabulary)),),
        )
        n_corpus_passages = max(frequencies[0], 1)
        frequencies += target_passages.frequencies()
        weights = np.log1p(frequencies[0] / np.maximum(frequencies, 1)).astype(
            np.float32
        )
        weights[0] = 0

        def apply_gram(basis: np.ndarray) -> np.ndarray:
            broadcast_args = share(documents, (weights, basis))
            corpus_product = sum_over_texts(
                documents,
                lambda texts: _gram_product(
                    Passages.of(texts, vocabulary), *broadcast_args.value
                ),
                basis.shape,
            )
            return corpus_product / n_corpus_passages + apply_target_gram(basis)

        def apply_target_gram(basis: np.ndarray) -> np.ndarray:
            return _gram_product(target_passages, weights, basis) / len(
                target_passages.firsts
            )

        # Run the first power iteration on the targets only, which avoids a scan of the documents.
        random_matrix = np.random.default_rng(0).standard_normal(
            (len(vocabulary), rank + _OVERSAMPLING)
        )
        sketch = apply_target_gram(random_matrix.astype(np.float32))
        for _ in range(passes):
            basis = np.linalg.qr(sketch).Q.astype(np.float32)
            sketch = apply_gram(basis)
        return cls(vocabulary, weights, *_top_eigenpairs(basis, sketch, rank))

    def embed(self, passages: Passages) -> np.ndarray:
        """Project each passage's L2-normalized TF-IDF vector into the latent space."""
        term_matrix = self.weights[1 : passages.known + 1, None] * self.axes
        return passages.times(term_matrix) / passages.norms(self.weights)[:, None]


def _num_term_ids(vocab_size: int) -> int:
    return 1 + vocab_size + 2**_OOV_HASH_BITS


def _gram_product(
    passages: Passages, weights: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where A holds the passages' L2-normalized TF-IDF vectors."""
    vocab_weights = weights[1 : passages.known + 1, None]
    projected = (
        passages.times(vocab_weights * basis) / passages.norms(weights)[:, None] ** 2
    )
    return vocab_weights * passages.transposed_times(projected)


def _top_eigenpairs(
    basis: np.ndarray, sketch: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the top eigenpairs of a Gram matrix G by the Nystrom method, given ``G @ basis``."""
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    axes, singular_values, _ = np.linalg.svd(
        factor.astype(np.float32), full_matrices=False
    )
    return axes[:, :rank], singular_values[:rank] ** 2


def _pad_to_blocks(
    values: np.ndarray, group_sizes: np.ndarray, block_counts: np.ndarray
) -> np.ndarray:
    """Split ``values`` by ``group_sizes`` and zero-pad each group to ``block_counts`` blocks."""
    blocks = np.zeros((block_counts.sum(), BLOCK_WORDS), np.int32)
    blocks.ravel()[
        concat_ranges(group_offsets(block_counts)[:-1] * BLOCK_WORDS, group_sizes)
    ] = values
    return blocks


def _sum_rows(matrix: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Sum the matrix rows selected by each row of ``row_indices`` (1-based; 0 is padding)."""
    matrix = np.vstack([np.zeros((1, matrix.shape[1]), np.float32), matrix])
    sums = np.empty((len(row_indices), matrix.shape[1]), np.float32)
    for start in range(0, len(row_indices), _BLOCK_BATCH_SIZE):
        batch = slice(start, start + _BLOCK_BATCH_SIZE)
        matrix.take(row_indices[batch].T, axis=0).sum(axis=0, out=sums[batch])
    return sums

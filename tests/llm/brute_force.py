"""Brute-force reference implementations used to verify the text operators."""

import re
from itertools import combinations

import numpy as np

from candlemill.llm.pii_candidates import KINDS


def find_base_spans(text):
    def get_reversed_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)][::-1]

    def is_valid_card(value):
        doubled_sum = sum(
            sum(divmod(2 * digit, 10)) for digit in get_reversed_digits(value)[1::2]
        )
        return (
            14 <= len(get_reversed_digits(value)) <= 19
            and (doubled_sum + sum(get_reversed_digits(value)[::2])) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(get_reversed_digits(value)) <= 15,
        ),
    ]
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_substrings(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for ngram in get_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        duplicate_flags = (
            doc_id is not None and first_doc_ids[ngram] < doc_id
            for ngram in get_ngrams(text)
        )
        removed_positions = {
            i + k
            for i, is_duplicate in enumerate(duplicate_flags)
            if is_duplicate
            for k in range(window)
        }
        remaining_words = tuple(
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        )
        yield doc_id, len(split_words(text)), len(removed_positions), remaining_words


def compute_recall(results, vectors, query_ids):
    """Return recall@10, asserting that the results are ranked and scored by exact distance."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [(row.score, row.vec_id) for row in rows] == sorted(
            (distances[row.vec_id], row.vec_id) for row in rows
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / 10 / len(query_ids)


def cluster_all_pairs(texts, length, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - length + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + length]) for i in starts})
    roots, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            low, high = sorted((roots[a], roots[b]))
            roots = (
                [low if root == high else root for root in roots]
                if low < high
                else roots
            )
    return list(zip(map(len, shingle_sets), roots, link_counts))

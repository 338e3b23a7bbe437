"""Detect documents that quote or paraphrase benchmark items.

Every document passage is compared with the benchmark passages in a latent semantic space and
searched for exact quotes. A passage that is similar to an item or quotes it becomes a candidate,
and its context window is checked against the item by longest common subsequence (LCS), weighted
term coverage and presence of the answer. Document text is scanned in place and never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from candlemill.llm.latent import BLOCK_WORDS, PASSAGE_WORDS, LatentSpace, Passages
from candlemill.llm.quotes import QuoteIndex
from candlemill.llm.tasks import share, valid_utf8_text, with_computed_columns
from candlemill.llm.terms import hash_terms
from candlemill.llm.words import run_bounds
from candlemill.runtime import materialize

_LEAKS_SCHEMA = """leaks array<struct<
    item_id: long, cosine: double, lcs_share: double, coverage: double, has_answer: boolean>>"""
# Items without an explicit answer are treated as completion tasks: their last words are the answer.
_ENDING_WORDS = 4
_COSINE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging a passage's context window as a leak of a benchmark item.

    The passage must quote the item or have a similarity of at least ``cosine`` with one of the
    item's passages. The LCS of the context and the item must span at least ``common_words`` words,
    or the whole item if it is shorter. One of the following must also hold, where coverage is the
    fraction of the item's IDF weight present in the context:

    - paraphrase: the LCS share of the item and the coverage are both at least ``share``;
    - answer match: both are at least ``share_with_answer`` and the answer appears verbatim;
    - reordering: the coverage is at least ``coverage_alone``;
    - exact quote: ``quoted_words`` consecutive words match.

    An exact copy of a shorter item, or of just its question, also bypasses the cosine threshold.
    A paraphrase of a short item makes up only a small part of a passage, so for items shorter than
    half a passage ``cosine`` scales with the square root of their length.
    """

    cosine: float = 0.35
    common_words: int = 8
    share: float = 0.65
    share_with_answer: float = 0.45
    coverage_alone: float = 0.85
    quoted_words: int = 13


class _Leak(NamedTuple):
    item_id: int
    cosine: float
    lcs_share: float
    coverage: float
    has_answer: bool


class _BenchmarkItem(NamedTuple):
    item_id: int
    terms: list[int]
    answer: tuple[int, ...]


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    rank: int = 128,
    num_passes: int = 1,
    shard_bytes: int = 2**20,
) -> DataFrame:
    """Add a ``leaks`` array of matched benchmark items and a ``contaminated`` flag.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer`` column. Each matched item is
    listed once, with the scores checked against ``rules``. Matching ignores case and punctuation.
    The benchmark is collected and broadcast in shards of about ``shard_bytes`` of text. Each shard
    gets its own latent space of the given ``rank``, fitted on all documents in ``num_passes``
    passes.

    All rows are kept and scored on their own text only, so duplicates get the same result. Null
    and empty texts are never flagged, and an empty benchmark flags nothing. Items with no id or no
    words are ignored. Exact copies and quotes are detected regardless of context, even for items
    of a few common words; paraphrases must meet the cosine threshold in ``rules``. Existing
    ``leaks`` and ``contaminated`` columns are overwritten.
    """
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.dropna(subset="item_id").select(
        col("item_id").cast("long"),
        valid_utf8_text(),
        answer.cast("string").alias("answer"),
    )
    items = items.withColumn("text", concat_ws(" ", "text", "answer")).distinct()
    num_shards = (
        1 + (items.agg(F.sum(octet_length("text"))).first()[0] or 0) // shard_bytes
    )

    result = documents.withColumn(
        "leaks", array().cast(_LEAKS_SCHEMA.removeprefix("leaks "))
    )
    for shard_id in range(num_shards):
        shard = items.filter(
            pmod(xxhash64("item_id"), lit(num_shards)) == shard_id
        ).toArrow()
        shard = shard.filter(hash_terms(shard["text"].combine_chunks())[1] > 0)
        if len(shard):
            shard = shard.sort_by([("item_id", "ascending"), ("text", "ascending")])
            space = LatentSpace.fit(
                documents, shard["text"].combine_chunks(), rank, num_passes
            )
            # Materialize between shards so a task does not hold every searcher in memory at once.
            input_df = materialize(result) if shard_id else result
            result = _append_shard_leaks(input_df, _ShardSearcher(space, shard, rules))
    result = result.withColumn("leaks", sort_array("leaks"))
    return result.withColumn("contaminated", size("leaks") > 0)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents flagged by ``with_leaks``, preserving the input columns."""
    nested_df = documents.select("text", struct("*").alias("row"))
    return (
        with_leaks(nested_df, benchmark, rules)
        .filter(~col("contaminated"))
        .select("row.*")
    )


def common_subsequence_length(left: list[int], right: list[int]) -> int:
    """Return the longest common subsequence length, using bit-parallel dynamic programming."""
    position_masks: dict[int, int] = defaultdict(int)
    for position, term in enumerate(left):
        position_masks[term] |= 1 << position
    dp_row = full_mask = (1 << len(left)) - 1
    for term in filter(position_masks.__contains__, right):
        matched = dp_row & position_masks[term]
        dp_row = ((dp_row + matched) | (dp_row - matched)) & full_mask
    return len(left) - dp_row.bit_count()


class _ShardSearcher:
    """Leak detector for one benchmark shard, run by each task on its own partition."""

    def __init__(self, space: LatentSpace, items: pa.Table, rules: LeakRules):
        self._space, self._rules = space, rules
        passages = Passages.of(items["text"].combine_chunks(), space.vocabulary)
        _, answer_lengths = hash_terms(items["answer"].combine_chunks())
        self._items, quotes = [], []
        for row, item_id in enumerate(items["item_id"].to_pylist()):
            terms = passages.terms(row).tolist()
            answer = tuple(terms[-(answer_lengths[row] or _ENDING_WORDS) :])
            self._items.append(_BenchmarkItem(item_id, terms, answer))
            question = terms[: len(terms) - answer_lengths[row]] or terms
            quotes.append(_quote_ngrams([terms, question], rules.quoted_words))
        self._quotes = QuoteIndex(quotes)

        # Down-weight components stronger than both the median and what a single item passage
        # could contribute: they distinguish languages and topics rather than items.
        vectors = space.embed(passages)
        baseline_strength = max(float(np.median(space.strengths)), 1 / len(vectors))
        damped = vectors / np.maximum(space.strengths / baseline_strength, 1)
        # Truncation shrinks vectors unevenly, so rescale each one so that an exact copy scores 1.
        self._targets = damped.T / np.maximum((damped * vectors).sum(axis=1), 1e-12)
        self._item_of_target = passages.owners
        self._target_bounds = run_bounds(passages.owners)
        lengths = np.array([len(item.terms) for item in self._items], np.float32)[
            passages.owners
        ]
        self._least_cosines = rules.cosine * np.sqrt(
            np.minimum(lengths / BLOCK_WORDS, 1)
        )

    def add_leaks(self, batch: pa.StructArray) -> dict[str, object]:
        """Append the best match for each leaked item in this shard to each row's ``leaks``."""
        passages = Passages.of(batch.field("text"), self._space.vocabulary)
        leaks_by_row: list[dict[int, _Leak]] = [{} for _ in range(len(batch))]
        for passage_idx, item, cosine in self._candidates(passages):
            if leak := self._check(
                item, _get_context_terms(passages, passage_idx, len(item.terms)), cosine
            ):
                best = leaks_by_row[passages.owners[passage_idx]]
                best[item.item_id] = max(
                    leak, best.get(item.item_id, leak), key=_leak_sort_key
                )
        existing_leaks = batch.field("leaks").to_pylist()
        new_leaks = (
            [leak._asdict() for leak in best.values()] for best in leaks_by_row
        )
        return {"leaks": [old + new for old, new in zip(existing_leaks, new_leaks)]}

    def _candidates(
        self, passages: Passages
    ) -> Iterator[tuple[int, _BenchmarkItem, float]]:
        vectors = self._space.embed(passages)
        quote_hits = self._quotes.items_by_passage(passages)
        num_targets = len(self._item_of_target)
        batch_size = 1 + _COSINE_BATCH_SIZE // num_targets
        for start in range(0, len(vectors), batch_size):
            cosines = vectors[start : start + batch_size] @ self._targets
            is_candidate = cosines >= self._least_cosines
            # Pair each quote with the item's most similar passage, even below the cosine threshold.
            for passage_idx in filter(
                quote_hits.__contains__, range(start, start + len(cosines))
            ):
                for item_idx in quote_hits[passage_idx]:
                    row, (lo, hi) = (
                        passage_idx - start,
                        self._target_bounds[item_idx : item_idx + 2],
                    )
                    is_candidate[row, lo + cosines[row, lo:hi].argmax()] = True
            for flat_idx in np.flatnonzero(is_candidate).tolist():
                passage_idx, target_idx = divmod(flat_idx, num_targets)
                cosine = round(min(float(cosines[passage_idx, target_idx]), 1.0), 3)
                yield start + passage_idx, self._items[
                    self._item_of_target[target_idx]
                ], cosine

    def _check(
        self, item: _BenchmarkItem, context: list[int], cosine: float
    ) -> _Leak | None:
        rules, weights = self._rules, self._space.weights
        lcs_length = common_subsequence_length(item.terms, context)
        if lcs_length < min(rules.common_words, len(item.terms)):
            return None
        distinct = set(item.terms)
        matched_weight = weights[sorted(distinct.intersection(context))].sum()
        lcs_share = lcs_length / len(item.terms)
        coverage = float(matched_weight / weights[sorted(distinct)].sum())
        has_answer = item.answer in _ngrams(context, len(item.answer))
        ngram_size = rules.quoted_words
        is_leak = (
            min(lcs_share, coverage)
            >= (rules.share_with_answer if has_answer else rules.share)
            or coverage >= rules.coverage_alone
            or (
                lcs_length >= ngram_size
                and set(_ngrams(item.terms, ngram_size))
                & set(_ngrams(context, ngram_size))
            )
        )
        return (
            _Leak(item.item_id, cosine, lcs_share, coverage, has_answer)
            if is_leak
            else None
        )


def _append_shard_leaks(documents: DataFrame, searcher: _ShardSearcher) -> DataFrame:
    broadcast = share(documents, searcher)
    return with_computed_columns(
        documents, lambda: broadcast.value.add_leaks, _LEAKS_SCHEMA, "leaks"
    )


def _get_context_terms(passages: Passages, passage_idx: int, margin: int) -> list[int]:
    """Return a passage's terms plus up to ``margin`` terms of its document on each side."""
    doc_idx = passages.owners[passage_idx]
    start = passages.firsts[passage_idx] * BLOCK_WORDS
    doc_start, doc_end = passages.bounds[doc_idx : doc_idx + 2] * BLOCK_WORDS
    window = slice(
        max(start - margin, doc_start), min(start + PASSAGE_WORDS + margin, doc_end)
    )
    return passages.blocks.ravel()[window].tolist()


def _ngrams(terms: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[shift:] for shift in range(length)))


def _quote_ngrams(texts: list[list[int]], length: int) -> Iterator[tuple[int, ...]]:
    """Yield each text's n-grams of ``length`` terms, or the whole text if it is shorter."""
    for terms in texts:
        yield from _ngrams(terms, min(length, len(terms)))


def _leak_sort_key(leak: _Leak) -> tuple[float, float, float]:
    return leak.lcs_share, leak.coverage, leak.cosine

"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows.

Every window is hashed and shuffled to a bucket, where the first document containing it is found.
The hashes are joined back to the later documents, whose duplicate windows are merged into maximal
intervals and removed. Windows are shuffled in packed blocks at about nine bytes each, and only
texts that may contain duplicates are shuffled.

A window is identified by a 64-bit hash plus its bucket, which comes from an independent hash.
Buckets have a fixed size, so a false positive is expected less than once in 10**13 windows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from candlemill.llm.frames import KeyFilter
from candlemill.llm.tasks import (
    split_batches,
    get_shuffle_partitions,
    use_small_batches,
    valid_utf8_text,
    with_computed_columns,
)
from candlemill.llm.words import (
    Words,
    group_offsets,
    concat_ranges,
    rolling_hashes,
    run_bounds,
    top_bits,
)
from candlemill.runtime import materialize

# Bytes of text per map-side combine chunk, and the amount of text whose windows fill one bucket.
_TEXT_BYTES = 2**22
_BLOCKS_SCHEMA = "bucket int, repeated boolean, windows binary"
_RESULT_SCHEMA = "removed array<struct<start: long, end: long>>, n_words long, n_removed long, text string"


def remove_duplicate_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows of ``window`` words are
    matched on the original input, so the first document keeps all its occurrences of a passage.
    The result has the deduplicated ``text``, the original ``n_words``, ``n_removed`` and the
    ``removed`` word ranges (zero-based, end exclusive). These replace columns of the same name.

    All rows are preserved. A null text stays null and has no words, and a text shorter than a
    window is unchanged. Rows that share an id are not deduplicated against each other, and rows
    with a null id neither lose text nor cause removals in other rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    duplicates_df = materialize(_find_duplicate_windows(documents, window))
    key_filter = KeyFilter(duplicates_df, "doc_id")
    input_df = documents.drop("removed")
    # Usually few documents are affected, so use fewer partitions to avoid writing small files.
    n_partitions = max(get_shuffle_partitions(documents) // 4, 1)
    joined_df = (
        key_filter.possible(input_df)
        .join(duplicates_df, "doc_id", "left")
        .coalesce(n_partitions)
    )
    combined_df = key_filter.impossible(input_df).unionByName(
        joined_df, allowMissingColumns=True
    )
    return with_computed_columns(
        combined_df,
        lambda: partial(_remove_duplicate_windows, window=window),
        _RESULT_SCHEMA,
        "removed",
    )


def _find_duplicate_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return one row per affected ``doc_id``, with its duplicate window hashes in ``removed``."""
    use_small_batches(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long"), valid_utf8_text()).dropna(
        subset="doc_id"
    )
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(documents)
    n_buckets = n_partitions * (1 + text_bytes // (n_partitions * _TEXT_BYTES))

    # Sort so that a retried task produces identical blocks.
    blocks = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_build_window_blocks, window=window, buckets=n_buckets), _BLOCKS_SCHEMA
    )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_partitions, "bucket").groupBy("bucket")

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        hashes, doc_ids, is_duplicate = _decode_blocks(bucket)
        is_duplicate |= _min_by_key(hashes, doc_ids) < doc_ids
        return pa.table(
            _encode_duplicate_blocks(
                hashes[is_duplicate], doc_ids[is_duplicate], n_buckets
            )
        )

    duplicate_blocks = group_by_bucket(blocks).applyInArrow(
        find_duplicates, _BLOCKS_SCHEMA
    )
    return group_by_bucket(duplicate_blocks).applyInArrow(
        _group_by_document, "doc_id long, removed array<long>"
    )


def _window_starts(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each window's first word, and the number of windows per text."""
    counts = np.maximum(words.counts - window + 1, 0)
    return concat_ranges(words.bounds[:-1], counts), counts


def _build_window_blocks(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of window hashes by bucket, deduplicated map-side within each chunk of text.

    Occurrences in the chunk's later documents are known duplicates. They are bucketed by document
    instead, so a passage shared by many documents does not cause bucket skew.
    """
    for chunk in split_batches(batches, _TEXT_BYTES):
        words = Words.of(chunk["text"])
        starts, counts = _window_starts(words, window)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)
        hashes = rolling_hashes(words.hashes(), starts, starts + window).view(np.int64)
        bucket_hashes = rolling_hashes(
            words.hashes(xxhash.xxh64_intdigest), starts, starts + window
        )

        indices = np.arange(len(hashes))
        first_indices = _min_by_key(hashes, indices)
        is_first = first_indices == indices
        is_duplicate = doc_ids[first_indices] < doc_ids
        bucket_ids = top_bits(bucket_hashes[is_first], 48) % buckets
        yield _encode_blocks(
            bucket_ids, hashes[is_first], doc_ids[is_first], repeated=False
        )
        yield _encode_duplicate_blocks(
            hashes[is_duplicate], doc_ids[is_duplicate], buckets
        )


def _min_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value among elements with the same key."""
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    min_values = np.empty_like(values)
    min_values[order] = np.repeat(
        np.minimum.reduceat(values[order], bounds[:-1]), np.diff(bounds)
    )
    return min_values


def _encode_duplicate_blocks(
    hashes: np.ndarray, doc_ids: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Encode known duplicate windows as blocks, bucketed by a hash of the document id."""
    doc_hashes = top_bits(doc_ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 32)
    return _encode_blocks(doc_hashes % buckets, hashes, doc_ids, repeated=True)


def _encode_blocks(
    buckets: np.ndarray, hashes: np.ndarray, doc_ids: np.ndarray, repeated: bool
) -> pa.RecordBatch:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, hashes, doc_ids = buckets[order], hashes[order], doc_ids[order]
    bounds = run_bounds(buckets)
    blocks = [
        _pack_block(hashes[start:end], doc_ids[start:end])
        for start, end in pairwise(bounds)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[bounds[:-1]].astype(np.int32),
            "repeated": np.full(len(blocks), repeated),
            "windows": pa.array(blocks, pa.binary()),
        }
    )


def _pack_block(hashes: np.ndarray, doc_ids: np.ndarray) -> bytes:
    """Serialize a block, delta-encoding the ids into byte planes for better shuffle compression."""
    deltas = doc_ids.copy()
    deltas[1:] -= doc_ids[:-1]
    return hashes.tobytes() + deltas.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    hashes, planes = np.frombuffer(block, np.uint8).reshape(2, -1)
    return hashes.view(np.int64), planes.reshape(8, -1).T.copy().view(np.int64).cumsum()


def _decode_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's hash, its document id and whether it is a known duplicate."""
    hashes, doc_ids = zip(*map(_unpack_block, blocks["windows"].to_pylist()))
    is_duplicate = np.repeat(
        blocks["repeated"].to_numpy(), [len(block) for block in doc_ids]
    )
    return np.concatenate(hashes), np.concatenate(doc_ids), is_duplicate


def _group_by_document(bucket: pa.Table) -> pa.Table:
    hashes, doc_ids, _ = _decode_blocks(bucket)
    order = np.argsort(doc_ids)
    bounds = run_bounds(doc_ids[order])
    hashes_by_doc = pa.ListArray.from_arrays(bounds, hashes[order])
    return pa.table({"doc_id": doc_ids[order[bounds[:-1]]], "removed": hashes_by_doc})


def _remove_duplicate_windows(rows: pa.StructArray, window: int) -> dict[str, object]:
    texts = rows.field("text")
    duplicate_hashes = rows.field("removed")
    words = Words.of(texts)
    removed: list[list[tuple[int, int]]] = [[] for _ in range(len(rows))]
    if duplicate_hashes.null_count < len(rows):
        texts = texts.to_pylist()
        starts, counts = _window_starts(words, window)
        hashes = rolling_hashes(words.hashes(), starts, starts + window).view(np.int64)
        for row, (start, end) in enumerate(pairwise(group_offsets(counts))):
            if duplicate_hashes[row].is_valid and start < end:
                is_duplicate = np.isin(
                    hashes[start:end], duplicate_hashes[row].values.to_numpy()
                )
                removed[row] = _merge_window_intervals(
                    np.flatnonzero(is_duplicate), window
                )
                texts[row] = _remove_word_ranges(texts[row], removed[row])
    n_removed = [sum(end - start for start, end in intervals) for intervals in removed]
    return {
        "text": texts,
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": removed,
    }


def _merge_window_intervals(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into intervals. ``starts`` must be ascending."""
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
    return [(int(run[0]), int(run[-1]) + window) for run in runs if len(run)]


def _remove_word_ranges(text: str, intervals: list[tuple[int, int]]) -> str:
    """Remove the given word ranges and their trailing whitespace from ``text``."""
    encoded = text.encode()
    codes = np.frombuffer(b" " + encoded, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(encoded))
    bounds = [
        0,
        *(offsets[word] for interval in intervals for word in interval),
        len(encoded),
    ]
    return b"".join(
        encoded[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    ).decode()

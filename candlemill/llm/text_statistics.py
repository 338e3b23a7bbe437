"""Language-agnostic character, word, repetition and line statistics for text."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.words import Words, group_offsets, group_indices, run_bounds

_CHAR_CLASSES = ("lower", "upper", "digit", "stop", "comma", "symbol")


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute statistics over each full text. All values are 0 for a text with no words."""
    words = Words.of(texts)
    lines = Words.from_lists(pc.split_pattern(texts.fill_null(""), "\n"))

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return np.diff(group_offsets(vocab_values[words.codes])[words.bounds])

    class_counts = _count_char_classes(words.vocabulary)
    lengths = sum(class_counts.values())
    letter_counts = class_counts["lower"] + class_counts["upper"]
    char_counts = {name: sum_per_text(counts) for name, counts in class_counts.items()}
    n_words = words.counts
    n_characters = sum(char_counts.values())

    text_ids = words.owners
    is_bigram = text_ids[1:] == text_ids[:-1]
    left_codes = words.codes[:-1][is_bigram].astype(np.int64)
    right_codes = words.codes[1:][is_bigram]
    bigram_text_ids = text_ids[1:][is_bigram]
    distinct_words, top_word_counts = _distinct_and_mode_counts(
        words.codes, text_ids, len(texts)
    )
    distinct_bigrams, top_bigram_counts = _distinct_and_mode_counts(
        left_codes * len(lengths) + right_codes, bigram_text_ids, len(texts)
    )
    distinct_lines, _ = _distinct_and_mode_counts(lines.codes, lines.owners, len(texts))
    consecutive_repeats = np.bincount(
        bigram_text_ids[left_codes == right_codes], minlength=len(texts)
    )

    return {
        "log_words": np.log1p(n_words),
        "word_length": _safe_divide(n_characters, n_words),
        **{
            f"{name}_share": _safe_divide(count, n_characters)
            for name, count in char_counts.items()
        },
        "letterless_words": _safe_divide(sum_per_text(letter_counts == 0), n_words),
        "short_words": _safe_divide(
            sum_per_text((letter_counts > 0) & (lengths <= 3)), n_words
        ),
        "long_words": _safe_divide(sum_per_text(lengths > 20), n_words),
        "vocabulary_growth": _safe_divide(np.log1p(distinct_words), np.log1p(n_words)),
        "repeated_pairs": _safe_divide(
            np.maximum(n_words - 1, 0) - distinct_bigrams, n_words
        ),
        "top_word_repeats": _safe_divide(np.maximum(top_word_counts - 1, 0), n_words),
        "top_pair_repeats": _safe_divide(np.maximum(top_bigram_counts - 1, 0), n_words),
        "stutter": _safe_divide(consecutive_repeats, n_words),
        "line_words": _safe_divide(n_words, lines.counts),
        "repeated_lines": _safe_divide(lines.counts - distinct_lines, lines.counts),
    }


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, 1)


def _distinct_and_mode_counts(
    values: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct values and the frequency of the mode for each text."""
    bounds = run_bounds(np.sort(text_ids * (int(values.max(initial=0)) + 1) + values))
    run_text_ids = text_ids[bounds[:-1]]
    mode_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(mode_counts, run_text_ids, np.diff(bounds))
    return np.bincount(run_text_ids, minlength=n_texts), mode_counts


def _count_char_classes(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Count the characters of each class in every vocabulary entry."""
    joined = "".join(vocabulary.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    class_lookup = np.bincount(code_points)
    unique_code_points = np.flatnonzero(class_lookup)
    class_lookup[unique_code_points] = [
        _CHAR_CLASSES.index(_classify_char(chr(cp))) for cp in unique_code_points
    ]
    flat_indices = class_lookup[code_points] * len(vocabulary) + group_indices(
        pc.utf8_length(vocabulary).to_numpy()
    )
    counts = np.bincount(flat_indices, minlength=len(_CHAR_CLASSES) * len(vocabulary))
    return dict(zip(_CHAR_CLASSES, counts.reshape(len(_CHAR_CLASSES), len(vocabulary))))


def _classify_char(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "upper" if category == "Lu" else "lower"
    if category[0] == "N":
        return "digit"
    if character in ".?。":
        return "stop"
    return "comma" if character in ",;:，、" else "symbol"

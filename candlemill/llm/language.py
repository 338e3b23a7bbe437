"""Language detection by cross-parsing a text against a reference text for each language.

The text is greedily split into the longest phrases found in a reference. The phrase count times
the logarithm of the reference length estimates their cross-entropy, and the language with the
lowest value is predicted. See Ziv and Merhav, "A Measure of Relative Entropy between Individual
Sequences with Application to Universal Classification" (1993).
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode_outer,
    lit,
    regexp_extract_all,
    row_number,
    sort_array,
)

from candlemill.llm.frames import uniform
from candlemill.llm.suffix_automaton import (
    PADDING,
    CrossParser,
    build_automaton_edges,
    estimate_table_bytes,
)
from candlemill.llm.tasks import Kernel, share, valid_utf8_text, with_computed_columns
from candlemill.llm.words import Words, group_offsets, group_indices
from candlemill.operators.joining import join_lookup
from candlemill.runtime import materialize

UNDETERMINED = "und"

_PASSAGE_CHARS = 256
# Parsing is vectorized over lanes of this many bytes. Phrases cannot cross lane boundaries.
_LANE_BYTES = 256


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton and length of each language's reference text."""

    languages: list[str]
    automata: list[np.ndarray]
    lengths: np.ndarray

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_passages: int = 256, max_bytes: int = 2**29
    ) -> Self:
        """Fit the model on ``doc_id``, ``text`` and ``lang``, ignoring rows with nulls.

        Each language's reference is a sample of up to ``max_passages`` 256-character passages,
        drawn from anywhere in about as many documents. Each passage needs about 64 kB of memory
        per task. Raises ValueError if the model would exceed ``max_bytes``.
        """
        rows = labelled.select("doc_id", "text", "lang").dropna(subset="lang")
        language_counts = materialize(rows.groupBy("lang").count())
        is_sampled = uniform("doc_id") * col("count") < max_passages
        sampled_docs = join_lookup(rows, language_counts, ["lang"]).filter(is_sampled)
        passages = regexp_extract_all(
            valid_utf8_text(), lit(f"(?s).{{1,{_PASSAGE_CHARS}}}+"), 0
        )
        sampling_window = Window.partitionBy("lang").orderBy(uniform("passage"))
        reference_texts = (
            sampled_docs.select("lang", explode_outer(passages).alias("passage"))
            .filter(col("passage").rlike(r"\pL"))
            .distinct()
            .withColumn("place", row_number().over(sampling_window))
            .filter(col("place") <= max_passages)
            .groupBy("lang")
            .agg(array_join(sort_array(collect_list("passage")), " "))
        )

        languages, automata, lengths = [], [], []
        for language, text in reference_texts.orderBy("lang").toLocalIterator():
            (reference,) = _normalize_letters(pa.array([text]))
            languages.append(language)
            automata.append(build_automaton_edges(reference))
            lengths.append(len(reference))
            max_bytes -= estimate_table_bytes(automata[-1])
            if max_bytes < 0:
                raise ValueError(
                    "The model is too large: take fewer passages or allow more bytes."
                )
        return cls(languages, automata, np.array(lengths))


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text``, and a confidence ``score`` from 0 to 1.

    Detection is case-insensitive and uses only letters. The score is a softmax probability in which
    each extra phrase makes a language e times less likely. Ties are broken by language name. All
    rows are returned and scored independently. The result is ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages. Existing columns with the same names
    are overwritten.
    """
    broadcast_model = share(documents, model)

    def make_kernel() -> Kernel:
        return partial(
            _detect_languages,
            broadcast_model.value,
            list(map(CrossParser, broadcast_model.value.automata)),
        )

    return with_computed_columns(
        documents, make_kernel, "lang_pred string, score double"
    )


def _normalize_letters(texts: pa.Array) -> np.ndarray:
    """Normalize each text to lowercase letter runs separated by single spaces, as UTF-8 bytes."""
    words = Words.of(texts)
    letters_only = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", " "
    )
    normalized_vocabulary = pc.ascii_trim_whitespace(letters_only)
    is_nonempty = pc.binary_length(normalized_vocabulary).to_numpy()[words.codes] > 0
    tokens = normalized_vocabulary.take(words.codes[is_nonempty])
    token_lists = pa.ListArray.from_arrays(
        group_offsets(is_nonempty)[words.bounds], tokens
    )
    return (
        pc.binary_join(token_lists, " ")
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )


def _detect_languages(
    model: LanguageModel, parsers: list[CrossParser], rows: pa.StructArray
) -> dict[str, object]:
    if not parsers:
        return {"lang_pred": [UNDETERMINED] * len(rows), "score": np.zeros(len(rows))}
    texts = _normalize_letters(rows.field("text"))
    lane_counts = [-(-len(text) // _LANE_BYTES) for text in texts]
    padded = (
        text.ljust(n * _LANE_BYTES, bytes([PADDING]))
        for text, n in zip(texts, lane_counts)
    )
    lanes = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, _LANE_BYTES).T.copy()
    phrase_counts = [
        np.bincount(group_indices(lane_counts), parser.phrases(lanes), len(rows))
        for parser in parsers
    ]

    phrase_costs = np.log1p(model.lengths)
    costs = np.column_stack(phrase_counts) * phrase_costs / phrase_costs.mean()
    score = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
    has_letter = np.asarray(
        pc.match_substring_regex(rows.field("text"), r"\pL").fill_null(False)
    )
    predicted_indices = np.where(has_letter, costs.argmin(axis=1), len(parsers))
    labels = pa.array([*model.languages, UNDETERMINED])
    return {"lang_pred": labels.take(predicted_indices), "score": score * has_letter}

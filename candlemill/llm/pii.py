"""PII detection and redaction for e-mail addresses, IP addresses, card numbers and phone numbers.

Candidate generators produce overlapping spans. Candidates that pass strict format validation are
always accepted, and boosted trees classify the rest by format and context. Everything, including
tree inference, is one projection of built-in functions, with no shuffle and no Python on executors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    exists,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from candlemill.llm.array_columns import let, exclusive_scan
from candlemill.llm.boosted_trees import BoostedTrees
from candlemill.llm.frames import bounded_sample, uniform
from candlemill.llm.pii_candidates import KINDS, find_candidates
from candlemill.llm.pii_examples import generate_annotated_examples

_CALIBRATION_FRACTION = 0.3
_THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class PiiModel:
    """Calibrated boosted trees with a probability threshold for each kind of PII."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def default(cls, spark: SparkSession) -> Self:
        """Fit a model on the built-in example sentences."""
        return cls.fit(generate_annotated_examples(spark))

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        min_precision: float = 0.98,
        max_examples: int = 50_000,
    ) -> Self:
        """Fit on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

        At most ``max_examples`` candidates are collected to the driver. Candidates from 30% of the
        texts are held out to calibrate the probabilities and select, for each kind, the lowest
        threshold that reaches ``min_precision``. Raises ValueError if there are no candidates.
        """

        def matches_candidate(span: Column) -> Column:
            field_matches = (
                span[name] == col("candidate")[name]
                for name in ("kind", "start", "end")
            )
            return least(*field_matches)

        with_candidates = annotated.select(
            "text", "spans", find_candidates(col("text")).alias("found")
        )
        ambiguous_candidates = F.filter("found", lambda candidate: ~candidate["base"])
        examples = with_candidates.withColumn(
            "candidate", explode_outer(ambiguous_candidates)
        ).select(
            uniform("text").alias("draw"),
            "candidate.kind",
            "candidate.features",
            coalesce(exists("spans", matches_candidate), lit(False)).alias("label"),
        )
        sample = bounded_sample(examples.dropna(subset="kind"), max_examples).collect()
        if not sample:
            raise ValueError(
                "The annotated texts have no candidate spans to learn from."
            )
        draws, kinds, features, labels = map(np.array, zip(*sample))

        is_holdout = draws < _CALIBRATION_FRACTION
        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
        trees = trees.calibrated(features[is_holdout], labels[is_holdout])
        scores = trees.probabilities(features)

        def select_threshold(kind: str) -> float:
            for threshold in _THRESHOLDS:
                selected_labels = labels[
                    is_holdout & (kinds == kind) & (scores >= threshold)
                ]
                if selected_labels.sum() >= min_precision * len(selected_labels):
                    return threshold
            return 1.0

        return cls(trees, {kind: select_threshold(kind) for kind in KINDS})


def with_pii_spans(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` column with the PII detected in ``text``, sorted by start and then kind.

    Each span has a ``kind``, ``start`` and ``end`` (0-based code point offsets, end exclusive), a
    ``base`` flag and a ``score``. Base spans score 1, are always included and may overlap. Other
    spans are included if their score meets the threshold and they are not nested in another span.

    All rows are returned and processed independently. Null and empty texts have no spans. An
    existing ``spans`` column is overwritten.
    """
    score_sql = model.trees.probability_sql(lambda index: f"found.features[{index}]")
    fields = f"found.kind, found.start, found.end, found.base, if(found.base, 1, {score_sql}) AS score"
    scored_spans = expr(f"transform(spans, found -> struct({fields}))")
    thresholds = create_map(
        *(lit(item) for pair in model.thresholds.items() for item in pair)
    )
    accepted_spans = F.filter(
        scored_spans, lambda span: span["score"] >= thresholds[span["kind"]]
    )
    with_candidates = documents.withColumn("spans", find_candidates(col("text")))
    return with_candidates.withColumn(
        "spans", _sort_spans_by_position(_drop_nested_spans(accepted_spans))
    )


def redact(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. All rows are returned, null
    texts stay null, and all other columns are unchanged.
    """
    rows = with_pii_spans(documents.select("text", struct("*").alias("row")), model)
    text, spans = col("text"), col("spans")
    edited = let(redaction_edits(spans), lambda edits: _apply_text_edits(text, edits))
    redacted = when(size(spans) > 0, edited).otherwise(text)
    return rows.select(col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def redaction_edits(spans: Column) -> Column:
    """Convert spans to the edits (``start``, ``end``, ``replacement``) that ``redact`` applies."""

    def build_edit(span: Column, prev_max_end: Column) -> Column:
        placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
        return struct(
            greatest(span["start"], prev_max_end).alias("start"),
            greatest(span["end"], prev_max_end).alias("end"),
            when(span["start"] >= prev_max_end, placeholder)
            .otherwise("")
            .alias("replacement"),
        )

    return zip_with(spans, _preceding_max_ends(spans), build_edit)


def _sort_spans_by(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    keyed = transform(spans, lambda span: struct(*key_fn(span), span.alias("span")))
    return sort_array(keyed)["span"]


def _sort_spans_by_position(spans: Column) -> Column:
    kinds = lit(list(KINDS))
    return _sort_spans_by(
        spans, lambda span: [span["start"], array_position(kinds, span["kind"])]
    )


def _preceding_max_ends(spans: Column) -> Column:
    """Return, for each span, the maximum end offset of the preceding spans."""
    return exclusive_scan(spans["end"], lambda a, b: greatest(a, b))


def _drop_nested_spans(spans: Column) -> Column:
    def null_if_redundant(span: Column, prev_max_end: Column) -> Column:
        return when(span["base"] | (span["end"] > prev_max_end), span)

    sorted_spans = _sort_spans_by(
        spans, lambda span: [span["start"], -span["end"], ~span["base"]]
    )
    return let(
        sorted_spans,
        lambda s: array_compact(zip_with(s, _preceding_max_ends(s), null_if_redundant)),
    )


def _apply_text_edits(text: Column, edits: Column) -> Column:
    """Apply ``edits`` to ``text``, chunking it because ``substring`` scans from a string's start."""

    def assemble_text(chunks: Column) -> Column:
        def build_segment(edit: Column, index: Column) -> Column:
            prev_end = coalesce(get(edits, index - 1)["end"], lit(0))
            first_chunk = (prev_end / _CHUNK_CHARS).cast("int")
            gap_length = edit["start"] - prev_end
            gap_chunks = F.slice(
                chunks, first_chunk + 1, (gap_length / _CHUNK_CHARS).cast("int") + 2
            )
            gap = substring(
                array_join(gap_chunks, ""), prev_end % _CHUNK_CHARS + 1, gap_length
            )
            return concat(gap, edit["replacement"])

        return array_join(transform(edits, build_segment), "")

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return concat(
        let(chunks, assemble_text), substr(text, element_at(edits, -1)["end"] + 1)
    )

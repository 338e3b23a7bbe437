"""Test incremental token counts against a full re-encode with the tokenizers library."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from candlemill.llm.bpe import BpeTokenizer
from candlemill.llm.token_counts import (
    apply_edits,
    count_rows,
    edit_rows,
    with_token_counts,
)
from candlemill.llm.vocabularies import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_prose,
)

EDITS_SCHEMA = "array<struct<start: int, end: int, replacement: string>>"
FRAGMENTS = [
    "word",
    " it",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\xa0",
    ".",
    ",",
    "42",
    "é",
    "́",
    "😀",
    "語。",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    path = get_tokenizer_path(request.param)
    reference_tokenizer = Tokenizer.from_file(str(path))

    def count_reference_tokens(text):
        return len(reference_tokenizer.encode(text or "", add_special_tokens=False))

    return BpeTokenizer(path), count_reference_tokens


def test_counts_remain_exact_after_repeated_edits(both):
    tokenizer, count_reference_tokens = both
    for seed in range(30):
        rng = random.Random(seed)
        text = "".join(rng.choices(FRAGMENTS, k=40 * seed))
        state = count_rows(tokenizer, pa.array([{"text": text}]))
        for _ in range(15):
            offsets = sorted(rng.choices(range(len(text) + 1), k=6))
            edits = [
                {
                    "start": start,
                    "end": min(end, start + rng.choice([0, 1, 3, 600])),
                    "replacement": "".join(
                        rng.choices(FRAGMENTS, k=rng.choice([0, 1, 2, 200]))
                    ),
                }
                for start, end in zip(offsets[::2], offsets[1::2])
            ]
            row = {"text": text, "token_tree": state["token_tree"][0], "edits": edits}
            state = edit_rows(tokenizer, pa.array([row]))
            for edit in reversed(edits):
                text = text[: edit["start"]] + edit["replacement"] + text[edit["end"] :]
            assert (state["text"], state["n_tokens"]) == (
                [text],
                [count_reference_tokens(text)],
            )


def test_persisted_token_tree_limits_reencoding_to_edited_segments(
    spark, both, tmp_path
):
    tokenizer, count_reference_tokens = both
    text = generate_prose(0, 100_000)
    with_token_counts(make_documents_df(spark, [text]), tokenizer).write.parquet(
        str(tmp_path / "t")
    )
    edits = expr(f"CAST(array((300000, 300004, ' fresh words ')) AS {EDITS_SCHEMA})")
    stored_df = spark.read.parquet(str(tmp_path / "t")).withColumn("edits", edits)
    row = apply_edits(stored_df, tokenizer).first()
    assert row.n_tokens == count_reference_tokens(
        f"{text[:300_000]} fresh words {text[300_004:]}"
    )
    assert row.n_reencoded < 600


def test_edge_case_inputs_duplicate_rows_and_conflicting_columns(spark, both):
    tokenizer, count_reference_tokens = both
    cases = [
        ("abcdef", [(4, 99, "Z"), (-5, 1, None)], "bcdZ"),
        ("abcdef", [(1, 4, "X"), (2, 5, "Y"), (None, 1, "no"), None], "aXYf"),
        ("abcdef", [(3, 1, "-"), (3, 1, "+")], "abc-+def"),
        (None, [(0, 0, "new")], "new"),
        *((text, None, text) for text in EDGE_CASE_TEXTS * 2),
    ]
    df = spark.createDataFrame(
        cases, f"text string, edits {EDITS_SCHEMA}, wanted string"
    )
    counts_df = with_token_counts(df.withColumn("n_tokens", lit("mine")), tokenizer)
    actual = [
        (row.text, row.n_tokens) for row in apply_edits(counts_df, tokenizer).collect()
    ]
    assert actual == [
        (expected, count_reference_tokens(expected)) for _, _, expected in cases
    ]
    assert (
        collect_sorted(with_token_counts(make_documents_df(spark, []), tokenizer)) == []
    )

"""Test passage deduplication against a brute-force dictionary of all sliding windows."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from candlemill.llm.substrings import remove_duplicate_passages
from tests.llm.brute_force import remove_duplicate_substrings, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_prose,
    make_partitioned_documents_df,
)


def assert_matches_brute_force(spark, rows, window):
    result = collect_sorted(
        remove_duplicate_passages(make_partitioned_documents_df(spark, rows), window)
    )
    actual = Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            tuple(split_words(row["text"])),
        )
        for row in result
    )
    assert actual == Counter(remove_duplicate_substrings(rows, window))


def test_merges_overlapping_and_adjacent_windows_and_preserves_other_whitespace(spark):
    texts = ["a b c d - x y z", "start\na b c d x y z\tend  a b c", "a b", "A b c"]
    rows = collect_sorted(remove_duplicate_passages(make_documents_df(spark, texts), 3))
    assert [row["text"] for row in rows] == [texts[0], "start\nend  ", "a b", "A b c"]
    assert rows[1]["removed"] == [{"start": 1, "end": 8}, {"start": 9, "end": 12}]


@pytest.mark.parametrize("window", [1, 7])
def test_edge_case_rows_and_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(150)]
    rows = [
        (rng.randrange(-(2**63), 2**63), text) for text in texts + EDGE_CASE_TEXTS * 2
    ]
    rows += [rows[3], (rows[4][0], texts[9]), (None, texts[5]), (None, None)]
    assert_matches_brute_force(spark, rows, window)


def test_long_texts_and_high_frequency_passage(spark):
    passage = generate_prose(0, 60)
    long_text = generate_prose(1, 100_000)
    texts = [
        f"{generate_prose(seed, 30)} {passage} {generate_prose(-seed, 30)}"
        for seed in range(2, 700)
    ]
    texts += [long_text, long_text[1000:], "echo " * 5000, "echo " * 50, "echo " * 49]
    assert_matches_brute_force(spark, list(enumerate(texts)), 50)


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    extra_columns = {
        name: lit("mine") for name in ("removed", "n_words", "word", "bits", "hashes")
    }
    documents_df = make_documents_df(spark, ["a b", "a b"]).withColumns(extra_columns)
    row = collect_sorted(remove_duplicate_passages(documents_df, 2))[1]
    assert (row["text"], row["n_words"], row["word"], row["bits"]) == (
        "",
        2,
        "mine",
        "mine",
    )


def test_empty_input(spark):
    assert remove_duplicate_passages(make_documents_df(spark, [])).collect() == []

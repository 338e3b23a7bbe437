"""Test cross-parsing against substring search, and language detection on unseen sentences."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from candlemill.llm.language import LanguageModel, with_language
from candlemill.llm.suffix_automaton import PADDING, CrossParser, build_automaton_edges
from tests.llm.corpus import make_documents_df, collect_sorted

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic test data.
REFERENCE_TEXTS = {
    "de": "Der Hund schläft unter dem Tisch, während die Kinder draußen spielen und nicht essen.",
    "el": "Ο σκύλος κοιμάται κάτω από το τραπέζι, ενώ τα παιδιά παίζουν έξω.",
    "en": "The dog sleeps under the table while the children play outside with their friends.",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (doc_id, text, lang)
        for doc_id, (lang, text) in enumerate(REFERENCE_TEXTS.items())
    ]
    invalid_rows = [(7, None, "xx"), (8, "123", "yy"), (9, "unlabelled", None)]
    return spark.createDataFrame(rows * 2 + invalid_rows, LABELLED_SCHEMA)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=30))
def test_phrase_count_matches_greedy_substring_search(reference, text):
    expected_count, phrase = 0, "?"
    for letter in text:
        phrase += letter
        if phrase not in reference:
            expected_count = expected_count + 1
            phrase = letter
    padded_bytes = np.frombuffer(text.encode().ljust(32, bytes([PADDING])), np.uint8)
    assert CrossParser(build_automaton_edges(reference.encode())).phrases(
        padded_bytes[:, None]
    ) == [expected_count]


def test_classifies_unseen_edge_case_long_and_duplicate_texts(spark, labelled):
    english = "Their friends are with the other children. "
    german = "DIE HUNDE SPIELEN NICHT! "
    cases = {
        english: "en",
        german: "de",
        "Τα παιδιά": "el",
        english * 9000 + german * 40_000: "de",
    }
    cases |= dict.fromkeys([None, "", " \n", "12 + 3 😀", "́"], "und")
    documents_df = make_documents_df(spark, cases).withColumn("score", lit("mine"))
    rows = collect_sorted(
        with_language(documents_df.union(documents_df), LanguageModel.fit(labelled))
    )
    assert rows[::2] == rows[1::2]
    assert [row["lang_pred"] for row in rows[::2]] == list(cases.values())
    assert [round(row["score"]) for row in rows[::2]] == [
        lang != "und" for lang in cases.values()
    ]


def test_breaks_language_ties_alphabetically(spark):
    tied_df = spark.createDataFrame(
        [(0, "same", "b"), (1, "same", "a")], LABELLED_SCHEMA
    )
    row = with_language(
        make_documents_df(spark, ["same"]), LanguageModel.fit(tied_df)
    ).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_rejects_model_exceeding_memory_limit(labelled):
    with pytest.raises(ValueError, match="too large"):
        LanguageModel.fit(labelled, max_bytes=1000)


def test_empty_tables(spark):
    model = LanguageModel.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        with_language(make_documents_df(spark, ["words"]), model).first().lang_pred
        == "und"
    )
    assert with_language(make_documents_df(spark, []), model).collect() == []

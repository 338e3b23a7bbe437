"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from candlemill.llm.boosted_trees import BoostedTrees
from candlemill.llm.pii import PiiModel, redact, with_pii_spans
from candlemill.llm.pii_candidates import find_candidates
from candlemill.llm.pii_examples import generate_annotated_examples
from tests.llm.brute_force import find_base_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_prose,
)


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.default(spark)


def spans_to_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        ".",
        "b.c",
        "+",
        "+1",
        " ",
        "-",
        "(",
        "1",
        "25",
        "256",
        "007",
        "😀",
        "\x00",
    ]
    fragments += ["4111 1111 1111 1111", "1.2.3.4", "x@y.zz", "5550123", "_", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += EDGE_CASE_TEXTS
    for row in collect_sorted(with_pii_spans(make_documents_df(spark, texts), model)):
        assert spans_to_tuples(
            span for span in row["spans"] if span["base"]
        ) == find_base_spans(row["text"])


def test_model_detects_additional_pii_from_format_or_context(spark, model):
    cases = {
        "Write to jo.doe [at] example [dot] org today.": "Write to <EMAIL> today.",
        "Hello zoë@example.org!": "Hello <EMAIL>!",
        "Ring (415) 555-0132 after six.": "Ring <PHONE> after six.",
        "My phone is 4155550132.": "My phone is <PHONE>.",
        "Paid by credit card 4111111111111112 there.": "Paid by credit card <CARD> there.",
        "Use 4111 1111 1111 1111 09/27 please.": "Use <CARD> 09/27 please.",
        "Seen from 2001:db8::8a2e:370:7334 twice.": "Seen from <IP> twice.",
        "😀 +1 (415) 555-0132, 192.0.2.7@example.com": "😀 <PHONE>, <EMAIL>",
    }
    non_pii_texts = [
        "Your order 4111111111111112 has shipped.",
        "It was 2024-05-17 at 12:30:45, or 1715949045 in seconds.",
        "ISBN 9780306406157, invoice 415-555-0132, tea @ 12.50 and 12 345 678 people.",
        'token = "04dbebab91ab856873344556af9ac699e1188f96"',
        generate_prose(0, 500),
    ]
    redacted = collect_sorted(
        redact(make_documents_df(spark, [*cases, *non_pii_texts]), model)
    )
    assert [row["text"] for row in redacted] == [*cases.values(), *non_pii_texts]


def test_finds_candidates_for_all_obfuscated_email_variants(spark):
    at_variants = [" at ", " At ", " [At] ", "(aT)", " {AT} "]
    dot_variants = [".", " Dot ", " [dot] ", "(Dot)", " {DOT} ", "[.]", " (.) "]
    texts = [f"jane{at}example{dot}com" for at in at_variants for dot in dot_variants]
    rows = collect_sorted(
        make_documents_df(spark, texts).withColumn(
            "found", find_candidates(col("text"))
        )
    )
    assert sum(len(row["found"]) for row in rows) == len(texts)
    assert [spans_to_tuples(row["found"]) for row in rows] == [
        [("email", 0, len(text))] for text in texts
    ]


def test_redacts_obfuscated_emails_but_not_website_mentions(spark, model):
    emails = [
        "jane at example [dot] com",
        "Jane [At] example.com",
        "Jane At example Dot com",
    ]
    emails += ["jane at example[.]com", "jane at example (Dot) org"]
    non_pii_texts = [
        "The manual is hosted at example.com now.",
        "Look at notes.txt first.",
    ]
    non_pii_texts += [
        "It is available at www.example.com today.",
        "We met at 10.30 sharp.",
    ]
    non_pii_texts += ["Read the documentation at docs.python.example.org first."]
    texts = [f"Ask {email} today." for email in emails] + non_pii_texts
    redacted = collect_sorted(redact(make_documents_df(spark, texts), model))
    assert [row["text"] for row in redacted] == ["Ask <EMAIL> today."] * len(
        emails
    ) + non_pii_texts


def test_ip_address_after_at_is_not_classified_as_email(spark, model):
    redacted_df = redact(
        make_documents_df(spark, ["It is listening at 198.51.100.124 now."]), model
    )
    assert redacted_df.first()["text"] == "It is listening at <IP> now."


def test_precision_and_recall_on_unseen_sentences(spark, model):
    holdout_df = (
        generate_annotated_examples(spark, 6000)
        .offset(4000)
        .withColumnRenamed("spans", "wanted")
    )
    rows = list(enumerate(with_pii_spans(holdout_df, model).collect()))
    predicted = {(i, span) for i, row in rows for span in spans_to_tuples(row.spans)}
    expected = {(i, span) for i, row in rows for span in spans_to_tuples(row.wanted)}
    model_spans = {
        (i, span[:3]) for i, row in rows for span in row.spans if not span.base
    }
    assert len(predicted & expected) > 0.96 * len(expected)
    assert len(model_spans & expected) > 0.98 * len(model_spans) > 500


def test_boosted_tree_scores_match_in_sql_and_numpy(spark):
    features = np.random.default_rng(0).integers(0, 20, (600, 3))
    labels = (features[:, 0] > 9) ^ (features[:, 1] > 4)
    trees = BoostedTrees.fit(features[:400], labels[:400]).calibrated(
        features[400:], labels[400:]
    )
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "x array<int>"
    )
    scores = np.ravel(
        features_df.selectExpr(trees.probability_sql("x[{}]".format)).collect()
    )
    np.testing.assert_allclose(scores, trees.probabilities(features), atol=1e-12)
    assert ((scores > 0.5) == labels).all()


def test_handles_long_repetitive_texts_and_many_spans(spark, model):
    repetitive_texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + "(" * 300_000,
    ]
    texts = [
        *repetitive_texts,
        "a@" + "b." * 100_000 + "c",
        "😀é a@example.org" * 20_000,
    ]
    redacted = [
        row["text"]
        for row in collect_sorted(redact(make_documents_df(spark, texts), model))
    ]
    assert redacted == [*repetitive_texts, "<EMAIL>", "😀é <EMAIL>" * 20_000]


def test_preserves_edge_case_rows_duplicates_and_colliding_columns(spark, model):
    colliding_columns = {
        name: lit("mine") for name in ("spans", "row", "found", "total")
    }
    documents_df = make_documents_df(spark, EDGE_CASE_TEXTS).withColumns(
        colliding_columns
    )
    documents_df = documents_df.union(documents_df)
    assert collect_sorted(redact(documents_df, model)) == collect_sorted(documents_df)
    assert not any(
        row["spans"] for row in collect_sorted(with_pii_spans(documents_df, model))
    )
    assert redact(make_documents_df(spark, []), model).collect() == []


def test_redaction_plan_has_no_python_udfs_or_shuffles(spark, model, capsys):
    redact(spark.range(5).selectExpr("string(id) AS text"), model).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)

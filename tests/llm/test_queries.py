"""Test the built-in text queries on full sample tables against brute force and held-out labels."""

import json
import os
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from candlemill import definitions
from candlemill.llm import queries
from candlemill.llm.pii import PiiModel, redact
from candlemill.llm.pii_candidates import KINDS
from candlemill.llm.tables import read_documents
from candlemill.llm.vocabularies import get_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.brute_force import find_base_spans, compute_recall
from tests.llm.corpus import replace_words, collect_sorted, generate_prose


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / os.environ.get("TEST_CORPUS", "sf0.01"))


@pytest.fixture(scope="module")
def documents(folder):
    return read(folder, "documents", "doc_id")


def read(folder, table_name, sort_key):
    return pq.read_table(f"{folder}/{table_name}.parquet").sort_by(sort_key).to_pylist()


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def values(df):
    return [tuple(row.values()) for row in collect_sorted(df)]


def test_personal_data(spark, folder, documents):
    actual = collect_sorted(queries.personal_data(spark, folder))
    for row, document in zip(actual, documents, strict=True):
        spans = [":".join(map(str, span)) for span in find_base_spans(document["text"])]
        assert row["base_sha256"] == sha256_hex(",".join(spans))
        assert [span for span in row["spans"].split(",") if span in spans] == spans
        for kind in KINDS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_redaction_token_counts(spark, folder, documents):
    reference_tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path("byte_bpe_50k.json"))
    )
    redacted = collect_sorted(
        redact(read_documents(spark, folder), PiiModel.default(spark))
    )
    actual = collect_sorted(queries.redaction_token_counts(spark, folder))
    for column, rows in {"n_tokens": documents, "n_tokens_redacted": redacted}.items():
        texts = [row["text"] or "" for row in rows]
        encoded = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [row[column] for row in actual] == list(map(len, encoded))


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.near_duplicate_groups]
)
def test_query_matches_sql_definition(spark, folder, query):
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{folder}/documents.parquet"))
    expected = connection.sql(definitions.text_of(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, folder), expected)


def test_quality_scores(spark, folder):
    rows = {
        row["doc_id"]: row
        for row in collect_sorted(queries.quality_scores(spark, folder))
    }
    assert all(
        row["held_out"] == (crc32(str(key).encode()) % 4 == 2)
        for key, row in rows.items()
    )
    labels = (
        label
        for label in read(folder, "labels", "doc_id")
        if rows[label["doc_id"]]["held_out"]
    )
    assert (
        np.mean(
            [rows[label["doc_id"]]["predicted"] == label["quality"] for label in labels]
        )
        > 0.96
    )


def test_url_verdicts(spark, folder):
    site_verdicts = {
        rule.name: rule.verdict for rule in queries.URL_RULES if rule.is_site
    }
    actual = collect_sorted(queries.url_verdicts(spark, folder), "page_id")
    for row, page in zip(actual, read(folder, "pages", "page_id"), strict=True):
        assert row["host"] + row["path"] in (page["url"] or "")
        matches = (
            name
            for name in site_verdicts
            if f".{name}" in f".{row['host']}{row['path']}"
        )
        assert row["rule"] == max(matches, key=len, default=None)
        assert row["verdict"] == site_verdicts.get(
            row["rule"], "block" if row["pattern"] else "allow"
        )


def test_document_languages(spark, folder, documents):
    pairs = zip(
        collect_sorted(queries.document_languages(spark, folder)),
        documents,
        strict=True,
    )
    held_out = (
        (row, doc)
        for row, doc in pairs
        if row["held_out"] and doc["text"] and doc["lang"]
    )
    assert np.mean([row["lang_pred"] == doc["lang"] for row, doc in held_out]) > 0.95


def test_nearest_vectors(spark, folder):
    rows = read(folder, "embeddings", "vec_id")
    assert [row["vec_id"] for row in rows] == list(range(len(rows)))
    dimension = max(len(row["embedding"] or []) for row in rows)
    vectors = np.array([row["embedding"] or [np.inf] * dimension for row in rows])
    query_ids = [row["vec_id"] for row in rows[::100] if row["embedding"]]
    assert (
        compute_recall(
            queries.nearest_vectors(spark, folder).collect(), vectors, query_ids
        )
        >= 0.97
    )


def test_benchmark_leaks(spark, folder, documents):
    items = [item["text"] for item in read(folder, "benchmark", "item_id")]
    results = collect_sorted(queries.benchmark_leaks(spark, folder))
    contaminated = np.array([row["contaminated"] for row in results])
    verbatim = np.array(
        [any(item in (row["text"] or "") for item in items) for row in documents]
    )
    assert contaminated[verbatim].all()
    assert contaminated[~verbatim].mean() < 0.01


def test_benchmark_leaks_lists_all_leaked_items_per_document(spark, tmp_path):
    items = [generate_prose(seed, 40) for seed in range(3)]
    texts = [
        f"{items[2]} {generate_prose(3, 90)} {replace_words(items[0], 5, 0)}",
        generate_prose(4, 200),
        None,
    ]
    pq.write_table(
        pa.table({"item_id": [0, 1, 2], "text": items}), tmp_path / "benchmark.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": [0, 1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    contaminated_row, *clean_rows = collect_sorted(
        queries.benchmark_leaks(spark, str(tmp_path))
    )
    reworded_leak, verbatim_leak = json.loads(contaminated_row["leaks"])
    assert (reworded_leak["item_id"], reworded_leak["lcs_share"]) == (0, 35 / 40)
    assert reworded_leak.keys() == verbatim_leak.keys()
    assert verbatim_leak.items() <= contaminated_row.items()
    assert (contaminated_row["item_id"], contaminated_row["n_items"]) == (2, 2)
    assert [row["leaks"] for row in clean_rows] == ["[]", "[]"]


def test_token_round_trip(spark, folder, documents):
    reference_tokenizer = Tokenizer.from_file(
        str(get_tokenizer_path("word_bpe_49k.json"))
    )
    actual = values(queries.token_round_trip(spark, folder))
    for row, document in zip(actual, documents, strict=True):
        ids = reference_tokenizer.encode(
            document["text"] or "", add_special_tokens=False
        ).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        assert row[1:] == (
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(decoded),
        )

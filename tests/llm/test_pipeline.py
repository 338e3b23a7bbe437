"""Test the corpus pipeline end to end on synthetic data with one case for each stage."""

import pytest
from tokenizers import Tokenizer

from candlemill.llm.vocabularies import get_tokenizer_path
from corpus_pipeline import STAGES, run
from tests.llm.corpus import replace_words, collect_sorted, generate_prose

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, score string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


def write_corpus(spark, corpus_dir, **tables):
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema)
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    benchmark_item = generate_prose(999, 40)
    texts = {seed: generate_prose(seed, 200 + seed) for seed in range(40)}
    texts |= {
        seed: generate_prose(seed, 170 + seed).replace(" ", "### ")
        for seed in range(40, 60)
    }
    texts |= {60: None, 61: "", 62: texts[0], 63: replace_words(texts[1], 2, 0)}
    texts |= {64: f"{generate_prose(64, 200)} {benchmark_item}"}
    texts |= {
        65: f"{generate_prose(65, 200)} made.up@example.org",
        66: generate_prose(66, 30_000),
    }
    documents = [
        (doc_id, text, None, None, None, "mine") for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(10, 55)]
    tables = {
        "documents": documents + documents[5:7],
        "labels": labels,
        "benchmark": [(0, benchmark_item)],
    }
    monkeypatch.setattr(
        "corpus_pipeline.fresh_folder", lambda *_: str(tmp_path / "stages")
    )

    tokenized_rows = collect_sorted(run(spark, write_corpus(spark, tmp_path, **tables)))

    *stage_outputs, _ = (
        collect_sorted(spark.read.parquet(f"{tmp_path}/stages/{name}"))
        for name, _ in STAGES
    )
    assert all(
        list(rows[0]) == SCHEMAS["documents"].split()[::2] for rows in stage_outputs
    )
    clean_ids = list(range(40))
    assert [[row["doc_id"] for row in rows] for rows in stage_outputs] == [
        sorted([*clean_ids, 5, 6, 62, 63, 64, 65, 66]),
        [*clean_ids, 64, 65, 66],
        [*clean_ids, 65, 66],
        [*clean_ids, 65, 66],
    ]
    redacted = stage_outputs[-1]
    assert redacted[40]["text"] == f"{generate_prose(65, 200)} <EMAIL>"
    reference = Tokenizer.from_file(str(get_tokenizer_path("word_bpe_49k.json")))
    for row, document in zip(tokenized_rows, redacted, strict=True):
        assert document["n_chars"] == len(document["text"])
        assert (
            row["token_ids"]
            == reference.encode(document["text"], add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", dict(STAGES))
def test_each_stage_handles_all_null_rows(spark, tmp_path, name):
    documents_df = spark.createDataFrame([(None,) * 6] * 2, SCHEMAS["documents"])
    corpus_dir = write_corpus(
        spark, tmp_path, labels=[(None, None)], benchmark=[(0, generate_prose(0, 30))]
    )
    assert len(dict(STAGES)[name](spark, documents_df, corpus_dir).collect()) == (
        0 if name == "quality" else 2
    )


def test_empty_tables(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path)).collect() == []

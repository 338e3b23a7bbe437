"""Test streaming BPE against whole-sequence merging and the tokenizers library."""

import json
import pickle
import random
from itertools import count, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from candlemill.llm.bpe import BpeTokenizer, with_decoded_text, with_tokens
from candlemill.llm.transducers import MergeTransducer
from candlemill.llm.vocabularies import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_prose,
)

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "</w>",
    "'s",
    "'LL",
    " ",
    "\n",
    ".",
    "Σ",
    "́",
    "7",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = get_tokenizer_path(request.param)
    return BpeTokenizer(path), Tokenizer.from_file(str(path))


def apply_merges_sequentially(symbols, merges):
    for left, right, merged in merges:
        tokens = []
        for symbol in symbols:
            if tokens and (tokens[-1], symbol) == (left, right):
                tokens[-1] = merged
            else:
                tokens.append(symbol)
        symbols = tokens
    return symbols


def test_lookahead_is_sufficient_for_random_merge_lists():
    for seed in range(400):
        rng, pair_to_token = random.Random(seed), {}
        for _ in range(rng.randrange(14)):
            vocab_size = 3 + len(pair_to_token)
            pair = tuple(min(rng.choices(range(vocab_size), k=2)) for _ in range(2))
            pair_to_token.setdefault(pair, vocab_size)
        merges = [(*pair, merged) for pair, merged in pair_to_token.items()]
        symbols = rng.choices(range(3), [4, 3, 1], k=400)
        streamed_tokens = list(MergeTransducer(merges).transduce(symbols))
        assert streamed_tokens == apply_merges_sequentially(symbols, merges)


def test_lookahead_equals_merge_chain_length():
    merges = [(symbol, symbol + 1, 100 + symbol) for symbol in reversed(range(10))]
    transducer = MergeTransducer(merges)
    assert transducer.lookahead == 10
    assert next(transducer.transduce(range(10))) == 100
    assert next(transducer.transduce(range(11))) == 0


def test_emits_tokens_lazily_from_unbounded_input():
    transducer = MergeTransducer([(0, 0, 1), (1, 1, 2)])
    read_counter = count()
    assert list(islice(transducer.transduce(0 for _ in read_counter), 100)) == [2] * 100
    assert next(read_counter) <= 400 + transducer.window


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="lookahead"):
        MergeTransducer([(2, 0, 3), (0, 1, 2)])


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text(max_size=5) | st.sampled_from(FRAGMENTS), max_size=12).map("".join)
)
def test_encode_and_decode_match_reference_tokenizer(both, text):
    tokenizer, reference = both
    ids = tokenizer.encode(pa.array([text]))
    expected = reference.encode(text, add_special_tokens=False).ids
    assert ids.to_pylist() == [expected]
    assert tokenizer.decode(ids) == [
        reference.decode(expected, skip_special_tokens=False)
    ]


def test_decoder_buffers_multibyte_characters_split_across_tokens(both):
    tokenizer, text = both[0], "naïve 𠜎 龘 text"
    decoder = tokenizer.decoder(readable=True)
    chunks = [
        decoder.feed([token]) for token in tokenizer.encode(pa.array([text]))[0].as_py()
    ]
    assert "".join(chunks) + decoder.feed([], last=True) == text
    assert "" in chunks


def test_pickled_tokenizer_stays_close_to_file_size_after_use():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = pa.array([generate_prose(0, 500)])
    tokenizer = BpeTokenizer(path)
    ids = tokenizer.encode(texts)
    serialized = pickle.dumps(tokenizer)
    assert len(serialized) < path.stat().st_size + 1000
    assert pickle.loads(serialized).encode(texts) == ids


def test_rejects_bpe_dropout_on_init(tmp_path):
    config = json.loads(get_tokenizer_path("byte_bpe_50k.json").read_bytes())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain"):
        BpeTokenizer(tmp_path / "dropout.json")


def test_handles_edge_cases_long_texts_duplicates_and_column_collisions(spark, both):
    tokenizer, reference = both
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        generate_prose(1, 5000).replace(" ", ""),
        "!" * 9001,
    ]
    documents_df = make_documents_df(spark, texts).withColumn("token_ids", lit("mine"))
    rows = collect_sorted(
        with_tokens(documents_df.union(documents_df), tokenizer, decoded=True)
    )
    assert [row["text"] for row in rows[::2]] == texts
    for row in rows:
        assert (
            row["token_ids"]
            == reference.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == reference.decode(
            row["token_ids"], skip_special_tokens=False
        )
    assert with_tokens(make_documents_df(spark, []), tokenizer).collect() == []


def test_byte_level_tokenizer_round_trips_text(spark):
    tokenizer = BpeTokenizer(get_tokenizer_path("byte_bpe_50k.json"))
    encoded_df = with_tokens(make_documents_df(spark, EDGE_CASE_TEXTS), tokenizer).drop(
        "text"
    )
    invalid_df = spark.createDataFrame(
        [(98, None), (99, [None, -1, 64, 10**6])], encoded_df.schema
    )
    texts = [
        row["text"]
        for row in collect_sorted(
            with_decoded_text(encoded_df.union(invalid_df), tokenizer)
        )
    ]
    assert texts == [text or "" for text in EDGE_CASE_TEXTS] + ["", "a"]

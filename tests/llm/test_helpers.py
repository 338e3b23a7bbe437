"""Test the helpers shared by the text operators."""

import pickle
import subprocess
import sys
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from candlemill.llm.frames import KeyFilter, bounded_sample, anti_join_on_key
from candlemill.llm.one_bit_codes import Quantizer
from candlemill.llm.tasks import split_batches, share, sum_over_texts
from candlemill.llm.terms import hash_terms
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aaaaAAb7 ,\x00éÉ«—½語😀𐐀𐐨", max_size=60)))
def test_term_hashes_are_consistent_and_collision_free(texts):
    hashes, counts = hash_terms(pa.array(["before", *texts])[1:])
    terms = [regex.findall(r"[\pL\pM\pN]+", (text or "").lower()) for text in texts]
    assert counts.tolist() == list(map(len, terms))
    assert (
        len(set(zip(hashes, chain(*terms))))
        == len(set(hashes))
        == len(set(chain(*terms)))
    )


def test_split_batches_preserves_rows_and_respects_target_size():
    batch = pa.record_batch({"text": ["x" * 936] * 100})
    assert [len(chunk) for chunk in split_batches([batch[:0], batch], 10_000)] == [
        10
    ] * 10


def test_sum_includes_all_texts(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    total = sum_over_texts(
        documents_df, lambda texts: len(texts) * np.arange(10_000), (100, 100)
    )
    np.testing.assert_array_equal(
        total.ravel(), len(EDGE_CASE_TEXTS) * np.arange(10_000)
    )


@pytest.mark.parametrize("value", [60, 2**40, -3, 0.25])
def test_sum_is_exact_regardless_of_serialized_dtype(spark, value):
    documents_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    total = sum_over_texts(
        documents_df, lambda texts: np.full(5, len(texts) * value), (5,)
    )
    assert total.tolist() == [len(EDGE_CASE_TEXTS) * value] * 5


def test_broadcast_model_deserializes_without_package_installed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "broadcast", pickle.dumps)
    serialized = share(spark.range(1), Quantizer.around(np.zeros(3)))
    load_script = "import pickle, sys; print(len(pickle.load(sys.stdin.buffer).centre))"
    command = [sys.executable, "-E", "-c", load_script]
    assert (
        subprocess.check_output(command, input=serialized, cwd=tmp_path).strip() == b"3"
    )


def test_key_filter_splits_rows_with_few_false_positives(spark):
    df = spark.range(-50_000, 50_000).union(spark.range(1).select(lit(None)))
    keys_df = df.filter("id % 10 = 0")
    key_filter = KeyFilter(keys_df, "id")
    assert key_filter.impossible(keys_df).isEmpty()
    assert (
        100_001 - key_filter.impossible(df).count()
        == key_filter.possible(df).count()
        < 10_100
    )
    assert anti_join_on_key(df, keys_df, "id").count() == 90_001


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        bounded_sample(spark.range(0, 9000, 1, num_partitions), 50).collect()
        for num_partitions in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 50
    assert bounded_sample(spark.range(30), 50).count() == 30

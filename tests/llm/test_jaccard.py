"""Test the prefix-tree similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from candlemill.llm import jaccard
from candlemill.llm.jaccard import drop_near_duplicates, find_similarity_groups
from candlemill.llm.set_trie import find_similar_sets
from tests.llm.brute_force import cluster_all_pairs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_documents_df,
    collect_sorted,
    generate_prose,
    make_partitioned_documents_df,
)


def summary(groups_df):
    return [
        (row["n_shingles"], row["component_id"], row["n_links"])
        for row in collect_sorted(groups_df)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 9), min_size=1),
            st.sets(st.integers(0, 9), max_size=2),
        ),
        min_size=1,
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_trie_finds_similar_pairs_with_disjoint_tags(tagged_sets, threshold):
    all_indices = np.arange(len(tagged_sets))
    sets, tags = (
        [np.array(sorted(values), int) for values in column]
        for column in zip(*tagged_sets)
    )
    matches = find_similar_sets(sets, tags, all_indices, all_indices, threshold)
    assert sorted((a, b) for a, neighbours in matches for b in neighbours) == [
        (a, b)
        for a, (left, left_tags) in enumerate(tagged_sets)
        for b, (right, right_tags) in enumerate(tagged_sets)
        if a != b and len(left & right) >= threshold * len(left | right)
        if not left_tags & right_tags
    ]


@pytest.mark.parametrize(
    ("length", "percent", "tile_sets"), [(3, 90, 512), (5, 80, 16), (1, 50, 40)]
)
def test_groups_and_links_match_brute_force_across_tile_sizes(
    spark, length, percent, tile_sets
):
    rng = random.Random(0)
    base_text = generate_prose(0, 200)
    long_text = generate_prose(1, 40_000)
    edit_chain = [generate_prose(2, 150)]
    for seed in range(25):
        edit_chain.append(replace_words(edit_chain[-1], 2, seed))
    texts = (
        [replace_words(base_text, seed % 6, seed) for seed in range(120)]
        + edit_chain
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        f"{base_text[:300]} {generate_prose(seed, seed % 9)}" for seed in range(40)
    ]
    texts += [" ".join(rng.choices("abAB", k=rng.randrange(30))) for _ in range(80)]
    texts += [
        long_text,
        replace_words(long_text, 300, 0),
        replace_words(long_text, 3000, 0),
        "É",
        "é",
    ]
    rng.shuffle(texts)
    groups_df = find_similarity_groups(
        make_documents_df(spark, texts), length, percent / 100, tile_sets
    )
    assert summary(groups_df) == cluster_all_pairs(texts, length, percent)


@pytest.fixture
def tiled_sets(monkeypatch):
    """Record the number of sets assigned to tiles in each join pass."""
    counts, original_tiles = [], jaccard._tiles

    def spy_on_tiles(*args):
        counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(jaccard, "_tiles", spy_on_tiles)
    return counts


def test_components_only_mode_limits_replication_across_tiles(spark, tiled_sets):
    texts = [f"{generate_prose(0, 200)} ending{i}" for i in range(1200)]
    groups_df = find_similarity_groups(
        make_documents_df(spark, texts), tile_sets=24, count_links=False
    )
    assert [row["component_id"] for row in collect_sorted(groups_df)] == [0] * len(
        texts
    )
    assert sum(tiled_sets) < 4 * len(texts)
    assert "n_links" not in groups_df.columns


def test_components_only_mode_recovers_links_missed_by_first_pass(spark, tiled_sets):
    base_text = generate_prose(0, 200)
    texts = [
        replace_words(base_text, 1 if seed % 20 == 0 else 3 + seed % 2, seed)
        for seed in range(160)
    ]
    texts += [
        replace_words(text, 2, 1000 + seed) for seed, text in enumerate(texts[:40])
    ] + EDGE_CASE_TEXTS
    groups_df = find_similarity_groups(
        make_documents_df(spark, texts), tile_sets=24, count_links=False
    )
    expected = [root for _, root, _ in cluster_all_pairs(texts, 5, 80)]
    assert [row["component_id"] for row in collect_sorted(groups_df)] == expected
    assert len(tiled_sets) == 2


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g h i j", "a b c d e f g h i", "a b c d e f g h"]
    groups_df = find_similarity_groups(make_documents_df(spark, texts), 1, 0.9)
    assert summary(groups_df) == [(10, 0, 1), (9, 0, 1), (8, 2, 0)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(0, 200)
    other_text = generate_prose(1, 200)
    rows = [
        (5, text),
        (5, text),
        (6, replace_words(text, 1, 0)),
        (7, other_text),
        (7, "short"),
    ]
    rows += [(8, None), (9, None), (None, text)]
    colliding_columns = {
        name: lit("mine") for name in ("component_id", "row", "place", "digest")
    }
    documents_df = make_partitioned_documents_df(spark, rows).withColumns(
        colliding_columns
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [
        (row["doc_id"], row["text"]) for row in collect_sorted(deduplicated_df)
    ] == [rows[0], rows[3], *rows[5:]]


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []

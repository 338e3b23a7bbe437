"""Test decontamination on injected leaks and verify its linear algebra against dense matrices."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, lit

from candlemill.llm.decontamination import (
    LeakRules,
    common_subsequence_length,
    drop_contaminated,
    with_leaks,
)
from candlemill.llm.latent import LatentSpace, Passages
from candlemill.llm.quotes import QuoteIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_documents_df,
    collect_sorted,
    generate_prose,
)

BENCHMARK_ITEMS = [generate_prose(1000 + seed, 20 + seed) for seed in range(40)]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


def collect_leaked_item_ids(leaks_df):
    return [
        [leak["item_id"] for leak in row["leaks"]] for row in collect_sorted(leaks_df)
    ]


def surround_with_prose(passage, seed):
    return (
        f"{generate_prose(seed, 100 + seed)} {passage} {generate_prose(500 + seed, 80)}"
    )


def surround_with_keywords(passage, seed):
    # Simulate keyword stuffing with synthetic terms.
    return " ".join(
        [f"deal{seed}"] * (32 + seed % 16) + [passage] + [f"deal{seed}"] * 32
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 5)))
def test_lcs_length_matches_dynamic_programming(left, right):
    table = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            table[i + 1, j + 1] = max(
                table[i, j] + (a == b), table[i, j + 1], table[i + 1, j]
            )
    assert common_subsequence_length(left, right) == table[-1, -1]


def test_randomised_svd_approximates_exact_svd(spark):
    texts = [generate_prose(seed, 10 * seed) for seed in range(40)]
    targets = pa.array(BENCHMARK_ITEMS)
    space = LatentSpace.fit(make_documents_df(spark, texts), targets, rank=20, passes=3)

    def build_dense_matrix(passages):
        terms = np.hstack(
            [passages.blocks[passages.firsts], passages.blocks[passages.firsts + 1]]
        )
        rows = np.zeros((len(terms), passages.known))
        for row, (term_ids, counts) in zip(rows, map(np.unique_counts, terms)):
            values = counts * space.weights[term_ids]
            in_vocab = (term_ids > 0) & (term_ids <= passages.known)
            row[term_ids[in_vocab] - 1] = values[in_vocab] / np.linalg.norm(values)
        np.testing.assert_allclose(space.embed(passages), rows @ space.axes, atol=1e-5)
        return rows / np.sqrt(len(rows))

    passage_batches = (
        Passages.of(text_array, space.vocabulary)
        for text_array in (pa.array(texts), targets)
    )
    matrix = np.vstack([build_dense_matrix(batch) for batch in passage_batches])
    optimal_energy = (np.linalg.svdvals(matrix)[:20] ** 2).sum()
    assert ((matrix @ space.axes) ** 2).sum() > 0.97 * optimal_energy


@pytest.mark.parametrize("shard_bytes", [2**20, 4000])
def test_detects_copies_and_paraphrases_without_false_positives(spark, shard_bytes):
    def swap_halves(item):
        words = item.split()
        return " ".join(words[len(words) // 2 :] + words[: len(words) // 2])

    transforms = [
        lambda item: item,
        lambda item: item.upper().replace(" ", ",\n"),
        lambda item: replace_words(item, len(item.split()) // 6, 0),
        swap_halves,
    ]
    contaminated = [
        surround_with_prose(transform(item), i)
        for transform in transforms
        for i, item in enumerate(BENCHMARK_ITEMS)
    ]
    multi_leak_text = f"{BENCHMARK_ITEMS[7]} {generate_prose(0, 200_000)} {BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[7]}"
    clean = [generate_prose(seed, 400) for seed in range(200)] + EDGE_CASE_TEXTS
    documents_df = make_documents_df(spark, [*contaminated, multi_leak_text, *clean])
    leaks_df = with_leaks(
        documents_df, make_benchmark_df(spark, BENCHMARK_ITEMS), shard_bytes=shard_bytes
    )
    expected = (
        [[i] for i in range(len(BENCHMARK_ITEMS))] * len(transforms)
        + [[3, 7]]
        + [[]] * len(clean)
    )
    assert collect_leaked_item_ids(leaks_df) == expected


def test_detects_items_much_shorter_than_a_passage(spark):
    items = [generate_prose(2000 + seed, 5 + seed % 4) for seed in range(40)]
    contaminated = [surround_with_prose(item, i) for i, item in enumerate(items)]
    clean = [generate_prose(seed, 400) for seed in range(100)]
    leaks_df = with_leaks(
        make_documents_df(spark, contaminated + clean), make_benchmark_df(spark, items)
    )
    assert collect_leaked_item_ids(leaks_df) == [[i] for i in range(len(items))] + [
        []
    ] * len(clean)
    assert (
        leaks_df.agg(F.min(array_min("leaks.cosine"))).first()[0] < LeakRules().cosine
    )


def test_partial_quote_detection_matches_brute_force(spark):
    def get_ngrams(text):
        words = text.split()
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    items = [generate_prose(3000 + seed, 60 + seed) for seed in range(40)]
    items.append(f"{items[0]} {generate_prose(4000, 30)}")
    quotes = [
        item.split()[i:][:size]
        for i, item in enumerate(items)
        for size in range(12, 21)
    ]
    texts = [surround_with_prose(" ".join(quote), i) for i, quote in enumerate(quotes)]
    texts += [
        f"{generate_prose(i, i)} {' '.join(item.split()[-13:])}"
        for i, item in enumerate(items)
    ]
    indexed_ngrams = list(enumerate(map(get_ngrams, items)))
    expected = [
        [i for i, item_ngrams in indexed_ngrams if item_ngrams & doc_ngrams]
        for doc_ngrams in map(get_ngrams, texts)
    ]
    actual = collect_leaked_item_ids(
        with_leaks(make_documents_df(spark, texts), make_benchmark_df(spark, items))
    )
    assert sum(map(len, actual)) == sum(map(len, expected))
    assert actual == expected


def test_detects_whole_items_despite_keyword_stuffing(spark):
    items = [generate_prose(5000 + size, size) for size in range(3, 32)] + [
        "zebra",
        "ox yak",
    ]
    contaminated = [surround_with_keywords(item, i) for i, item in enumerate(items)]
    clean = [generate_prose(seed, 400) for seed in range(100)]
    leaks_df = with_leaks(
        make_documents_df(spark, contaminated + clean), make_benchmark_df(spark, items)
    )
    actual = collect_leaked_item_ids(leaks_df)
    assert sum(map(len, actual)) == len(items)
    assert actual == [[i] for i in range(len(items))] + [[]] * len(clean)
    assert leaks_df.agg(F.min(array_min("leaks.lcs_share"))).first()[0] == 1


def test_detects_question_present_in_every_document_without_its_answer(spark):
    question = generate_prose(6000, 10)
    schema = "item_id long, text string, answer string"
    benchmark_df = spark.createDataFrame([(1, question, question.split()[0])], schema)
    texts = [surround_with_keywords(question, seed) for seed in range(32)]
    assert collect_leaked_item_ids(
        with_leaks(make_documents_df(spark, texts), benchmark_df)
    ) == [[1]] * len(texts)


def test_quote_matches_do_not_cross_document_boundaries():
    words = generate_prose(7000, 64).split()
    texts = pa.array(
        [None, " ".join(words[:32]), " ".join(words[32:]), " ".join(words)]
    )
    passages = Passages.of(texts, pa.array([], pa.uint64()))
    index = QuoteIndex([[tuple(passages.terms(3)[26:39].tolist())]])
    assert passages.owners[list(index.items_by_passage(passages))].tolist() == [3]
    assert not index.items_by_passage(Passages.of(texts[:1], pa.array([], pa.uint64())))


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    # The question and answer are synthetic test data.
    question = "Which old harbour town on the northern coast first built a tidal mill for barley"
    paraphrase = (
        "The old harbour town on the northern coast that pioneered tidal power is"
    )
    schema = "item_id long, text string, answer string"
    benchmark_df = spark.createDataFrame([(1, question, "Port Velmar")], schema)
    texts = [
        surround_with_prose(f"{paraphrase} {ending}.", 0)
        for ending in ("Port Velmar", "not known")
    ]
    clean = [generate_prose(seed, 300) for seed in range(50)]
    leaks_df = with_leaks(make_documents_df(spark, texts + clean), benchmark_df)
    assert collect_leaked_item_ids(leaks_df)[:2] == [[1], []]


def test_handles_invalid_items_duplicates_and_column_collisions(spark):
    benchmark_df = make_benchmark_df(spark, [BENCHMARK_ITEMS[0], None, "", "?!"])
    benchmark_df = benchmark_df.union(benchmark_df).union(
        benchmark_df.select(lit(None), lit(BENCHMARK_ITEMS[1]))
    )
    documents_df = make_documents_df(
        spark, [BENCHMARK_ITEMS[0], BENCHMARK_ITEMS[1], None]
    )
    colliding_columns = {name: lit("mine") for name in ("leaks", "contaminated", "row")}
    documents_df = documents_df.union(documents_df).withColumns(colliding_columns)
    decontaminated_df = drop_contaminated(documents_df, benchmark_df)
    assert collect_sorted(decontaminated_df) == collect_sorted(
        documents_df.filter("doc_id > 0")
    )


def test_empty_tables(spark):
    assert (
        with_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert collect_leaked_item_ids(
        with_leaks(
            make_documents_df(spark, BENCHMARK_ITEMS[:1]), make_benchmark_df(spark, [])
        )
    ) == [[]]

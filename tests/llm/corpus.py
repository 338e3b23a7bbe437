"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords\n",
    "12 345 !!!",
    "no break and\x1cother\x85spaces\x00",
    "ΟΔΟΣ İstanbul é ß 😀 日本語のテキスト。",
]


def generate_prose(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        _make_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = _make_word(rng.randrange(10**6, 10**7))
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_partitioned_documents_df(spark, list(enumerate(texts)))


def make_partitioned_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with three partitions from ``(doc_id, text)`` pairs."""
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts, sorted by ``key`` in ascending order with nulls last."""
    return df.toArrow().sort_by(key).to_pylist()


def _make_word(number: int) -> str:
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "de", "vu"]
    return "".join(syllables[int(digit)] for digit in str(number))

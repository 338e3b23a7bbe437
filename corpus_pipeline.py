"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a Spark session, the output of the previous stage and the folder of corpus
tables. Every stage except the last preserves the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from candlemill.llm.bpe import BpeTokenizer, with_tokens
from candlemill.llm.decontamination import drop_contaminated
from candlemill.llm.jaccard import drop_near_duplicates
from candlemill.llm.pii import PiiModel, redact
from candlemill.llm.quality import drop_low_quality, fit_quality_model
from candlemill.llm.tables import read_table
from candlemill.llm.vocabularies import get_tokenizer_path
from candlemill.runtime import fresh_folder, ensure_min_partitions


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(ensure_min_partitions(docs), model)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, words=5, similarity=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    redacted = redact(docs, PiiModel.default(spark))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its token IDs, token count and decoded text."""
    tokenizer = BpeTokenizer(get_tokenizer_path("word_bpe_49k.json"))
    encoded = with_tokens(docs.select("doc_id", "text"), tokenizer, decoded=True)
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids", "decoded")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs

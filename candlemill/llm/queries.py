"""Queries that run each text operator on a full corpus table, given a session and the table folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    to_json,
    transform,
    trim,
)

from candlemill.llm.bpe import BpeTokenizer, with_tokens
from candlemill.llm.decontamination import with_leaks
from candlemill.llm.frames import fold_id
from candlemill.llm.jaccard import find_similarity_groups
from candlemill.llm.language import LanguageModel, with_language
from candlemill.llm.neighbours import OneBitIndex
from candlemill.llm.pii import PiiModel, redaction_edits, with_pii_spans
from candlemill.llm.pii_candidates import KINDS
from candlemill.llm.quality import (
    MIN_QUALITY_SCORE,
    fit_quality_model,
    with_quality_score,
)
from candlemill.llm.substrings import remove_duplicate_passages
from candlemill.llm.tables import read_documents, read_table
from candlemill.llm.token_counts import apply_edits, with_token_counts
from candlemill.llm.url_rules import apply_url_rules, pattern_rule, site_rule
from candlemill.llm.vocabularies import get_tokenizer_path

# Gambling, pharma spam, adult sites, advertising hosts, and login or checkout pages.
_BLOCKED_PATTERNS = """
    ^casino^ ^bets^ ^betting^ ^poker^ ^pills^ ^viagra^ ^porn^ ^xxx^
    ||ads^ ||adserver^ ||tracker^ /wp-login.php^ /checkout/ ^sessionid=
""".split()

URL_RULES = [
    site_rule("allow", "com", "/"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
    *(pattern_rule("block", pattern) for pattern in _BLOCKED_PATTERNS),
]


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the validated (base) spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    pii_df = with_pii_spans(documents, PiiModel.default(spark))
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def redaction_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's byte-level BPE tokens before and after PII redaction."""
    tokenizer = BpeTokenizer(get_tokenizer_path("byte_bpe_50k.json"))
    documents = read_documents(spark, folder).select("doc_id", "text")
    pii_df = with_pii_spans(documents, PiiModel.default(spark))
    counts_df = with_token_counts(
        pii_df.withColumn("edits", redaction_edits(pii_df.spans)), tokenizer
    )
    baseline_df = counts_df.withColumns(
        {"unedited": col("n_tokens"), "n_edits": size("edits")}
    )
    return apply_edits(baseline_df, tokenizer).select(
        "doc_id",
        col("unedited").alias("n_tokens"),
        "n_edits",
        col("n_tokens").alias("n_tokens_redacted"),
        "n_reencoded",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return word counts and text digests after removing 50-word windows seen in earlier documents."""
    deduplicated_df = remove_duplicate_passages(
        read_documents(spark, folder).select("doc_id", "text"), 50
    )
    text = coalesce("text", lit(""))
    normalized = trim(regexp_replace(text, r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    is_held_out = fold_id(4) == 2
    model = fit_quality_model(
        documents, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return with_quality_score(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow or block verdict and the site rule or pattern that decided it."""
    verdicts_df = apply_url_rules(read_table(spark, folder, "pages"), URL_RULES)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_documents(spark, folder)
    is_held_out = fold_id(3) == 1
    predictions_df = with_language(
        documents, LanguageModel.fit(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return OneBitIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 100 == 0), k=10
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that quote or paraphrase benchmark items, and report the strongest match.

    ``leaks`` is a JSON array of all the document's matches and their evidence, sorted by item id.
    """
    documents = read_documents(spark, folder).select("doc_id", "text")
    leaks_df = with_leaks(documents, read_table(spark, folder, "benchmark"))
    max_lcs_share = array_max("leaks.lcs_share")
    top_leak = get(
        F.filter("leaks", lambda leak: leak["lcs_share"] == max_lcs_share), 0
    )
    return leaks_df.withColumn("clearest", top_leak).select(
        "doc_id",
        "contaminated",
        size("leaks").alias("n_items"),
        "clearest.*",
        to_json("leaks").alias("leaks"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (word trigram Jaccard >= 0.9)."""
    groups = find_similarity_groups(
        read_documents(spark, folder), words=3, similarity=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word-level BPE token count and digests of its ids and decoded text."""
    tokenizer = BpeTokenizer(get_tokenizer_path("word_bpe_49k.json"))
    documents = read_documents(spark, folder).select("doc_id", "text")
    ids = array_join(col("token_ids").cast("array<string>"), " ")
    return with_tokens(documents, tokenizer, decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )

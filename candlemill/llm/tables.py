"""Readers for the corpus tables, stored in one folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.runtime import ensure_min_partitions


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table with at least one partition per core."""
    return ensure_min_partitions(read_table(spark, folder, "documents"))

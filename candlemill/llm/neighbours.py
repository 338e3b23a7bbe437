"""Approximate nearest neighbour search (Euclidean) using one-bit quantization and exact reranking.

The index is hash-partitioned by id into shards and the queries into blocks, both of bounded size.
Each task searches one (shard, block) tile, so duplicate vectors cannot cause partition skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from candlemill.llm.frames import bounded_sample
from candlemill.llm.one_bit_codes import OneBitCodes, Quantizer
from candlemill.llm.tasks import use_small_batches
from candlemill.runtime import materialize

# Number of top estimated candidates, per requested neighbour, to score exactly in the first pass.
_INITIAL_RERANK_FACTOR = 3
_INDEX_SCHEMA = (
    "vec_id long, embedding array<double>, bits binary, radius double, alignment double"
)


@dataclass(frozen=True)
class OneBitIndex:
    """An index of valid embeddings and their one-bit codes, checkpointed to shared storage."""

    quantizer: Quantizer
    rows: DataFrame

    @classmethod
    def build(cls, embeddings_df: DataFrame, centre_sample_size: int = 4096) -> Self:
        """Index ``vec_id`` and ``embedding`` rows, centring on the median of a bounded sample.

        Drops rows with a null id and vectors that are null or zero, contain a null or non-finite
        component, or do not have the most common dimension. Duplicate ids keep the
        lexicographically smallest vector. Other columns are ignored.
        """
        use_small_batches(embeddings_df.sparkSession)
        valid_df = _filter_valid_embeddings(embeddings_df)
        length = (
            valid_df.agg(mode(size("embedding"), deterministic=True)).first()[0] or 1
        )
        vectors_df = _deduplicate_by_id(valid_df, length)
        sample = _to_embedding_matrix(
            bounded_sample(vectors_df, centre_sample_size).toArrow(), length
        )
        quantizer = Quantizer.around(
            np.median(sample, axis=0) if len(sample) else np.zeros(length)
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = quantizer.encode(_to_embedding_matrix(pa.table(batch), length))
                bits = pa.array([row.tobytes() for row in codes.bits], pa.binary())
                columns = [*batch.columns, bits, codes.radius, codes.alignment]
                yield pa.record_batch(
                    columns, names=[*batch.column_names, *OneBitCodes._fields]
                )

        return cls(
            quantizer, materialize(vectors_df.mapInArrow(encode_batches, _INDEX_SCHEMA))
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        num_std_errors: float = 2.5,
        tile_values: int = 2**21,
    ) -> DataFrame:
        """Return the top ``k`` matches per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries_df`` follows the same schema and validation rules as the indexed embeddings, and
        a query never matches its own id. The score is the exact distance, with ties broken by
        ascending id. A vector is reranked unless its estimate exceeds the k-th exact distance by
        more than ``num_std_errors`` standard errors. Each shard or block holds about
        ``tile_values`` vector components. Returns no rows if the index or ``queries_df`` is empty.
        """
        quantizer = self.quantizer
        length = len(self.quantizer.centre)
        queries_df = _deduplicate_by_id(_filter_valid_embeddings(queries_df), length)
        parallelism = queries_df.sparkSession.sparkContext.defaultParallelism
        num_shards = max(ceil(self.rows.count() * length / tile_values), 1)
        num_blocks = max(
            ceil(queries_df.count() * length / tile_values),
            ceil(parallelism / num_shards),
        )

        def search_tile(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_tile(quantizer, shard, query_block, k, num_std_errors)

        tiled_index_df = self.rows.withColumns(
            {
                "shard": _hash_partition_id(num_shards),
                "block": _explode_partition_ids(num_blocks),
            }
        )
        tiled_queries_df = queries_df.withColumns(
            {
                "shard": _explode_partition_ids(num_shards),
                "block": _hash_partition_id(num_blocks),
            }
        )
        tiles = tiled_index_df.groupBy("shard", "block").cogroup(
            tiled_queries_df.groupBy("shard", "block")
        )
        candidates_df = tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked_df = candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.filter(col("rank") <= k)


def _filter_valid_embeddings(embeddings_df: DataFrame) -> DataFrame:
    typed_df = embeddings_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return typed_df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _deduplicate_by_id(vectors_df: DataFrame, length: int) -> DataFrame:
    grouped_by_id = vectors_df.filter(size("embedding") == length).groupBy("vec_id")
    return grouped_by_id.agg(F.min("embedding").alias("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_embedding_matrix(table: pa.Table, length: int) -> np.ndarray:
    return table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, length)


def _search_tile(
    quantizer: Quantizer,
    shard: pa.Table,
    query_block: pa.Table,
    k: int,
    num_std_errors: float,
) -> pa.Table:
    length = len(quantizer.centre)
    ids = shard["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(shard, length)
    bits = np.frombuffer(b"".join(shard["bits"].to_pylist()), np.uint64)
    corrections = shard["radius"].to_numpy(), shard["alignment"].to_numpy()
    codes = OneBitCodes(bits.reshape(-1, ceil(length / 64)), *corrections)

    neighbours = []
    for query_id, query in zip(
        query_block["vec_id"].to_pylist(), _to_embedding_matrix(query_block, length)
    ):
        estimates, lower_bounds = quantizer.squared_distances(
            codes, query, num_std_errors
        )
        rerank_mask = ids != query_id
        if len(ids) > _INITIAL_RERANK_FACTOR * k:
            estimates[~rerank_mask] = np.inf
            shortlist_indices = np.argpartition(estimates, _INITIAL_RERANK_FACTOR * k)[
                : _INITIAL_RERANK_FACTOR * k
            ]
            lower_bounds[shortlist_indices] = 0
            rerank_mask &= (
                lower_bounds
                <= np.sort(((vectors[shortlist_indices] - query) ** 2).sum(axis=1))[
                    k - 1
                ]
            )
        candidate_ids = ids[rerank_mask]
        distances = np.linalg.norm(vectors[rerank_mask] - query, axis=1)
        neighbours += [
            (query_id, candidate_ids[i], distances[i])
            for i in np.lexsort((candidate_ids, distances))[:k]
        ]
    output_fields = {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
    return pa.Table.from_struct_array(pa.array(neighbours, pa.struct(output_fields)))

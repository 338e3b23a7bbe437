"""Per-symbol return vectors and their conversion to dense matrices of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    max_by,
    sort_array,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

# Symbols per dense matrix in a task: about 60 MB for thirty years of daily returns.
BLOCK_SIZE = 1024

Vectors = pa.Table | pa.RecordBatch


def latest_sector() -> Column:
    """Return an aggregate expression for the sector of a symbol's latest bar."""
    return max_by("sector", "trading_date").alias("sector")


def build_return_vectors(returns: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per symbol with ``log_returns``, their ``days`` and any ``extra_aggs``.

    Both arrays are sorted by date. Staged bars are deduplicated, so there is at most one element
    per day.
    """
    entry = struct(unix_date("trading_date").alias("day"), "log_return")
    history = sort_array(collect_list(when(col("log_return").isNotNull(), entry)))
    per_symbol = returns.groupBy("symbol").agg(
        *extra_aggs,
        count("log_return").alias("observations"),
        count_if(col("log_return") != 0).alias("moves"),
        history.alias("history"),
    )
    array_cols = {"days": col("history.day"), "log_returns": col("history.log_return")}
    return per_symbol.withColumns(array_cols).drop("history")


def filter_nonzero_vectors(vectors: DataFrame, min_returns: int) -> DataFrame:
    """Keep vectors that have at least ``min_returns`` returns and are not all zero."""
    return vectors.filter((col("observations") >= min_returns) & (col("moves") > 0))


def with_packed_days(vectors: DataFrame) -> DataFrame:
    """Encode ``days`` as a ``first_day`` and a ``day_bits`` bitmap. Vectors must be non-empty."""
    base_schema = vectors.drop("days").schema

    def pack_days(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            day_arrays = batch["days"].to_numpy(zero_copy_only=False)
            first_days = pa.array([days[0] for days in day_arrays], pa.int32())
            bitmaps = [
                np.packbits(np.bincount(days - days[0])).tobytes()
                for days in day_arrays
            ]
            packed = batch.drop_columns("days").append_column("first_day", first_days)
            yield packed.append_column("day_bits", pa.array(bitmaps, pa.binary()))

    schema = StructType(
        [*base_schema, *StructType.fromDDL("first_day int, day_bits binary")]
    )
    return vectors.mapInArrow(pack_days, schema)


def unpack_days(vectors: pa.Table) -> pa.Table:
    """Restore the ``days`` column from the output of ``with_packed_days``."""
    days = [
        first_day + np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        for first_day, bitmap in zip(
            vectors["first_day"].to_pylist(), vectors["day_bits"].to_pylist()
        )
    ]
    return vectors.append_column("days", pa.array(days))


def split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``BLOCK_SIZE`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_SIZE):
            yield batch.slice(start, BLOCK_SIZE)


def to_return_matrix(vectors: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct days and a symbol-by-day matrix with NaN for missing returns."""
    days = np.sort(pc.unique(pc.list_flatten(vectors["days"])).to_numpy())
    matrix = np.full((vectors.num_rows, len(days)), np.nan)
    histories = (
        vectors[name].to_numpy(zero_copy_only=False) for name in ("days", "log_returns")
    )
    for row, symbol_days, returns in zip(matrix, *histories):
        row[np.searchsorted(days, symbol_days)] = returns
    return days, matrix


def to_normalized_matrix(vectors: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Like ``to_return_matrix``, but fill missing returns with zero and L2-normalize each row."""
    days, matrix = to_return_matrix(vectors)
    matrix[np.isnan(matrix)] = 0
    return days, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

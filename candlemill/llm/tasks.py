"""Helpers for running vectorized code in Spark tasks on size-bounded chunks of text."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from candlemill.llm.words import run_bounds

CHUNK_BYTES = 2**21
# Per-row overhead added to the text size, so the row count of a chunk is also bounded.
_ROW_BYTES = 64
_VALUES_PER_PART = 4096
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Rows = TypeVar("Rows", pa.RecordBatch, pa.StructArray)
Kernel = Callable[[pa.StructArray], dict[str, object]]


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap and in the Python worker, so the default size
    uses hundreds of megabytes of executor memory overhead.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def share(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a bounded-size model, including its code, to the tasks that process ``df``."""
    return df.sparkSession.sparkContext.broadcast(_PickledWithCode(model))


class _PickledWithCode:
    """Wrapper that unpickles to its value, even on executors that cannot import its class."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def split_batches(
    batches: Iterable[Rows], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Rows]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        texts = (
            batch["text"] if isinstance(batch, pa.RecordBatch) else batch.field("text")
        )
        end_offsets = np.cumsum(
            pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
        )
        total_bytes = end_offsets.max(initial=0) + 1
        for start, end in pairwise(
            run_bounds(end_offsets * round(total_bytes / chunk_bytes) // total_bytes)
        ):
            yield batch.slice(start, end - start)


def with_computed_columns(
    df: DataFrame,
    kernel_factory: Callable[[], Kernel],
    output_ddl: str,
    *input_cols: Column | str
) -> DataFrame:
    """Add the columns in ``output_ddl``, computed by a kernel from ``text`` and ``input_cols``.

    The kernel is created once per task. Other columns stay in the JVM, and existing columns with
    the same name as an output column are replaced.
    """
    use_small_batches(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for chunk in split_batches(batches):
            kernel = kernel or kernel_factory()
            outputs = kernel(chunk)
            arrays = [pa.array(outputs[field.name], field.type) for field in fields]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in downstream filters.
    result = compute.asNondeterministic()(struct(valid_utf8_text(), *input_cols))
    temp_col = schema.names[0]
    output_cols = {name: col(temp_col)[name] for name in schema.names}
    return df.withColumn(temp_col, result).withColumns(output_cols)


def sum_over_texts(
    documents: DataFrame,
    map_fn: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``map_fn`` to each chunk of texts and sum the resulting arrays of fixed ``shape``.

    Each task computes a partial sum, and a shuffle merges those sums part by part. Only the final
    array is collected to the driver, regardless of the number of tasks.
    """
    use_small_batches(documents.sparkSession)
    size = int(np.prod(shape))
    split_points = range(_VALUES_PER_PART, size, _VALUES_PER_PART)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for chunk in split_batches(batches):
            total += map_fn(chunk["text"]).ravel()
        parts = enumerate(np.split(total, split_points))
        yield _parts_to_record_batch(
            {part_id: part for part_id, part in parts if part.any()}
        )

    schema = "number int, part binary, dtype string"
    partial_sums = documents.select(valid_utf8_text()).mapInArrow(sum_partition, schema)
    num_partitions = min(len(split_points) + 1, get_shuffle_partitions(documents))
    totals = partial_sums.repartitionById(num_partitions, "number").mapInArrow(
        _sum_parts, schema
    )
    result = np.zeros(size)
    for part_id, part, dtype in totals.collect():
        result[part_id * _VALUES_PER_PART :][:_VALUES_PER_PART] = np.frombuffer(
            part, dtype
        )
    return result.reshape(shape)


def _sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part_id, part, dtype in zip(*batch.to_pydict().values()):
            totals[part_id] = totals.get(part_id, 0) + np.frombuffer(
                part, dtype
            ).astype(float)
    yield _parts_to_record_batch(totals)


def _parts_to_record_batch(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    downcast_parts = list(map(_downcast_counts, parts.values()))
    return pa.record_batch(
        {
            "number": pa.array(list(parts), pa.int32()),
            "part": pa.array([part.tobytes() for part in downcast_parts], pa.binary()),
            "dtype": pa.array([part.dtype.str for part in downcast_parts], pa.string()),
        }
    )


def _downcast_counts(values: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest lossless integer type; return other values unchanged."""
    are_counts = np.array_equal(values, values.round().clip(0, 2**53))
    return (
        values.astype(np.min_scalar_type(int(values.max()))) if are_counts else values
    )

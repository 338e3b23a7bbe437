"""Per-symbol NumPy transforms, for logic that window functions cannot express."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from candlemill.schemas import BAR_KEY

SeriesFunction = Callable[..., Sequence[np.ndarray]]


def map_series(
    bars: DataFrame,
    input_cols: Sequence[str],
    output_cols: Sequence[str],
    func: SeriesFunction,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each symbol's staged bars and append ``output_cols`` as doubles.

    ``func`` receives one symbol's ``input_cols`` as date-ordered arrays and returns one array of
    the same length per output column. NaN represents null in both directions. Spark reuses the
    shuffle and sort of an upstream window over the same series; if that shuffle had an explicit
    partition count, pass it as ``num_partitions``. A task holds one Arrow batch and one symbol in
    memory at a time. All columns of ``bars`` are serialised to Python, so drop unused ones first.
    """

    def append_outputs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_symbol(batches):
            boundaries = _find_symbol_boundaries(batch)
            columns = (
                batch[name].to_numpy(zero_copy_only=False) for name in input_cols
            )
            results = map(func, *(np.split(column, boundaries) for column in columns))
            for name, chunks in zip(output_cols, zip(*results), strict=True):
                values = pa.array(np.concatenate(chunks), from_pandas=True)
                batch = batch.append_column(name, values)
            yield batch

    schema = StructType(
        [*bars.schema, *(StructField(name, DoubleType()) for name in output_cols)]
    )
    partitioned = (
        bars.repartition(num_partitions, "symbol")
        if num_partitions
        else bars.repartition("symbol")
    )
    return partitioned.sortWithinPartitions(BAR_KEY).mapInArrow(append_outputs, schema)


def mask_warmup(min_periods: int, values: np.ndarray) -> np.ndarray:
    """Replace the first ``min_periods - 1`` values with NaN to mask partial windows."""
    return np.where(np.arange(1, len(values) + 1) >= min_periods, values, np.nan)


def _find_symbol_boundaries(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each symbol after the first in a sorted batch."""
    return pc.run_end_encode(batch["symbol"]).run_ends.to_numpy()[:-1]


def _rebatch_by_symbol(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no symbol spans multiple batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        boundaries = _find_symbol_boundaries(batch)
        if boundaries.size:
            yield pa.concat_batches([*buffer, batch[: boundaries[-1]]])
            buffer = [batch[boundaries[-1] :]]
        elif batch.num_rows:
            buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)

"""Column expressions that stay fast on very large arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark may otherwise re-evaluate an expression referenced inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def exclusive_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return the exclusive prefix scan of an integer array, starting from 0.

    ``merge`` must be associative. The scan runs in blocks because appending to an array copies it.
    """

    def scan(block: Column, initial: Column) -> Column:
        def append_prefix(acc: Column, value: Column) -> Column:
            return array_append(acc, merge(element_at(acc, -1), value))

        return F.slice(aggregate(block, array(initial), append_prefix), 1, size(block))

    def split_into_blocks(array_col: Column) -> Column:
        offsets = sequence(lit(0), size(array_col), lit(_BLOCK_SIZE))
        return transform(
            offsets, lambda offset: F.slice(array_col, offset + 1, _BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), merge))
        return flatten(zip_with(blocks, scan(totals, lit(0)), scan))

    return let(let(values, split_into_blocks), scan_blocks)

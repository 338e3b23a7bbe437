"""DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    crc32,
    lit,
    pmod,
    shiftrightunsigned,
    translate,
    xxhash64,
)

from candlemill.runtime import materialize

# Maximum rows (two longs each) in a key filter's bitmap, regardless of the number of keys.
_FILTER_WORDS = 2**19


class KeyFilter:
    """A single-hash Bloom filter on integer keys that prunes rows before a shuffle join.

    Its size is bounded, so it is always broadcast. Beyond roughly ten million keys, false positives
    become increasingly common, which increases shuffle volume but never changes the result.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        self._key = key
        word_idx, mask = self._place(keys_df)
        bitmap_df = keys_df.groupBy(word_idx.alias("word")).agg(
            bit_or(mask).alias("bits")
        )
        self._bitmap = materialize(bitmap_df.repartition(4))

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._join(df, "left_semi")

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent (the complement of ``possible``)."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_idx, mask = self._place(df)
        is_set = (word_idx == self._bitmap["word"]) & (
            mask.bitwiseAND(self._bitmap["bits"]) != 0
        )
        return df.join(broadcast(self._bitmap), is_set, how)

    def _place(self, df: DataFrame) -> tuple[Column, Column]:
        key_hash = xxhash64(df[self._key].cast("long"))
        shift = shiftrightunsigned(key_hash, 58).cast("int")
        mask = call_function("shiftleft", lit(1).cast("long"), shift)
        return pmod(key_hash, lit(_FILTER_WORDS)), mask


def anti_join_on_key(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Anti join on an integer key, prefiltering so that only likely matches are shuffled."""
    excluded_df = materialize(excluded_df)
    key_filter = KeyFilter(excluded_df, key)
    false_positives_df = key_filter.possible(df).join(excluded_df, key, "left_anti")
    return key_filter.impossible(df).unionByName(false_positives_df)


def materialize_compactly(df: DataFrame) -> DataFrame:
    """Rebalance and materialize a result that is much smaller than its final stage's input.

    One small shuffle sizes the files to fit the output; otherwise every task writes a tiny file.
    """
    return materialize(df.hint("rebalance"))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return a hash-based sample of at most ``size`` rows, independent of partitioning."""
    sample_key = uniform(*df.columns)
    # Prefilter to limit the final merge to about twice the sample size, regardless of task count.
    return (
        df.filter(sample_key * df.count() <= 2 * size + 20)
        .orderBy(sample_key)
        .limit(size)
    )


def fold_id(num_folds: int) -> Column:
    """Assign a stable fold id: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

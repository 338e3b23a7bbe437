"""Maintenance jobs outside the daily run: compaction, corrections, re-seeding and retention."""

import logging
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import LongType, StructType

from candlemill.functions.dates import to_micros, micros_between
from candlemill.operators.joining import join_lookup, filter_by_symbols
from candlemill.operators.overlap import on_dates_of, stored_days
from candlemill.runtime import count_rows, materialize
from candlemill.schemas import BAR_KEY, LANDED_FILES, OHLCV, RAW_BARS, required
from candlemill.sources.landed import parse_landed_bars
from candlemill.storage.landing import LandingZone
from candlemill.storage.table import Table

logger = logging.getLogger(__name__)

RETENTION_DAYS = 365

COMPACTED_BARS = StructType(
    [
        *RAW_BARS,
        required(
            "copies", LongType(), "How many identical raw rows this one stands for"
        ),
    ]
)
FILE_LISTING = StructType([LANDED_FILES["path"], LANDED_FILES["written_at"]])


@dataclass(frozen=True)
class MergeResult:
    """The outcome of a merge. ``changes`` holds the key and ``action`` of each upserted row."""

    changes: DataFrame = field(repr=False)
    inserted_rows: int
    updated_rows: int


@dataclass(frozen=True)
class ReseedResult:
    """Counts of the raw table rows removed and added by re-seeding."""

    removed_rows: int
    added_rows: int


def compact(raw: DataFrame, target: Table) -> DataFrame:
    """Overwrite ``target`` with ``raw`` minus exact duplicates, and return the result.

    Conflicting versions of a bar are all kept. ``target`` may be the table that ``raw`` was read
    from. The ``copies`` count is stored if the target schema has that column.
    """
    return target.replace(raw.groupBy(RAW_BARS.names).agg(count("*").alias("copies")))


def merge_corrections(staged: Table, bars: DataFrame) -> MergeResult:
    """Upsert ``bars`` into ``staged``, inserting new keys and updating rows whose values differ.

    ``bars`` must have at most one row per symbol and day. Updated bars keep their stored sector.
    """
    stored = staged.read(covering=bars).select(
        *BAR_KEY,
        struct(OHLCV).alias("stored_values"),
        col("sector").alias("stored_sector")
    )
    action = when(col("stored_values").isNull(), "inserted").otherwise("updated")
    changes = materialize(
        bars.join(stored, BAR_KEY, "left")
        .filter(~struct(OHLCV).eqNullSafe(col("stored_values")))
        .withColumns({"sector": coalesce("stored_sector", "sector"), "action": action})
        .select(*RAW_BARS.names, "action")
    )
    staged.upsert(changes, BAR_KEY)
    counts = count_rows(
        inserted_rows=changes.filter(col("action") == "inserted"),
        updated_rows=changes.filter(col("action") == "updated"),
    )
    result = MergeResult(changes.select(*BAR_KEY, "action"), **counts)
    logger.info("%s", result)
    return result


def reseed_symbols(raw: Table, histories: DataFrame) -> ReseedResult:
    """Replace all stored rows for the symbols in ``histories`` with the given rows.

    The delete and insert are one atomic write, so an interrupted run leaves a symbol with either
    its old rows or its new rows.
    """
    histories = histories.select(RAW_BARS.names)
    symbols = histories.select("symbol").distinct()
    removed = filter_by_symbols(raw.read(), symbols)
    raw.rewrite(
        removed.unionByName(histories),
        lambda stored: join_lookup(
            stored, symbols, ["symbol"], "left_anti"
        ).unionByName(histories),
    )
    result = ReseedResult(**count_rows(removed_rows=removed, added_rows=histories))
    logger.info("%s", result)
    return result


def expire_landing(
    landing: LandingZone, now: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Drop landed files that are at least ``retention_days`` 24-hour days old as of ``now``.

    Returns the file listing from before the cleanup, with an ``expired`` flag.
    """
    cutoff = timestamp_micros(
        unix_micros(lit(now)) - to_micros(timedelta(days=retention_days))
    )
    files = materialize(
        landing.listing().withColumn("expired", col("written_at") <= cutoff)
    )
    landing.expire(cutoff)
    return files


def apply_retention(
    files: DataFrame,
    raw: DataFrame,
    listing: Table,
    now: Column,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write the listing of files newer than ``retention_days`` and return the expired files.

    Each expired file includes counts of its valid lines and of lines whose day was never loaded
    into the raw table, which would be permanently lost. Deleting the files is left to the storage
    lifecycle policy.
    """
    age_micros = micros_between("written_at", now)
    age_days = call_function("div", age_micros, lit(to_micros(timedelta(days=1))))
    files_with_age = files.withColumn("age_days", age_days.cast("int"))
    listing.replace(files_with_age.filter(col("age_days") < retention_days))

    expired = files_with_age.filter(col("age_days") >= retention_days)
    lines = materialize(parse_landed_bars(expired).select("path", *BAR_KEY))
    loaded_keys = materialize(stored_days(on_dates_of(raw, lines), lines))
    counts = (
        join_lookup(lines, loaded_keys.withColumn("loaded", lit(True)), BAR_KEY, "left")
        .groupBy("path")
        .agg(
            count("*").alias("valid_lines"),
            count_if(col("loaded").isNull()).alias("unloaded_lines"),
        )
    )
    return expired.select("path", "age_days").join(counts, "path", "left").fillna(0)

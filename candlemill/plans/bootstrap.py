"""Bootstrapping of a warehouse in the shared folder from a folder of source tables."""

from pyspark.sql import SparkSession

from candlemill.runtime import fresh_folder
from candlemill.sources.tables import read_table
from candlemill.storage.landing import LandingZone
from candlemill.storage.layout import get_session_grain
from candlemill.storage.warehouse import Warehouse


def create_warehouse(
    spark: SparkSession,
    folder: str,
    with_landed_files: bool = False,
    apply_layout: bool = False,
) -> Warehouse:
    """Create a warehouse whose raw table is seeded from ``ohlcv_raw``.

    Args:
        with_landed_files: Whether to seed the landing zone from ``landed_files`` or leave it empty.
        apply_layout: Whether to rewrite the seed rows in the date, symbol and sector layout that
            appended rows always use. Otherwise they are read in place.
    """
    warehouse = Warehouse(
        spark,
        fresh_folder(spark, "warehouse"),
        get_session_grain(spark),
        landed_files=(
            read_table(spark, folder, "landed_files") if with_landed_files else None
        ),
        raw_bars=read_table(spark, folder, "ohlcv_raw"),
    )
    if apply_layout:
        warehouse.raw.replace(warehouse.raw.inherited)
    return warehouse


def create_landing_zone(
    spark: SparkSession, folder: str, copy_files: bool = False
) -> LandingZone:
    """Create a standalone landing zone from ``landed_files``, either copied or read in place."""
    files = read_table(spark, folder, "landed_files")
    root = fresh_folder(spark, "landing")
    landing = LandingZone(
        spark, root, get_session_grain(spark), None if copy_files else files
    )
    if copy_files:
        landing.whole_files.replace(files)
    return landing

"""Spark session setup, partition sizing, and shared checkpoints that survive executor loss."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Mapping
from functools import reduce
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from candlemill.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TASK_BYTES_SETTING = "spark.candlemill.taskBytes"

# 8 MiB of Parquet holds about half a million bars, which use roughly 60 MB per sort.
_DEFAULT_TASK_BYTES = 8 * 2**20
_MAX_SAMPLED_FILES = 64

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One daily run generates more classes than the default cache limit of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the recommended defaults, overridden by ``settings``.

    The defaults do not affect results, so any other session works too.
    """
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("candlemill").config(map=options).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors (``spark.checkpoint.dir``).

    Only local mode, where all tasks run on one machine, falls back to creating a temporary
    directory, which is removed on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="candlemill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/candlemill-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that downstream steps can reuse the result."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and collect bounded-size SQL aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    checkpointed = materialize(rows.observe(observation, *metric_exprs))
    # Spark prunes an empty input from the plan, along with its observation.
    is_observed = checkpointed.rdd.getNumPartitions() > 0
    return checkpointed, (
        observation.get
        if is_observed
        else checkpointed.agg(*metric_exprs).first().asDict()
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a scanned table has at least one partition per core before expensive parsing.

    Text compresses well, so a few input splits can hold a lot of it. Large tables are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate how many partitions ``rows`` needs to meet the target input bytes per task.

    When there are many input files, their total size is extrapolated from a sample.
    """
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())
    sampled_files = files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    total_bytes = len(files) * fmean(
        [Folder(spark, unquote(file)).size() for file in sampled_files] or [0]
    )
    return math.ceil(
        total_bytes / int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    )


def spread_by(
    rows: DataFrame, *key: str, sized_by: DataFrame | None = None
) -> DataFrame:
    """Repartition ``rows`` by ``key``, scaling the partition count with the input size.

    Spark sizes tasks by shuffle bytes, regardless of how many sorts then buffer all of their rows.
    Downstream windows and aggregations on ``key`` reuse this shuffle. Small inputs are returned
    unchanged. Pass ``sized_by`` to use another DataFrame's input size, for example for checkpointed
    data, which has no input files, or for both sides of a join.
    """
    num_partitions = estimate_partition_count(rows if sized_by is None else sized_by)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(max(num_partitions, parallelism), *key)
        if num_partitions > 1
        else rows
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it can be eliminated."""
    null_columns = ", ".join(f"NULL AS {name}" for name in schema.names)
    return spark.sql(f"SELECT {null_columns} LIMIT 0").to(schema.toNullable())


def count_rows(**dfs: DataFrame) -> dict[str, int]:
    """Count the rows of each named DataFrame in a single Spark job."""
    tagged_dfs = (
        rows.selectExpr(f"{index} AS frame") for index, rows in enumerate(dfs.values())
    )
    count_exprs = [f"count_if(frame = {index})" for index in range(len(dfs))]
    (totals,) = reduce(DataFrame.union, tagged_dfs).selectExpr(count_exprs).collect()
    return dict(zip(dfs, totals))

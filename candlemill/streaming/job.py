"""Base class and shared helpers for the streaming jobs.

Corrections arrive months late and none may be dropped, so a watermark could never evict rows from
a state store. The jobs persist their state in tables instead and merge each micro-batch into the
affected partitions. Spark may replay a batch after a restart; every job is idempotent, so batch
boundaries, arrival order and restarts do not change its result.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlemill.runtime import materialize
from candlemill.sources.tables import read_table
from candlemill.storage.layout import DEFAULT_GRAIN, Grain
from candlemill.storage.table import Table

LABEL_PREFIX = "stream-"


class StreamJob(ABC):
    """Base class for jobs that merge a stream into tables and checkpoint under ``root``.

    Attributes:
        name: Job name used on the command line.
        source: Source table to read as a stream.
        static_tables: Source tables passed to the constructor after ``root``.
    """

    name: ClassVar[str]
    source: ClassVar[str]
    static_tables: ClassVar[tuple[str, ...]] = ()

    def __init__(self, root: str):
        self.root = root

    @classmethod
    def over(
        cls, spark: SparkSession, folder: str, root: str, grain: Grain = DEFAULT_GRAIN
    ) -> Self:
        """Create the job for a folder of source tables. Reuse the same ``root`` to resume."""
        static_dfs = (read_table(spark, folder, name) for name in cls.static_tables)
        return cls(spark, root, *static_dfs, grain)

    @abstractmethod
    def absorb(self, batch: DataFrame, label: str) -> None:
        """Merge one micro-batch. A replayed batch has the same ``label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self._absorb_numbered).trigger(
            **trigger
        )
        return writer.option("checkpointLocation", f"{self.root}/progress").start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that arrived since the last run and return the job's output."""
        self.start(stream).awaitTermination()
        return self.result()

    def _absorb_numbered(self, batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint location; the query ID keeps the labels unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.absorb(batch, f"{LABEL_PREFIX}{query_id}-{batch_id}")


def upsert_by_precedence(
    table: Table, updates: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Upsert ``updates`` into ``table``, keeping the row that ``deduplicate`` selects per key.

    Deduplication is idempotent, so replays are safe. Returns the deduplicated updates, whether or
    not they replaced an existing row.
    """
    deduped = materialize(deduplicate(updates.select(table.schema.names)))
    table.rewrite(
        deduped,
        lambda existing: (
            deduped if table.is_new() else deduplicate(existing.unionByName(deduped))
        ),
    )
    return deduped

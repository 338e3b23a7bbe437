"""Streaming health metrics for fetches from the source API.

Duplicate rows can arrive arbitrarily late. Both jobs detect them with a deduplication table
partitioned by fetch date, so a micro-batch only reads the dates that it contains.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, zeroifnull
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StructType,
    TimestampType,
)

from candlemill.functions.dates import to_micros, micros_between, utc_date, utc_hour
from candlemill.runtime import materialize
from candlemill.schemas import FETCHED_BARS, RESPONSES, SYMBOL, required
from candlemill.sources.responses import check_bodies, distinct_responses
from candlemill.sources.run_modes import LOOKBACK_DAYS, RunMode
from candlemill.storage.folding import CompactingTable
from candlemill.storage.layout import DEFAULT_GRAIN, Grain, by_date, layout_by_symbol
from candlemill.streaming.job import StreamJob

SPAN_GAP = timedelta(hours=48)
# After a longer gap, the next incremental lookback window no longer reaches the previous fetch.
OUTAGE_THRESHOLD = timedelta(days=LOOKBACK_DAYS[RunMode.INCREMENTAL])

_FETCH_DATE = required("fetch_date", DateType(), "UTC day of the fetch")
_HOUR_FIELDS = [
    _FETCH_DATE,
    required("fetch_hour", IntegerType(), "UTC hour of the fetch"),
    RESPONSES["run_mode"],
]
SEEN_RESPONSES = StructType(
    [
        RESPONSES["response_id"],
        *_HOUR_FIELDS,
        SYMBOL,
        RESPONSES["attempt"],
        required("answered", BooleanType(), "Whether the call succeeded"),
        required(
            "usable", BooleanType(), "Whether it also brought a body without an error"
        ),
    ]
)
HOURS = StructType(
    [
        *_HOUR_FIELDS,
        required("responses", LongType(), "Distinct responses"),
        required(
            "transport_failures", LongType(), "Calls that timed out or were refused"
        ),
        required(
            "body_failures", LongType(), "Successful calls with a broken or error body"
        ),
        required("retries", LongType(), "Responses to a second or later attempt"),
        required("symbols", LongType(), "Distinct symbols asked for"),
    ]
)
SEEN_RECORDS = StructType([FETCHED_BARS["record_id"], _FETCH_DATE])
SPANS = StructType(
    [
        SYMBOL,
        required("first_fetch", TimestampType(), "Earliest fetch of the span"),
        required("last_fetch", TimestampType(), "Latest fetch of the span"),
        required("records", LongType(), "Distinct records fetched in the span"),
        required(
            "after_outage",
            BooleanType(),
            "Whether the silence before it can have lost bars",
        ),
    ]
)


class FetchHealth(StreamJob):
    """Counts calls, failures, retries and distinct symbols per run mode and UTC hour."""

    name = "fetch-health"
    source = "api_responses"

    def __init__(self, spark: SparkSession, root: str, grain: Grain = DEFAULT_GRAIN):
        super().__init__(root)
        self.seen = CompactingTable(
            spark,
            f"{root}/seen",
            SEEN_RESPONSES,
            by_date(grain, "fetch_date", ["response_id"]),
        )
        self.hours = CompactingTable(
            spark, f"{root}/hours", HOURS, by_date(grain, "fetch_date", HOURS.names[:2])
        )

    def absorb(self, batch: DataFrame, label: str) -> None:
        time_columns = {
            "fetch_date": utc_date("fetched_at"),
            "fetch_hour": utc_hour("fetched_at"),
        }
        validated = check_bodies(batch).withColumns(time_columns)
        incoming = materialize(
            distinct_responses(validated.select(SEEN_RESPONSES.names))
        )
        self.seen.append(
            incoming.join(self.seen.read(covering=incoming), "response_id", "left_anti")
        )
        # Distinct symbol counts are not additive across batches, so recompute the affected dates.
        by_hour = self.seen.read(covering=incoming).groupBy(
            [field.name for field in _HOUR_FIELDS]
        )
        self.hours.exchange(
            incoming.select("fetch_date").distinct(),
            by_hour.agg(
                count("*").alias("responses"),
                count_if(~col("answered")).alias("transport_failures"),
                count_if(col("answered") & ~col("usable")).alias("body_failures"),
                count_if(col("attempt") > 1).alias("retries"),
                count_distinct("symbol").alias("symbols"),
            ),
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class FetchSpans(StreamJob):
    """Sessionizes each symbol's fetches into spans. A late record can merge two spans."""

    name = "fetch-spans"
    source = "fetched_bars"

    def __init__(self, spark: SparkSession, root: str, grain: Grain = DEFAULT_GRAIN):
        super().__init__(root)
        self.seen = CompactingTable(
            spark,
            f"{root}/seen",
            SEEN_RECORDS,
            by_date(grain, "fetch_date", ["record_id"]),
        )
        self.spans = CompactingTable(spark, f"{root}/spans", SPANS, layout_by_symbol())

    def absorb(self, batch: DataFrame, label: str) -> None:
        fetch_date = utc_date("fetched_at").alias("fetch_date")
        incoming = batch.select("record_id", "symbol", "fetched_at", fetch_date)
        seen = self.seen.read(covering=incoming)
        new_records = materialize(
            incoming.distinct().join(seen, "record_id", "left_anti")
        )
        # The label check prevents double counting on replay. Spans are written first: until the
        # deduplication table is updated, a replay still identifies the same records as new.
        if not self.spans.versions.has(label):
            # No gap within a day can split a span, so pre-aggregate to one row per symbol and day.
            daily_spans = new_records.groupBy("symbol", "fetch_date").agg(
                F.min("fetched_at").alias("first_fetch"),
                F.max("fetched_at").alias("last_fetch"),
                count("*").alias("records"),
            )
            self.spans.rewrite(
                new_records, lambda spans: _merge_spans(spans, daily_spans), label
            )
        self.seen.append(new_records)

    def result(self) -> DataFrame:
        return self.spans.read()


def _merge_spans(spans: DataFrame, daily_spans: DataFrame) -> DataFrame:
    """Merge existing and daily spans that overlap or lie within ``SPAN_GAP`` of each other."""
    intervals = spans.drop("after_outage").unionByName(daily_spans.drop("fetch_date"))
    window = Window.partitionBy("symbol").orderBy("first_fetch")
    previous_end = F.max("last_fetch").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = col("silence")
    return (
        intervals.withColumn(
            "silence", zeroifnull(micros_between(previous_end, "first_fetch"))
        )
        .withColumn("span", count_if(gap > to_micros(SPAN_GAP)).over(window))
        .groupBy("symbol", "span")
        .agg(
            F.min("first_fetch").alias("first_fetch"),
            F.max("last_fetch").alias("last_fetch"),
            F.sum("records").alias("records"),
            (F.max(gap) > to_micros(OUTAGE_THRESHOLD)).alias("after_outage"),
        )
    )

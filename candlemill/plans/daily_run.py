"""The end-to-end daily job, from source responses to the validated fact table."""

import logging
from collections.abc import Iterator
from enum import StrEnum

from pyspark.sql import DataFrame

from candlemill.operators.mart import Layers
from candlemill.operators.quality import MART_TESTS, STAGING_TESTS, require_passed
from candlemill.plans.ingestion import delivered_bars, land, load
from candlemill.sources.run_modes import RunMode
from candlemill.storage.versions import WriteMode
from candlemill.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Stage(StrEnum):
    """The stages of a run, in order. Each ends with a single atomic write."""

    LAND = "land"
    LOAD = "load"
    INDICATORS = "indicators"
    PUBLISH = "publish"


def run_daily(
    warehouse: Warehouse,
    responses: DataFrame,
    tickers: DataFrame,
    mode: RunMode | str = RunMode.INCREMENTAL,
    run_id: str = "",
    stop_after: Stage | str = Stage.PUBLISH,
) -> None:
    """Land and load the responses for ``mode``, then rebuild, test and publish the facts.

    Every stage is safe to retry, so the job can be restarted after an interruption at any point.
    A restart with the same ``run_id`` skips completed work. An unknown mode raises ``ValueError``;
    a failed data test raises ``DataTestError`` and leaves the published facts unchanged.
    """
    mode = RunMode(mode)
    stop_after = Stage(stop_after)
    label = f"{mode}-{run_id}" if run_id else ""
    for stage in _run_stages(warehouse, responses, tickers, mode, label):
        logger.info("The %s run has finished its %s stage.", mode, stage)
        if stage is stop_after:
            return


def _run_stages(
    warehouse: Warehouse,
    responses: DataFrame,
    tickers: DataFrame,
    mode: RunMode,
    label: str,
) -> Iterator[Stage]:
    if warehouse.raw.versions.has(label):
        yield from (Stage.LAND, Stage.LOAD)
    else:
        pending = land(warehouse, delivered_bars(responses, tickers, mode), mode)
        yield Stage.LAND
        load(warehouse, pending, mode, label)
        yield Stage.LOAD

    layers = Layers.over(warehouse.raw.read())
    layers.create_views()
    # A restart reuses its existing draft of the facts, unless the raw table has changed since.
    build_label = label and f"{label}-raw{warehouse.raw.versions.last_number()}"
    draft = warehouse.facts.versions.finished_draft(build_label)
    draft = draft or warehouse.facts.draft(
        layers.facts(), WriteMode.REPLACE, build_label
    )
    facts = warehouse.facts.written_by(draft)
    if not warehouse.ema_rsi.versions.has(build_label):
        # Project the EMA and RSI table's five columns from the draft to avoid recomputing history.
        warehouse.ema_rsi.replace(facts, build_label)
    yield Stage.INDICATORS

    require_passed(
        STAGING_TESTS.results(layers.staged).union(MART_TESTS.results(facts))
    )
    warehouse.facts.publish(draft)
    yield Stage.PUBLISH

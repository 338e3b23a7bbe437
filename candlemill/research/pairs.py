"""Screen symbol pairs for a mean-reverting price spread."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, expr, sort_array

from candlemill.runtime import materialize, spread_by

_SPREAD_METRICS = ["hedge_ratio", "reversion", "t_statistic", "half_life", "z_score"]
# A log series with a standard deviation at or below this is treated as constant.
_MIN_VARIATION = 1e-6
# Maximum pairs per salt bucket. Each bucket joins to one copy of the peer's history.
_PAIRS_PER_SHARE = 256


def compute_spread_statistics(pairs: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute mean-reversion statistics for the spread between each ``symbol`` and ``peer``.

    ``closes`` is the output of ``compute_total_returns``. The spread is the residual from
    regressing the symbol's log prices on the peer's over their shared days. ``reversion`` is the
    slope of the spread's change on its lagged level, reported with its t-statistic and half-life.
    ``z_score`` is the standardized spread on the last shared day.
    """

    def left_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
        left, right = (
            spread_by(df, *join_keys, sized_by=closes) for df in (left, right)
        )
        return left.join(right, list(join_keys), "left")

    record = expr(
        "struct(unix_date(trading_date) AS day, ln(total_return_close) AS log)"
    )
    collected = closes.groupBy("symbol").agg(
        sort_array(collect_list(record)).alias("history")
    )
    histories = materialize(collected.select("symbol", "history.day", "history.log"))
    # Salt skewed peer keys before joining the histories, while each row is still just two symbols.
    row_number = F.row_number().over(Window.partitionBy("peer").orderBy("symbol"))
    salt = ceil(row_number / _PAIRS_PER_SHARE).alias("share")
    salted_pairs = materialize(pairs.select("symbol", "peer", salt))
    peer_keys = salted_pairs.select("peer", "share").distinct()
    peer_histories = left_join(
        peer_keys, histories.toDF("peer", "peer_day", "peer_log"), "peer"
    )
    joined = left_join(
        left_join(salted_pairs, histories, "symbol"), peer_histories, "peer", "share"
    )
    metrics_ddl = ", ".join(f"{name} double" for name in _SPREAD_METRICS)
    return joined.mapInArrow(
        _compute_batch_statistics,
        f"symbol string, peer string, price_days long, {metrics_ddl}",
    )


def _compute_batch_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, metrics = np.zeros(len(batch), int), np.full(
            (len(batch), len(_SPREAD_METRICS)), np.nan
        )
        names = ("day", "log", "peer_day", "peer_log")
        columns = (batch[name].to_numpy(zero_copy_only=False) for name in names)
        for row, (days, logs, peer_days, peer_logs) in enumerate(zip(*columns)):
            if days is not None and peer_days is not None:
                _, idx, peer_idx = np.intersect1d(
                    days, peer_days, True, return_indices=True
                )
                counts[row], metrics[row] = len(idx), _compute_pair_statistics(
                    logs[idx], peer_logs[peer_idx]
                )
        metric_arrays = (pa.array(column, from_pandas=True) for column in metrics.T)
        names = ["symbol", "peer", "price_days", *_SPREAD_METRICS]
        yield pa.record_batch(
            [batch["symbol"], batch["peer"], counts, *metric_arrays], names
        )


def _compute_pair_statistics(
    logs: np.ndarray, peer_logs: np.ndarray
) -> tuple[float, ...] | float:
    if len(logs) < 3 or peer_logs.std(ddof=1) <= _MIN_VARIATION:
        return np.nan
    logs = logs - logs.mean()
    peer_logs = peer_logs - peer_logs.mean()
    hedge_ratio = peer_logs @ logs / (peer_logs @ peer_logs)
    spread = logs - hedge_ratio * peer_logs
    if spread.std(ddof=1) <= _MIN_VARIATION:
        return np.nan
    level, change = spread[:-1], np.diff(spread)
    reversion = level @ change / (level @ level)
    std_error = np.linalg.norm(change - reversion * level) / np.sqrt(
        (len(logs) - 2) * (level @ level)
    )
    t_statistic = reversion / std_error if std_error >= 1e-9 else np.nan
    half_life = (
        -np.log(2) / np.log1p(reversion) if -0.999 < reversion < -1e-6 else np.nan
    )
    return (
        hedge_ratio,
        reversion,
        t_statistic,
        half_life,
        spread[-1] / spread.std(ddof=1),
    )

"""Generate random low-cardinality source tables so that ties and key collisions are common.

All data is synthetic. The bars start before 1970 and include multi-year gaps.
"""

import math
import random
from datetime import date, timedelta

from candlemill.schemas import PRICES
from tests.building import (
    NOON,
    make_corporate_action,
    bar,
    make_response_entry,
    landed,
    make_record,
    make_response,
)

SYMBOLS = ["BNCHMK", *(f"S{index}" for index in range(24))]
SECTORS = ["", "Food", "food"]
DATE_RANGES = {date(1968, 12, 20): 40, date(1969, 12, 1): 70, date(2024, 3, 1): 340}
DAYS = [
    start + timedelta(offset)
    for start, days in DATE_RANGES.items()
    for offset in range(days)
]
EDGE_CASE_PRICES = [None, math.nan, math.inf, 0.0, -1.25, 0.0001, 5e6]


def generate_random_rows(seed: int) -> dict[str, list[dict]]:
    """Return random rows for each source table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_bar(
        symbol: str, trading_date: date, prices: list[float] | None = None
    ) -> dict:
        typical_prices = prices or [1.0, 1.1, 2.0, 2.3]
        values = {
            name: choice(EDGE_CASE_PRICES if rng.random() < 0.04 else typical_prices)
            for name in PRICES
        }
        volume = choice([None, -1, 0, 1, 1, 1, 2, 2, 3, 7, 2**40])
        return bar(
            symbol, trading_date, volume=volume, sector=choice(SECTORS), **values
        )

    def generate_entry(days: list[date]) -> dict:
        return make_response_entry(
            choice(days),
            choice(["1", "1.00005", 2.3, "0", "-2", "NaN", None] * 9 + ["n/a"]),
        )

    def generate_response(index: int) -> dict:
        mode, days = choice(
            [
                ("incremental", recent_days),
                ("incremental", recent_days),
                ("backfill", DAYS),
            ]
        )
        entries = [generate_entry(days) for _ in range(rng.randrange(6))]
        metadata = {
            "run_mode": mode,
            "attempt": choice([1, 2]),
            "http_status": choice([200] * 8 + [None]),
        }
        return make_response(
            index, choice(tickers), entries, fetched_at=choice(timestamps), **metadata
        )

    tickers = [*SYMBOLS[:12], "NEW"]
    recent_days = [
        DAYS[-1] + timedelta(days=offset) for offset in (-300, -90, *range(-4, 12))
    ]
    timestamps = [
        NOON + timedelta(hours=hours) for hours in (0, 12, 60, 109, 229, 350, 9000)
    ]

    raw_bars = []
    for symbol in SYMBOLS:
        prices = choice(
            [None, [rng.uniform(1, 2) for _ in range(30)], [3.3] * 40 + [3.4]]
        )
        sample_rate = choice([0.05, 0.6, 0.95, 0.95])
        start = choice([0, 0, 50, 200, 400])
        for trading_date in DAYS[start : choice([None, None, -20])]:
            if rng.random() < sample_rate:
                raw_bars += [
                    generate_bar(symbol, trading_date, prices)
                    for _ in range(choice([1, 1, 1, 2]))
                ]

    files = {}
    for _ in range(120):
        symbol, trading_date = choice(tickers), choice(recent_days)
        path = f"ticker={symbol}/{choice([f'dt={trading_date}'] * 9 + ['full_history'])}.json"
        lines = [
            generate_bar(symbol, trading_date),
            generate_bar(choice(tickers), choice(recent_days)),
            choice(raw_bars),
            "{",
            "",
        ]
        files[path] = landed(
            path, *rng.choices(lines, k=3), written_at=choice(timestamps)
        )

    action_values = [None, math.nan, -1.0, 0.0, 0.5, 1.0, 2.0]
    bars = (generate_bar(choice(tickers), choice(recent_days)) for _ in range(300))
    tables = {
        "ohlcv_raw": raw_bars,
        "tickers": [
            {"symbol": choice(tickers), "sector": choice(SECTORS)} for _ in range(25)
        ],
        "api_responses": [generate_response(index) for index in range(200)],
        "fetched_bars": [
            make_record(index, choice(timestamps), row)
            for index, row in enumerate(bars)
        ],
        "corporate_actions": [
            make_corporate_action(
                index,
                choice(tickers),
                choice(DAYS[::9]),
                choice(action_values),
                choice(action_values),
            )
            for index in range(150)
        ],
    }
    tables_with_duplicates = {name: rows + rows[::7] for name, rows in tables.items()}
    return tables_with_duplicates | {"landed_files": list(files.values())}

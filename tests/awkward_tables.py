"""Small source tables covering every kind of data quality issue that the jobs must handle.

All data is synthetic, and the malformed response bodies and lines are intentional.
"""

import json
import math
from datetime import UTC, date, datetime, time, timedelta
from itertools import count

import numpy as np

from tests.building import (
    make_corporate_action,
    bar,
    make_response_entry,
    landed,
    to_json_line,
    make_record,
    make_response,
)

# Trading days: weekdays from January 2024 to March 2025, excluding a few holidays.
SESSIONS = [
    session
    for offset in range(440)
    if (session := date(2024, 1, 2) + timedelta(days=offset)).weekday() < 5
    and offset % 97 != 50
]
LAST = SESSIONS[-1]
SECTORS = ["banking", "food", "software"]
# Symbols that sort differently by code point and by UTF-16, or contain special path characters.
ODD_SYMBOLS = ["ＡX", "\U0001f4c8X", "A*[B]{C}=%20:D", "food0", "FOOD0 "]


def build_edge_case_rows() -> dict[str, list[dict]]:
    """Build the rows of each source table, keyed by table name."""
    rng = np.random.default_rng(7)
    raw = _raw_rows(rng)
    return {
        "ohlcv_raw": raw,
        "tickers": _tickers(raw),
        "api_responses": _responses(),
        "landed_files": _landed_files(raw),
        "fetched_bars": _fetched_records(raw, rng),
        "corporate_actions": _corporate_actions(raw, rng),
    }


def _corporate_actions(raw: list[dict], rng: np.random.Generator) -> list[dict]:
    """Build actions with invalid values, conflicts and duplicates, in and around the bar dates."""
    factors = [None, None, None, 1.0, 1.05, 2.0, 0.1, 0.0, -2.0, math.nan, math.inf]
    dividends = [None, 0.25, 0.5, 1.5, 0.0, -1.0, math.nan]
    rows = []
    for symbol in sorted({row["symbol"] for row in raw} | {"NEW"})[::2] + ["BNCHMK"]:
        for offset in [-5, 0, 445, *rng.integers(440, size=6).tolist()]:
            for jitter in rng.integers(2, size=3).tolist():
                effective_date = SESSIONS[0] + timedelta(days=offset + jitter)
                values = (
                    choices[rng.integers(len(choices))]
                    for choices in (factors, dividends)
                )
                recorded_at = _utc_datetime(effective_date, int(rng.integers(2)))
                rows.append(
                    make_corporate_action(
                        len(rows),
                        symbol,
                        effective_date,
                        *values,
                        recorded_at=recorded_at,
                    )
                )
    return rows + rows[::5]


def _days_after_last(days: int) -> date:
    return LAST + timedelta(days=days)


def _utc_datetime(day: date, hour: int) -> datetime:
    return datetime.combine(day, time(hour), UTC)


def _history(
    symbol: str, sector: str, log_returns: np.ndarray, rng: np.random.Generator
) -> list:
    closes = rng.uniform(20, 200) * np.exp(np.cumsum(log_returns))
    opens = closes * np.exp(rng.normal(0, 0.004, len(log_returns)))
    volumes = rng.lognormal(rng.uniform(8, 15), 0.6, len(log_returns))
    return [
        bar(
            symbol,
            session,
            round(close, 4),
            open=round(open_price, 4),
            high=round(max(open_price, close) * 1.004, 4),
            low=round(min(open_price, close) * 0.996, 4),
            volume=int(volume),
            sector=sector,
        )
        for session, open_price, close, volume in zip(
            SESSIONS[-len(log_returns) :], opens, closes, volumes
        )
    ]


def _raw_rows(rng: np.random.Generator) -> list[dict]:
    def sample_noise(stddev: float) -> np.ndarray:
        return rng.normal(0, stddev, len(SESSIONS))

    market_returns = sample_noise(0.007)
    histories = {"BNCHMK": _history("BNCHMK", "index_fund", market_returns, rng)}
    for sector in SECTORS:
        sector_returns = market_returns + sample_noise(0.008)
        for i in range(7):
            symbol = f"{sector.upper()}{i}"
            log_returns = (sector_returns + sample_noise(0.003 + 0.002 * i))[20 * i :]
            histories[symbol] = _history(symbol, sector, log_returns, rng)
    for symbol in ODD_SYMBOLS:
        histories[symbol] = _history(
            symbol, "mining", market_returns[-110:] + sample_noise(0.002)[:110], rng
        )
    for length in (1, 13, 14, 19, 20, 25, 26, 33, 34, 49, 50):
        histories[f"LEN{length}"] = _history(
            f"LEN{length}", "food", sample_noise(0.02)[:length], rng
        )
    histories["FLAT"] = [bar("FLAT", session, 12.34) for session in SESSIONS]
    histories["STILL"] = [bar("STILL", session, 7.1) for session in SESSIONS[-200:]]
    histories["RISING"] = [
        bar("RISING", s, 5.0 + n) for n, s in enumerate(SESSIONS[-120:])
    ]
    histories["DOUBLING"] = [
        bar("DOUBLING", s, 2.0 ** (n - 60)) for n, s in enumerate(SESSIONS[:70])
    ]
    histories["BLANK"] = [
        bar("BLANK", session, None, volume=None) for session in SESSIONS[-60:]
    ]
    histories["TWIN"] = [row | {"symbol": "TWIN"} for row in histories["SOFTWARE0"]]
    _inject_anomalies(histories)
    rows = [row for history in histories.values() for row in history]
    return [rows[index] for index in rng.permutation(len(rows))]


def _inject_anomalies(histories: dict[str, list[dict]]) -> None:
    anomalies = [
        {"close": None},
        {"close": math.nan},
        {"close": math.inf},
        {"close": 0.0},
        {"close": -3.0},
        {"open": None},
        {"high": 1.0},
        {"low": -math.inf},
        {"volume": None},
        {"volume": 0},
        {"volume": -5},
        {"volume": 2**40},
    ]
    for index, anomaly in enumerate(anomalies):
        histories["FOOD1"][30 + 17 * index].update(anomaly)
    for row in (
        histories["FOOD2"][:3] + histories["FOOD2"][90:115] + histories["FOOD2"][-1:]
    ):
        row["close"] = None
    for row in histories["FOOD3"][60:62]:
        row["close"] = -row["close"]
    for start, factor in ((50, 2), (120, 0.1), (200, 3)):
        for row in histories["BANKING2"][start:]:
            row.update(
                {name: row[name] / factor for name in ("open", "high", "low", "close")}
            )
    for row in histories["BANKING3"][40:70]:
        row["sector"] = "food"
    del (
        histories["BANKING1"][100:150],
        histories["BANKING1"][10],
        histories["SOFTWARE3"][-30:],
    )
    histories["BANKING1"].append(
        bar("BANKING1", date(2024, 7, 13), 50.0, sector="banking")
    )
    first, second, third = histories["FOOD0"][-3:]
    conflicts = [
        first | {"open": None},
        second | {"close": math.nan},
        third | {"sector": "banking"},
    ]
    histories["FOOD0"] += conflicts * 2
    histories["BNCHMK"] += (
        histories["BNCHMK"][-30:] * 20 + histories["BNCHMK"][-1:] * 3000
    )


def _tickers(raw: list[dict]) -> list[dict]:
    sectors = {
        row["symbol"]: row["sector"] for row in raw if row["symbol"] != "SOFTWARE6"
    }
    sectors |= {
        "NEW": "food",
        "NEWER": "banking",
        "N*[E]{W}=%20:": "food",
        "UNFETCHED": "food",
    }
    tickers = [
        {"symbol": symbol, "sector": sector} for symbol, sector in sectors.items()
    ]
    return [*tickers, tickers[0], {"symbol": "NEW", "sector": "banking"}]


def _responses() -> list[dict]:
    ids = count(1)

    def build_response(
        symbol: str, *entries: object, day_offset: int = 4, hour: int = 23, **overrides
    ) -> dict:
        time_fields = {
            "run_date": _days_after_last(day_offset),
            "fetched_at": _utc_datetime(_days_after_last(day_offset), hour),
        }
        return make_response(next(ids), symbol, entries, **(time_fields | overrides))

    def build_backfill(symbol: str, sessions: list[date], **overrides: object) -> dict:
        entries = (
            make_response_entry(session, f"{20 + session.day}.5")
            for session in reversed(sessions)
        )
        return build_response(symbol, *entries, run_mode="backfill", **overrides)

    valid_entry = make_response_entry(_days_after_last(3))
    error_body = json.dumps({"code": 429, "message": 'Trop "tôt"', "status": "error"})
    invalid_entries = [
        make_response_entry("2025-02-30"),
        make_response_entry("2025-3-4"),
        make_response_entry("2025-03-04 "),
        make_response_entry(_days_after_last(4), high=None),
        make_response_entry(_days_after_last(4), low="n/a"),
        make_response_entry(_days_after_last(4), "1,204.50"),
        make_response_entry(_days_after_last(4), "1e3"),
        make_response_entry(_days_after_last(4), "12.5\n"),
        make_response_entry(_days_after_last(4), volume="10.5"),
        make_response_entry(_days_after_last(4), volume=10.0),
        make_response_entry(_days_after_last(4), volume=None),
        make_response_entry(_days_after_last(4), volume=str(2**63)),
    ]
    invalid_bodies = [
        None,
        "",
        "<html>502</html>",
        "[]",
        "null",
        '{"values":[{"da',
        "{} trailing",
    ]
    rows = [
        build_response(
            "FOOD0",
            make_response_entry(_days_after_last(4), "1.00005"),
            valid_entry,
            valid_entry,
            make_response_entry(LAST, "99"),
        ),
        build_response(
            "FOOD0",
            make_response_entry(_days_after_last(5)),
            make_response_entry(_days_after_last(4), "2.5"),
            day_offset=5,
        ),
        build_response(
            "FOOD1",
            make_response_entry(_days_after_last(4), "-1.00005"),
            make_response_entry(_days_after_last(3), "NaN"),
            7,
            None,
            hour=0,
        ),
        build_response(
            "FOOD2",
            make_response_entry(
                _days_after_last(4), 12.34567, volume=2**40, note="確認"
            ),
            valid_entry,
        ),
        build_response(
            "FOOD3",
            make_response_entry(_days_after_last(4)),
            make_response_entry(_days_after_last(3), open=None, volume="x"),
        ),
        build_response(
            "BANKING1", make_response_entry(SESSIONS[135], "77.0"), valid_entry
        ),
        build_response("SOFTWARE6", valid_entry),
        build_response("NEW", valid_entry),
        build_response(ODD_SYMBOLS[2], valid_entry),
        build_response("SOFTWARE0", body=error_body),
        build_response("SOFTWARE0", body='{"status":"error"}', attempt=2),
        build_response("SOFTWARE1", body=error_body, http_status=429),
        build_response("SOFTWARE1", valid_entry, http_status=None, attempt=2),
        build_response(
            "SOFTWARE1", make_response_entry(_days_after_last(3), "3.0"), attempt=3
        ),
        build_response("SOFTWARE2"),
        build_response("SOFTWARE2", body='{"status":"ok","values":"none"}'),
        *(build_response("BANKING0", valid_entry, entry) for entry in invalid_entries),
        *(build_response("BANKING2", body=body) for body in invalid_bodies),
        *(
            build_backfill("BANKING2", [], body=body)
            for body in [*invalid_bodies, error_body]
        ),
        build_backfill("NEW", SESSIONS[-30:], day_offset=2),
        build_backfill("NEW", [*SESSIONS[-70:], LAST], day_offset=3),
        build_backfill("NEW", [], day_offset=4),
        build_backfill("N*[E]{W}=%20:", SESSIONS[-25:]),
        build_backfill("LEN13", SESSIONS[:60]),
        build_backfill("FOOD4", [*SESSIONS[-5:], _days_after_last(3)]),
        build_backfill("SOFTWARE6", SESSIONS[:10]),
    ]
    return rows + rows[:3] * 40


def _landed_files(raw: list[dict]) -> list[dict]:
    def build_day_file(
        symbol: str, trading_date: date, *lines: dict | str, **age: int
    ) -> dict:
        written_at = _utc_datetime(_days_after_last(5), 12) - timedelta(**age)
        return landed(
            f"ticker={symbol}/dt={trading_date}.json", *lines, written_at=written_at
        )

    existing_bar = next(
        row for row in raw if (row["symbol"], row["trading_date"]) == ("BNCHMK", LAST)
    )
    new_bar = bar("FOOD2", _days_after_last(3), 55.5)
    invalid_lines = [
        to_json_line(new_bar)[:-9],
        to_json_line(new_bar) + " x",
        to_json_line(new_bar) * 2,
        f"[{to_json_line(new_bar)}]",
        to_json_line(new_bar).replace('"', "'"),
        "null",
        "{}\r",
        new_bar | {"symbol": None},
        new_bar | {"sector": 7},
        new_bar | {"trading_date": "2025-02-30"},
        new_bar | {"trading_date": "2025-3-4"},
        new_bar | {"open": "55.5"},
        new_bar | {"high": "NaN"},
        new_bar | {"low": True},
        new_bar | {"close": [1]},
        new_bar | {"volume": 10.0},
        new_bar | {"volume": 2**63},
    ]
    valid_lines = [
        f" {to_json_line(new_bar)}\r",
        new_bar
        | {
            "high": math.nan,
            "low": -math.inf,
            "open": 3,
            "close": 1e-7,
            "extra": {"a": 1},
        },
        {"symbol": "FOOD2", "trading_date": _days_after_last(3), "sector": "food"},
        existing_bar,
    ]
    return [
        build_day_file(
            "FOOD2",
            _days_after_last(3),
            new_bar,
            "",
            " \r",
            *invalid_lines,
            *valid_lines,
            new_bar,
        ),
        build_day_file("FOOD3", _days_after_last(4)),
        build_day_file(
            "FOOD5",
            _days_after_last(9),
            bar("FOOD5", _days_after_last(9)),
            days=364,
            hours=23,
        ),
        build_day_file(
            "BNCHMK",
            LAST,
            existing_bar,
            existing_bar | {"sector": "x"},
            existing_bar | {"low": 1},
            days=365,
        ),
        build_day_file(
            "GONE", SESSIONS[0], bar("GONE", SESSIONS[0]), "cut", days=400, hours=5
        ),
        landed(
            "ticker=FOOD4/full_history.json",
            *(bar("FOOD4", d) for d in (LAST, _days_after_last(1))),
        ),
        landed(
            "ticker=LEN14/full_history.json",
            *(bar("LEN14", d) for d in SESSIONS[:9] * 2),
        ),
        landed("ticker=LEN19/full_history.json", "broken"),
        landed(
            f"ticker=FOOD0/dt={_days_after_last(3)}.json.tmp",
            bar("FOOD0", _days_after_last(3), 1.0),
        ),
        landed(
            f"old/ticker=FOOD0/dt={_days_after_last(4)}.json",
            bar("FOOD0", _days_after_last(4), 1.0),
        ),
        landed(
            "ticker=FOOD0/notes.txt", "check", written_at=_utc_datetime(SESSIONS[0], 0)
        ),
    ]


def _fetched_records(raw: list[dict], rng: np.random.Generator) -> list[dict]:
    ids = count(1)
    last_closes = {
        row["symbol"]: row["close"] for row in raw if row["trading_date"] == LAST
    }
    rows = []
    for symbol in ("BNCHMK", "FOOD0", "FOOD2", "LEN13", "LEN49", "SOFTWARE6", "NEWER"):
        log_returns = np.where(np.arange(40) % 26 < 13, 0.02, -0.03) + rng.normal(
            0, 0.01, 40
        )
        closes = (last_closes.get(symbol) or 30) * np.exp(np.cumsum(log_returns))
        for run_day in range(3, 35):
            if symbol == "FOOD0" and (10 <= run_day < 16 or run_day in (20, 24, 25)):
                continue
            for offset in range(run_day - 4, run_day + 1):
                close = round(closes[offset] * (0.99 if offset == run_day else 1), 4)
                if _days_after_last(offset).weekday() < 5:
                    row = bar(symbol, _days_after_last(offset), close)
                    rows.append(
                        make_record(
                            next(ids), _utc_datetime(_days_after_last(run_day), 20), row
                        )
                    )
    edge_cases = [
        bar("BANKING1", SESSIONS[140], 66.0),
        bar("BANKING0", SESSIONS[-80], 1.0),
        bar("BANKING0", _days_after_last(3), 2.0, high=math.inf, volume=None),
        bar("BANKING0", _days_after_last(3), 3.0, low=None),
        bar("BANKING0", _days_after_last(4), 0.0),
        bar("BANKING0", _days_after_last(5), 4.0),
        bar("BANKING0", _days_after_last(6), math.nan),
        bar("FLAT", LAST, 12.34),
        bar("UNUSABLE", _days_after_last(3), open=None),
    ]
    rows += [
        make_record(next(ids), _utc_datetime(_days_after_last(7), 1), row)
        for row in edge_cases
    ]
    return rows + rows[::9] + rows[:1] * 400

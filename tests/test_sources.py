"""Tests for parsing responses, landed lines and the ticker list. Malformed inputs are synthetic."""

import math

from candlemill.audits.fetching import summarize_history_depth
from candlemill.sources.landed import validate_lines
from candlemill.sources.run_modes import build_fetch_requests, schedule_calls
from candlemill.sources.tickers import read_ticker_file
from tests.building import bar, day, make_source_df, landed, to_json_line
from tests.comparing import assert_same_rows


def test_line_must_be_exactly_one_json_object(spark):
    line = to_json_line(bar("A", day(0)))
    lines = [
        line,
        f"{line},",
        f"{line},{line}",
        f"{line}]}}",
        f"{line},null",
        f"{line}}}",
        "5",
    ]
    lines += [f"{line},null]}}", f'{line}],"seal":0}}']
    files_df = make_source_df(
        spark, "landed_files", [landed(f"ticker=A/dt={day(0)}.json", *lines)]
    )
    reasons = [
        row.reason for row in validate_lines(files_df).orderBy("line_no").collect()
    ]
    assert reasons == [None] + ["malformed"] * 8


def test_validation_is_consistent_for_canonical_and_noncanonical_json(spark):
    values = [
        "0",
        "-0.5",
        "007",
        "1.",
        "1e2",
        "9" * 18,
        "9" * 19,
        "0." + "1" * 20,
        "null",
        "NaN",
    ]
    values += [
        '"7"',
        '"NaN"',
        '""',
        '"2025-01-06"',
        '"2025-13-01"',
        '"\\u00e4"',
        '"\t"',
        "true",
    ]
    row = bar("A", day(0))
    lines = [
        to_json_line(row | {field: "?"}).replace('"?"', value)
        for field in row
        for value in values
    ]

    def validate(json_lines):
        files_df = make_source_df(
            spark, "landed_files", [landed("ticker=A/full_history.json", *json_lines)]
        )
        return validate_lines(files_df).drop("line")

    assert_same_rows(validate(lines), validate(f" {line}" for line in lines))


def test_parser_limits_nonstandard_numbers_to_nan_and_infinity_and_allows_duplicate_nested_keys(
    spark,
):
    expected_reasons = {
        "+INF": "malformed",
        "-INF": "malformed",
        "+Infinity": "malformed",
        "-Infinity": None,
        "1e+2": None,
        '"+INF"': "bad_number",
        '{"a":1,"a":2}': "bad_number",
        '1, "x": {"a":"INF","a":2}': None,
    }
    lines = [
        to_json_line(bar("INFY", day(0), open="?")).replace('"?"', value)
        for value in expected_reasons
    ]
    files_df = make_source_df(
        spark, "landed_files", [landed("ticker=INFY/full_history.json", *lines)]
    )
    validated_rows = validate_lines(files_df).orderBy("line_no").collect()
    assert [row.reason for row in validated_rows] == list(expected_reasons.values())


def test_read_ticker_file_avoids_yaml_type_coercion(spark, tmp_path):
    path = tmp_path / "symbols.yaml"
    path.write_text(
        "tickers:\n- {symbol: ON, sector: chips}\n- {symbol: 0700, sector: games}\n"
    )
    assert read_ticker_file(spark, str(path)).collect() == [
        ("ON", "chips"),
        ("0700", "games"),
    ]


def test_fetch_requests_use_per_symbol_lookback(spark):
    tickers_df = make_source_df(
        spark, "tickers", [{"symbol": symbol, "sector": "food"} for symbol in "ABCCD"]
    )
    lag_days = {"A": 1, "B": 20, "D": 2500, "Z": 1}
    raw_df = make_source_df(
        spark,
        "ohlcv_raw",
        [bar(symbol, day(-days)) for symbol, days in lag_days.items()],
    )
    assert sorted(build_fetch_requests(tickers_df, raw_df, day(0)).collect()) == [
        ("A", "incremental", day(-5), day(1)),
        ("B", "incremental", day(-19), day(1)),
        ("C", "backfill", day(-1825), day(1)),
        ("D", "incremental", day(-2499), day(1)),
    ]


def test_calls_over_daily_quota_are_deferred_and_backfills_are_scheduled_last(spark):
    tickers_df = make_source_df(
        spark, "tickers", [{"symbol": symbol, "sector": "food"} for symbol in "ABC"]
    )
    raw_df = make_source_df(spark, "ohlcv_raw", [bar("B", day(-1)), bar("C", day(-20))])
    calls_df = schedule_calls(
        build_fetch_requests(tickers_df, raw_df, day(0)), calls_per_day=2
    )
    assert sorted(
        calls_df.select("call_date", "call_no", "symbol", "end_date").collect()
    ) == [
        (day(0), 1, "C", day(1)),
        (day(0), 2, "B", day(1)),
        (day(1), 1, "A", day(2)),
    ]

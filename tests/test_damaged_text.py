"""Fuzz the parsers against Python's json module using randomly corrupted synthetic input."""

import json
import math
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from candlemill.schemas import OHLCV, PRICES
from candlemill.sources.landed import validate_lines
from tests.building import bar, day, make_source_df, landed, to_json_line

JSON_FRAGMENTS = [
    *"\"\\{}[],:.-+eE019 \t\r'/ä",
    "null",
    "true",
    "NaN",
    '"x":1,',
    "{}",
    "[]",
    '""',
    "",
]


def generate_corrupted_texts(texts, count):
    rng = random.Random(11)
    for _ in range(count):
        pattern = rng.choice([r".", r'"[^"]*"|[\w.]+|.'])
        tokens = re.findall(pattern, rng.choice(texts))
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(tokens) + 1)
            tokens[start : start + rng.randint(0, 1)] = [rng.choice(JSON_FRAGMENTS)]
        yield "".join(tokens)


def parse_json_object(text, **options):
    try:
        value = json.loads(text, **options)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if matches_pattern(r"\d{4}-\d\d-\d\d", text)
            else None
        )
    except ValueError:
        return None


def matches_pattern(pattern, text):
    return isinstance(text, str) and re.fullmatch(pattern, text)


def parse_expected_row(text):
    row = parse_json_object(text)
    if row is None:
        return "malformed"
    if not all(
        isinstance(row.get(name), str) for name in ("symbol", "trading_date", "sector")
    ):
        return "missing_required"
    if not parse_date(row["trading_date"]):
        return "bad_date"
    *prices, volume = map(row.get, OHLCV)
    value_types = {type(price) for price in prices} - {float} | {type(volume)}
    if not value_types <= {int, type(None)}:
        return "bad_number"
    prices = [
        price if price is not None and math.isfinite(price) else None
        for price in prices
    ]
    return (
        row["symbol"],
        parse_date(row["trading_date"]),
        *prices,
        volume,
        row["sector"],
    )


def judged_entry(item):
    item = item if isinstance(item, dict) else {}
    if item.get("open") in (None, "NaN") or item.get("close") in (None, "NaN"):
        return "incomplete"
    if not parse_date(item.get("datetime")):
        return "bad_date"
    if not all(matches_pattern(r"-?\d+(\.\d+)?", item.get(name)) for name in PRICES):
        return "bad_price"
    if not matches_pattern(r"-?\d+", item.get("volume")):
        return "bad_volume"
    prices = (
        Decimal(item[name]).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for name in PRICES
    )
    return (parse_date(item["datetime"]), *map(float, prices), int(item["volume"]))


def parse_expected_entries(body):
    response = (
        parse_json_object(body, parse_int=str, parse_float=str, parse_constant=str)
        or {}
    )
    is_valid = response.get("status") != "error" and isinstance(
        response.get("values"), list
    )
    return map(judged_entry, response["values"] if is_valid else [])


def test_corrupted_lines_match_reference_parser(spark):
    lines = list(
        generate_corrupted_texts([to_json_line(bar("A", day(0), 12.5))], 20_000)
    )
    files_df = make_source_df(
        spark, "landed_files", [landed("ticker=A/full_history.json", *lines)]
    )
    validated_rows = validate_lines(files_df).orderBy("line_no").collect()
    for text, row in zip(lines, validated_rows, strict=True):
        assert (row.reason or row[3:-2]) == parse_expected_row(text), text

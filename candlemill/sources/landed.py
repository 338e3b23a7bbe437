"""Landed JSON Lines files: path conventions, parsing, and validation against the raw schema."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, make_valid_utf8, substr

from candlemill.folders import Folder
from candlemill.functions.dates import ISO_DATE_PATTERN, is_in_dates
from candlemill.functions.json_text import (
    unmark_string,
    evaluate_once,
    is_number_or_null,
    parse_iso_date,
    parse_json_object,
    let,
    mark_strings,
    parse_integer,
)
from candlemill.functions.prices import nullify_non_finite_prices
from candlemill.schemas import OHLCV, PRICES, RAW_BARS

# The two path layouts in the landing folder. Files matching neither are ignored.
_DAY_PATH_PATTERN = rf"\Aticker=[^/]+/dt={ISO_DATE_PATTERN}\.json\z"
_HISTORY_PATH_PATTERN = r"\Aticker=[^/]+/full_history\.json\z"

# Canonical line format written by ingestion: all eight fields in order, with the expected types.
_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d{0,17})"
_CANONICAL_VALUE_PATTERNS = {
    "symbol": _STRING_PATTERN,
    "trading_date": _STRING_PATTERN,
    **dict.fromkeys(PRICES, rf"{_INTEGER_PATTERN}(?:\.\d{{1,20}})?|null"),
    "volume": f"{_INTEGER_PATTERN}|null",
    "sector": _STRING_PATTERN,
}
_CANONICAL_FIELDS_PATTERN = ", ?".join(
    f'"{name}": ?(?:{pattern})' for name, pattern in _CANONICAL_VALUE_PATTERNS.items()
)
_CANONICAL_LINE_PATTERN = rf"\A\{{{_CANONICAL_FIELDS_PATTERN}\}}\r?\z"

# Schema of a parsed line. ``mistyped`` flags a numeric field whose value has the wrong type.
_LINE_SCHEMA = (
    "symbol string, trading_date string, open double, high double, low double, close double, "
    "volume bigint, sector string, mistyped boolean"
)
_REJECTION_REASON_SQL = """CASE
    WHEN bar IS NULL THEN 'malformed'
    WHEN bar.symbol IS NULL OR bar.trading_date IS NULL OR bar.sector IS NULL
        THEN 'missing_required'
    WHEN trading_date IS NULL THEN 'bad_date'
    WHEN bar.mistyped THEN 'bad_number'
END"""


def day_path() -> Column:
    """Build the day file path from a row's symbol and trading date."""
    return expr(
        "concat('ticker=', symbol, '/dt=', string(trading_date), '.json') AS path"
    )


def history_path() -> Column:
    """Build the history file path from a row's symbol."""
    return expr("concat('ticker=', symbol, '/full_history.json') AS path")


def filter_day_files(files: DataFrame) -> DataFrame:
    """Filter a file listing to day files."""
    return files.filter(col("path").rlike(_DAY_PATH_PATTERN))


def filter_day_files_by_date(files: DataFrame, dates: Collection[str]) -> DataFrame:
    """Filter a file listing to day files named for one of the given yyyy-MM-dd dates."""
    path_date_sql = "try_cast(left(substring_index(path, '/dt=', -1), 10) AS date)"
    return filter_day_files(files).filter(is_in_dates(path_date_sql, dates))


def filter_history_files(files: DataFrame) -> DataFrame:
    """Filter a file listing to history files."""
    return files.filter(col("path").rlike(_HISTORY_PATH_PATTERN))


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder as a file listing with relative path, modification time and content.

    The path comes from file metadata, so filtering on it prunes files without opening them.
    """
    prefix = f"{Folder(spark, folder).uri().rstrip('/')}/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    path = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    return files.select(
        substr(path, lit(len(prefix) + 1)).alias("path"),
        col("modificationTime").alias("written_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


def validate_lines(files: DataFrame) -> DataFrame:
    """Parse and validate the day and history files, returning one row per non-blank line.

    Lines that match the raw schema have typed values and a null ``reason``. Rejected lines keep
    their text in ``line``. Each line is validated independently, so no shuffle is needed.
    """
    layout = f"""CASE WHEN path RLIKE r'{_DAY_PATH_PATTERN}' THEN 'day'
                      WHEN path RLIKE r'{_HISTORY_PATH_PATTERN}' THEN 'history' END"""
    return (
        files.selectExpr("path", f"{layout} AS layout", "content")
        .filter("layout IS NOT NULL")
        .selectExpr(
            "path", "layout", "posexplode(split(content, char(10))) AS (index, line)"
        )
        .filter(r"line RLIKE r'\S'")
        .selectExpr("*", f"{evaluate_once(_parse_line_sql('line'))} AS bar")
        .selectExpr(
            "*", f"{evaluate_once(parse_iso_date('bar.trading_date'))} AS trading_date"
        )
        .selectExpr("*", f"{_REJECTION_REASON_SQL} AS reason")
        .selectExpr(
            "path",
            "index + 1 AS line_no",
            "layout",
            "bar.symbol",
            "trading_date",
            *(f"bar.{name}" for name in OHLCV),
            "bar.sector",
            r"if(reason IS NULL, NULL, regexp_replace(line, r'\r\z', '')) AS line",
            "reason",
        )
        .withColumns(nullify_non_finite_prices())
    )


def filter_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated_lines.filter("reason IS NULL").drop("line", "reason")


def refused_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their text and rejection reason."""
    return validated_lines.filter("reason IS NOT NULL").select(
        "path", "line_no", "line", "reason"
    )


def parse_landed_bars(files: DataFrame) -> DataFrame:
    """Parse a listing's valid lines into typed bars. Values come from the line, not the path."""
    return filter_valid_lines(validate_lines(files))


def _parse_line_sql(line: str) -> str:
    """Build SQL that parses a line into ``_LINE_SCHEMA``, or null if it is not one JSON object.

    Spark's typed parser coerces 7 to a string and "NaN" to a number, so it is only used for
    canonical lines. Other lines have their strings marked first to preserve the original types.
    """
    prices_sql = ", ".join(
        f"try_cast(field._{price} AS double) AS {price}" for price in PRICES
    )
    volume_sql = parse_integer("field._volume")
    type_checks = [is_number_or_null(f"field._{price}") for price in PRICES]
    type_checks.append(f"(field._volume IS NULL OR {volume_sql} IS NOT NULL)")
    struct_sql = f"""if(field IS NULL, NULL, struct(
        {unmark_string("field._symbol")} AS symbol,
        {unmark_string("field._trading_date")} AS trading_date,
        {prices_sql},
        {volume_sql} AS volume,
        {unmark_string("field._sector")} AS sector,
        NOT ({" AND ".join(type_checks)}) AS mistyped))"""
    fields_sql = parse_json_object(
        "marked", ", ".join(f"_{name} string" for name in RAW_BARS.names)
    )
    return f"""if({line} RLIKE r'{_CANONICAL_LINE_PATTERN}',
        from_json({line}, '{_LINE_SCHEMA}'),
        {let("field", let("marked", mark_strings(line), fields_sql), struct_sql)})"""

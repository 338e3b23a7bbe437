"""Strict parsing of JSON documents and their values.

These functions take and return Spark SQL expression strings. Parser expressions are large, and
passing a single string to Spark is much faster than making hundreds of Column API calls.
"""

from candlemill.functions.dates import ISO_DATE_PATTERN

# The JSON number grammar, plus the nonstandard NaN that some serializers emit.
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?|NaN"
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# Reject +INF, -INF and +Infinity, which Spark's parser would otherwise accept as numbers.
_NO_NONSTANDARD_INFINITY_PATTERN = rf"\A(?:[^\x22I+]++|{_STRING}|I(?!NF)|\+(?!I))*+\z"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'unreadable')"
)


def evaluate_once(expr: str) -> str:
    """Wrap ``expr`` in a single-row generator so that it is evaluated only once.

    Catalyst inlines a plain expression into every downstream filter that references it, which
    would parse the same text repeatedly. It does not push those filters through a generator.
    """
    return f"explode(array({expr}))"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_json_object(text: str, fields: str) -> str:
    """Parse exactly one JSON object into a struct of ``fields``, or return null if invalid.

    Unquoted NaN and Infinity are accepted as numbers. ``from_json`` ignores trailing content after
    the closing brace, so the input is wrapped in an envelope that ends with its hash. The parser
    reaches that hash only if there is no trailing content.
    """
    envelope = f"""from_json(
        concat('{{"items":[', {text}, '],"seal":', string(xxhash64({text})), '}}'),
        'items array<struct<{fields}>>, seal bigint, unreadable string',
        {_STRICT_JSON_OPTIONS})"""
    is_valid = f"doc.unreadable IS NULL AND size(doc.items) = 1 AND doc.seal = xxhash64({text})"
    may_contain_inf = f"contains({text}, 'INF') OR contains({text}, '+I')"
    has_valid_literals = f"(NOT ({may_contain_inf}) OR {text} RLIKE r'{_NO_NONSTANDARD_INFINITY_PATTERN}')"
    return let(
        "doc",
        envelope,
        f"if({is_valid} AND {has_valid_literals}, get(doc.items, 0), NULL)",
    )


def quote_numbers(text: str, fields: list[str]) -> str:
    """Quote the numeric values of ``fields`` in a JSON string to preserve precision on parsing."""
    pattern = rf'"({"|".join(fields)})"[ \t\r\n]*:[ \t\r\n]*({_NUMBER})'
    return f"""regexp_replace({text}, r'{pattern}', '"$1":"$2"')"""


def mark_strings(text: str) -> str:
    """Prefix every string in a JSON document, including keys, with an underscore.

    Spark reads non-string values into string fields as JSON text, so the prefix distinguishes
    7 from "7".
    """
    return f"""regexp_replace({text}, r'{_STRING}', '"_$1"')"""


def unmark_string(marked_value: str) -> str:
    """Strip the prefix added by ``mark_strings``, or return null for non-string values."""
    return f"if(startswith({marked_value}, '_'), substr({marked_value}, 2), NULL)"


def is_number_or_null(marked_value: str) -> str:
    """Check whether a value from ``mark_strings`` is missing, null or an unquoted number."""
    return rf"NOT nvl({marked_value} RLIKE r'^(?:[_{{\[]|true|false)', false)"


def parse_iso_date(text: str) -> str:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return _if_full_match(
        text, f"(?!0000){ISO_DATE_PATTERN}", f"try_cast({text} AS date)"
    )


def parse_decimal(text: str, scale: int) -> str:
    """Parse digits with an optional minus sign and fraction as a double, or null if malformed.

    Rounding to ``scale`` uses decimal arithmetic, so ties round exactly away from zero.
    """
    rounded = f"double(try_cast({text} AS decimal(38, {scale})))"
    return _if_full_match(
        text, r"-?\d+(?:\.\d+)?", f"nvl({rounded}, try_cast({text} AS double))"
    )


def parse_integer(text: str) -> str:
    """Parse digits with an optional minus sign as a bigint, or null if malformed or out of range."""
    return _if_full_match(text, r"-?\d+", f"try_cast({text} AS bigint)")


def _if_full_match(text: str, pattern: str, value: str) -> str:
    return rf"if({text} RLIKE r'\A{pattern}\z', {value}, NULL)"

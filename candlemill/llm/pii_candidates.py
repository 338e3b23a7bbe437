"""Column expressions that find candidate PII spans and extract their features.

Every pattern runs in linear time and constant stack space: quantifiers are possessive or bounded,
and lookbehinds prevent a failed match from being retried at each of its characters.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    flatten,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from candlemill.llm.array_columns import let, exclusive_scan
from candlemill.llm.boosted_trees import NUM_FEATURE_VALUES

KINDS = ("email", "ip", "card", "phone")

# Context keywords for each PII kind, keywords for non-PII identifiers, and units that follow amounts.
_CUES = {
    "email": "e-?mail|mail|write|contact|reach|reply|correo|courriel",
    "ip": "ip|ipv6|host|server|client|address|gateway|login",
    "card": "card|visa|mastercard|amex|credit|debit|kreditkarte|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|whatsapp|telefon|téléphone|teléfono",
}
_NON_PII_CUES = (
    "order|invoice|isbn|serial|tracking|ticket|version|build|part|sku|id|ref|total|mac"
)
_UNITS = "usd|eur|dollars|euros|km|kg|bytes|ms|people|views"

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_BRACKETED_AT = r" ?[\[({]at[\])}] ?"
_BRACKETED_DOT = r" ?[\[({](?:dot|\.)[\])}] ?"
# Do not treat "at" as an obfuscated @ when it precedes a bare IP address.
_PLAIN_AT = r" at (?![0-9]++(?:\.[0-9]++){3}(?!\.?[\w-]))"
_NEXT_LABEL = rf"(?:{_BRACKETED_DOT}| dot |\.)[\w-]++"
# Prefilter: every obfuscated email contains this, and it is cheaper to match than the full pattern.
_OBFUSCATED_EMAIL_HINT = rf"(?i)at(?:[\])}}] ?| )[\w-]++{_NEXT_LABEL}"
_CONTEXT_CHARS = 32
_MATCH_DELIMITER = "\x00"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    return (
        aggregate(transform(digits, weight_digit), lit(0), lambda acc, x: acc + x) % 10
        == 0
    )


class _CandidateGenerator(NamedTuple):
    """A regex for one PII kind, applied only to texts that pass the ``hint`` prefilter.

    Base generators also have a ``confirms`` validator, which accepts a match as PII or drops it.
    """

    kind: str
    hint: str
    pattern: str
    confirms: Callable[[Column], Column] | None = None


_CANDIDATE_GENERATORS = (
    _CandidateGenerator(
        "email",
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    _CandidateGenerator(
        "ip",
        "digit",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    _CandidateGenerator(
        "card",
        "digit",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: length(_extract_digits(value)).between(14, 19)
        & _passes_luhn(value),
    ),
    _CandidateGenerator(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
    # Email addresses in any Unicode script, or with spaces around the @.
    _CandidateGenerator(
        "email",
        "at_sign",
        r"(?<![\pL\pN._%+-])[\pL\pN._%+-]++ ?@ ?[\pL\pN-]++(?:\.[\pL\pN-]++)++",
    ),
    # Email addresses obfuscated to evade scrapers.
    _CandidateGenerator(
        "email",
        "spelled",
        rf"(?i)(?<![\w.+-])[\w.+-]++(?:{_BRACKETED_AT}|{_PLAIN_AT})[\w-]++(?:{_NEXT_LABEL})++",
    ),
    # IPv6, and IPv4 with bracketed dots.
    _CandidateGenerator(
        "ip", "digit", r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}+:){2,7}[0-9a-f]{1,4}+(?![\w:])"
    ),
    _CandidateGenerator(
        "ip", "digit", rf"(?<![0-9])[0-9]{{1,3}}+(?:{_BRACKETED_DOT}[0-9]{{1,3}}+){{3}}"
    ),
    # Card numbers that are mistyped, use unusual separators or are adjacent to other numbers.
    _CandidateGenerator("card", "digit", r"(?<![0-9])[0-9]{13,19}+(?![0-9])"),
    _CandidateGenerator(
        "card",
        "digit",
        r"(?<![0-9])[0-9]{4}([ ./-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    # National phone numbers, in three groups or in pairs.
    _CandidateGenerator(
        "phone",
        "digit",
        r"(?<![0-9+])(?:\([0-9]{2,5}\)|[0-9]{2,5})[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
    ),
    _CandidateGenerator(
        "phone", "digit", r"(?<![0-9])0[0-9](?:[ .][0-9]{2}){4}(?![0-9])"
    ),
)


def find_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators, including overlapping ones.

    Each candidate has a ``kind``, ``start`` and ``end`` (zero-based code point offsets, end
    exclusive), a ``base`` flag that marks validated matches, and its ``features``.
    """

    def find_all_matches(clean_text: Column) -> Column:
        hints = struct(
            clean_text.contains("@").alias("at_sign"),
            clean_text.rlike("[0-9]").alias("digit"),
            clean_text.rlike(_OBFUSCATED_EMAIL_HINT).alias("spelled"),
        )

        def run_generators(hint_flags: Column) -> Column:
            generator_ids = sequence(lit(0), lit(len(_CANDIDATE_GENERATORS) - 1))
            matches = transform(
                generator_ids, lambda i: _find_matches(clean_text, hint_flags, i)
            )
            return flatten(array_compact(matches))

        return let(hints, run_generators)

    def build_candidate(match: Column) -> Column:
        span_fields = (
            match[name].alias(name) for name in ("kind", "start", "end", "base")
        )
        return struct(*span_fields, _extract_features(match).alias("features"))

    sanitized = replace(coalesce(text, lit("")), lit(_MATCH_DELIMITER), lit("\x01"))
    return transform(let(sanitized, find_all_matches), build_candidate)


def _find_matches(text: Column, hints: Column, generator_id: Column) -> Column:
    """Return one generator's leftmost matches, with their offsets and surrounding context.

    Each match is wrapped in delimiters, so splitting yields alternating gaps and matches.
    ``generator_id`` is a column so that the query plan has these steps once, not once per generator.
    """

    def dispatch(
        selector: Callable[[_CandidateGenerator], Column | str | bool],
    ) -> Column:
        return coalesce(
            *(
                when(generator_id == i, selector(g))
                for i, g in enumerate(_CANDIDATE_GENERATORS)
            )
        )

    def delimit_matches(generator: _CandidateGenerator) -> Column:
        delimited = regexp_replace(
            text, generator.pattern, f"{_MATCH_DELIMITER}$0{_MATCH_DELIMITER}"
        )
        return when(hints[generator.hint], delimited)

    def locate_matches(parts: Column) -> Column:
        def build_match(start: Column, index: Column) -> Column:
            fields = struct(
                dispatch(lambda generator: generator.kind).alias("kind"),
                generator_id.alias("generator"),
                start.alias("start"),
                (start + length(parts[index])).alias("end"),
                dispatch(lambda generator: generator.confirms is not None).alias(
                    "base"
                ),
                parts[index].alias("value"),
                right(parts[index - 1], lit(_CONTEXT_CHARS)).alias("before"),
                left(parts[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )
            is_valid = dispatch(
                lambda generator: not generator.confirms
                or generator.confirms(parts[index])
            )
            return when((index % 2 == 1) & is_valid, fields)

        starts = exclusive_scan(
            transform(parts, lambda part: length(part)), lambda acc, x: acc + x
        )
        return when(size(parts) > 1, array_compact(transform(starts, build_match)))

    return let(split(dispatch(delimit_matches), _MATCH_DELIMITER), locate_matches)


def _extract_features(match: Column) -> Column:
    """Encode a match's format and surrounding context as an array of small integers."""
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(rf"(?iU)\b(?:{cues})\b")

    kind_cue_flags = (
        when(match["kind"] == kind, is_preceded_by(cues))
        for kind, cues in _CUES.items()
    )
    count_patterns = ("[0-9]", r"\pL", "[0-9]+", r"\.", "-", " ", ":", "::", r"[\[({]")
    features = [
        match["generator"],
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in count_patterns),
        length(regexp_extract(value, "^[0-9]*", 0)),
        length(regexp_extract(reverse(value), "^[0-9]*", 0)),
        value.rlike(r"^\(?0"),
        value.rlike("^[3-6]"),
        value.rlike(r"[\W]\pL{2,6}$"),
        (match["kind"] == "card") & _passes_luhn(value),
        coalesce(*kind_cue_flags),
        is_preceded_by(_NON_PII_CUES),
        before.rlike(r"(?:[\pL\pN_/#$€£]|\pN[.,-])\z"),
        after.rlike(r"^(?:[\pL\pN_/]|[.,-]\pN)"),
        before.rlike(r"\pN \z") | after.rlike(r"^ \pN"),
        after.rlike(rf"(?i)^ ?(?:{_UNITS})\b"),
    ]
    return array(
        *(
            least(feature.cast("int"), lit(NUM_FEATURE_VALUES - 1))
            for feature in features
        )
    )

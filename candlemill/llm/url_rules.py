"""URL allow and block rules, indexed by their rarest literal token.

A URL's tokens are its runs of ASCII letters and digits. Each rule is indexed by one token that all
matching URLs must contain, choosing the least frequent in the input table. URLs are joined to the
index on their tokens, so regular expressions are evaluated only for candidate rules.
"""

import re
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_like,
    split,
    struct,
    when,
)

from candlemill.llm.frames import ascii_lower
from candlemill.operators.joining import broadcast_if_small
from candlemill.runtime import materialize

Verdict = Literal["allow", "block"]

# Added to every URL's tokens, so rules with no literal token are evaluated against all URLs.
_CATCH_ALL_KEY = ""
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_RULES_SCHEMA = (
    "is_site boolean, name string, verdict string, regex string, tokens array<string>"
)


class UrlRule(NamedTuple):
    """A rule built by ``site_rule`` or ``pattern_rule``, matched against a URL minus its scheme."""

    is_site: bool
    name: str
    verdict: Verdict
    regex: str
    tokens: list[str]


def site_rule(verdict: Verdict, host: str, path: str = "/") -> UrlRule:
    """Build a rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""
    host = host.encode().lower().decode()
    regex = rf"^(?:[^/?#]*\.)?{_escape_regex(host)}(?![^/?#]){_escape_regex(path)}"
    return UrlRule(True, host + path, verdict, regex, _whole_tokens(f"^{host}^{path}"))


def pattern_rule(verdict: Verdict, pattern: str) -> UrlRule:
    """Build a rule matching URLs that contain ``pattern``, ignoring ASCII case.

    ``*`` matches any characters, ``^`` matches a non-alphanumeric character or either end of the
    URL, and a leading ``||`` anchors the pattern to the start of the host or one of its labels.
    """
    wildcards = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\z)"}
    anchor = r"^(?:[^/?#]*\.)?" if pattern.startswith("||") else ""
    body = "".join(
        wildcards.get(char) or _escape_regex(char)
        for char in pattern.removeprefix("||")
    )
    return UrlRule(
        False, pattern, verdict, f"(?is){anchor}{body}", _whole_tokens(pattern)
    )


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each distinct ``(page_id, url)`` with its ``host``, ``path`` and ``verdict``.

    The longest matching site rule takes precedence and is reported in ``rule``. Otherwise the
    longest matching pattern rule applies and is reported in ``pattern``. Ties resolve to block, and
    unmatched URLs are allowed.

    The host is the ASCII-lowercased text between the first ``://`` and the next ``/``, ``?`` or
    ``#``. A URL that is null or lacks ``://`` has an empty host and path. Null ids are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    url = coalesce("url", lit(""))
    host, path, suffix = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    url_parts = {"host": ascii_lower(host), "path": path, "rest": suffix}
    urls = pages.select("page_id", "url").withColumns(url_parts)
    target = concat("host", "path", "rest")
    tokens = array_union(
        split(ascii_lower(target), "[^a-z0-9]+"), lit([_CATCH_ALL_KEY])
    )
    url_tokens = urls.withColumn("token", explode_outer(tokens))

    rule_index = broadcast_if_small(
        materialize(index_rules(rules, url_tokens.select("token")))
    )
    join_condition = (url_tokens["token"] == rule_index["key"]) & regexp_like(
        target, rule_index["regex"]
    )
    precedence = struct("is_site", length("name"), "verdict", "name")
    best_matches = (
        url_tokens.join(rule_index, join_condition, "left")
        .filter(rule_index["key"].isNotNull() | (url_tokens["token"] == _CATCH_ALL_KEY))
        .groupBy("page_id", "url", "host", "path")
        .agg(F.max(precedence).alias("best"))
    )
    best_rule = col("best")
    return best_matches.withColumns(
        {
            "rule": when(best_rule["is_site"], best_rule["name"]),
            "pattern": when(~best_rule["is_site"], best_rule["name"]),
            "verdict": coalesce(best_rule["verdict"], lit("allow")),
        }
    ).drop("best")


def index_rules(rules: Sequence[UrlRule], url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its join ``key``: its least frequent token in ``url_tokens``."""
    rules_df = url_tokens.sparkSession.createDataFrame(list(rules), _RULES_SCHEMA)
    rule_tokens = rules_df.withColumn("token", explode("tokens"))
    candidate_tokens = broadcast_if_small(rule_tokens.select("token"))
    token_counts = (
        url_tokens.join(candidate_tokens, "token", "left_semi").groupBy("token").count()
    )
    rarest_token = F.min(struct(coalesce("count", lit(0)), -length("token"), "token"))[
        "token"
    ]
    by_rule = rule_tokens.join(token_counts, "token", "left").groupBy(
        "is_site", "name", "verdict", "regex"
    )
    return by_rule.agg(rarest_token.alias("key"))


def _escape_regex(text: str) -> str:
    return re.sub(r"[!-/:-@\[-`{-~]", r"\\\g<0>", text)


def _whole_tokens(pattern: str) -> list[str]:
    """Return the pattern's tokens that must appear as complete tokens in any matching URL."""
    tokens = re.findall(r"(?<=[^*A-Za-z0-9])[A-Za-z0-9]+(?=[^*A-Za-z0-9])", pattern)
    return [token.lower() for token in tokens] or [_CATCH_ALL_KEY]

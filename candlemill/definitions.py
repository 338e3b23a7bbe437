"""Reference implementations of the queries in DuckDB SQL.

The definitions live in each package's ``sql`` folder and share no code with the Spark jobs that
are tested against them. Each file declares its dependencies in a ``-- uses:`` line. The
``facts_of(rows)`` macro expands to ``indicator_mart`` with ``rows`` in place of the raw table.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def is_defined(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def text_of(name: str) -> str:
    """Read a SQL definition and expand its macros, without inlining its declared dependencies."""
    return re.sub(
        r"\bfacts_of\((\w+)\)",
        _expand_facts_call,
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )


def resolve_dependencies(sql: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    direct = (
        " ".join(re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE))
        .replace(",", " ")
        .split()
    )
    return list(
        dict.fromkeys(
            dep
            for name in direct
            for dep in [*resolve_dependencies(text_of(name)), name]
        )
    )


def inline_dependencies(sql: str) -> str:
    """Inline a statement's dependencies as CTEs so that it requires only the source tables."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{text_of(name)})"
        for name in resolve_dependencies(sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def _expand_facts_call(call: re.Match[str]) -> str:
    mart_sql = re.sub(r"--.*", "", inline_dependencies(text_of("indicator_mart")))
    return f"({mart_sql.replace('ohlcv_raw', call[1])})"

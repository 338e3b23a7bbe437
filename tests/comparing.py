"""Expected results computed with DuckDB, and order-insensitive table comparison."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill import definitions
from candlemill.sources.tables import SOURCE_SCHEMAS


class ExpectedResults:
    """Evaluates the SQL definitions against a folder of source tables and caches the results."""

    def __init__(self, folder: str):
        self._connection = duckdb.connect()
        self._evaluated: set[str] = set()
        for name in SOURCE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            file_glob = str(path / "*.parquet" if path.is_dir() else path)
            self._connection.read_parquet(file_glob).to_view(name)

    def table(self, name: str) -> pa.Table:
        """Return the result of the named SQL definition."""
        return self.sql(f"FROM {name}", name)

    def sql(self, statement: str, *dependencies: str, **results: pa.Table) -> pa.Table:
        """Run SQL on the source tables, the definitions in ``dependencies`` and ``results``."""
        for name, result in results.items():
            self._connection.register(name, result)
        for name in definitions.resolve_dependencies(
            f"-- uses: {', '.join(dependencies)}"
        ):
            if name not in self._evaluated:
                self._connection.execute(
                    f"CREATE TABLE {name} AS {definitions.text_of(name)}"
                )
                self._evaluated.add(name)
        return self._connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, in any row order and within a float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_array_equal(
                actual_col.is_null(), expected_col.is_null(), f"nulls in {name}"
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            np.testing.assert_array_equal(
                actual_col.to_pylist(), expected_col.to_pylist(), name
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition(",")[0]) for field in table.schema]


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])

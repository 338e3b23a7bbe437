"""Read, append, overwrite and merge operations on a folder of Parquet or JSON files.

Versions, dates and buckets are ordinary partition folders, which Spark discovers and prunes.
"""

from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, StructField, StructType

from candlemill.folders import Folder
from candlemill.functions.dates import collect_distinct_dates, is_in_dates
from candlemill.operators.joining import broadcast_if_small
from candlemill.runtime import empty_dataframe
from candlemill.storage.layout import Layout, UnshuffledLayout
from candlemill.storage.versions import WriteMode, Version, VersionLog

Check = Callable[[DataFrame], object]

# In a write's list of replaced partitions, "from=<day>" covers all rows on or after that day.
_FROM_DATE_PREFIX = "from="


class Table:
    """A file-based table with a declared schema and atomic writes.

    A table starts empty, or with the ``inherited`` rows of an existing table, read in place.
    ``layout`` applies to the first write and to full overwrites; other writes keep the stored one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: Layout = Layout(),
        file_format: str = "parquet",
        inherited: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.versions = VersionLog(self.folder)
        self.schema = schema
        self.layout = layout
        self.file_format = file_format
        self.inherited = inherited

    def is_new(self) -> bool:
        """Return whether the table has no published versions and no inherited data."""
        return self.inherited is None and not self.versions.published()

    def scan(self, ignoring: Collection[Version] = ()) -> tuple[DataFrame, Layout]:
        """Return the rows, including ``version`` and partition columns, and their stored layout."""
        live = [version for version in self.versions.live() if version not in ignoring]
        is_replaced = live and live[0].effect is WriteMode.REPLACE
        return self._scan(live, None if is_replaced else self.inherited)

    def read(self, covering: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to the dates in ``covering``."""
        if covering is None or self.is_new():
            return self.scan()[0].selectExpr(self.schema.names)
        return self.read_dates(collect_distinct_dates(covering, self.layout.date))

    def read_dates(
        self, dates: Collection[str], ignoring: Collection[Version] = ()
    ) -> DataFrame:
        """Read the rows for the given yyyy-MM-dd dates, excluding the versions in ``ignoring``."""
        df, layout = self.scan(ignoring)
        periods = (
            ", ".join(layout.grain.first_day(f"DATE '{day}'") for day in dates)
            or "NULL"
        )
        filtered = df.filter(f"{layout.grain} IN ({periods})").filter(
            is_in_dates(layout.date, dates)
        )
        return filtered.selectExpr(self.schema.names)

    def read_from(self, start_day: int) -> DataFrame:
        """Read the rows on or after ``start_day``, given in days since the Unix epoch."""
        (df, layout), start_sql = self.scan(), f"date_from_unix_date({start_day})"
        if layout.grain:
            df = df.filter(f"{layout.grain} >= {layout.grain.first_day(start_sql)}")
        return df.filter(f"{layout.date} >= {start_sql}").selectExpr(self.schema.names)

    def read_onward(self, start_dates: DataFrame) -> DataFrame:
        """Read each bucket starting at the earliest date in ``start_dates`` for its symbols."""
        df, layout = self.scan()
        if not self.is_new():
            buckets = layout.with_folders(start_dates).groupBy(
                expr(f"int({layout.bucket})")
            )
            min_dates = buckets.agg(expr(f"string(min({layout.date}))")).collect()
            cases = "".join(
                f" WHEN {bucket} THEN DATE '{day}'" for bucket, day in min_dates
            )
            start_sql = (
                f"CASE {layout.bucket}{cases} END" if min_dates else "date(NULL)"
            )
            df = df.filter(f"{layout.grain} >= {layout.grain.first_day(start_sql)}")
            df = df.filter(f"{layout.date} >= {start_sql}")
        return df.selectExpr(self.schema.names)

    def written_by(self, *versions: Version) -> DataFrame:
        """Read the table using only the given versions, whether or not they are published."""
        return self._scan(versions)[0].selectExpr(self.schema.names)

    def draft(self, df: DataFrame, mode: WriteMode, label: str = "") -> Version:
        """Write ``df`` as a version that is invisible to readers until it is published."""
        layout = self.layout if mode is WriteMode.REPLACE else self.scan()[1]
        return self._write(df, self.versions.new(mode, label), layout)

    def publish(self, draft: Version) -> None:
        """Commit a draft version to the table."""
        self.versions.publish(draft)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self._finish(self.draft(df, WriteMode.APPEND, label))

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        check: Check | None = None,
        in_place: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, unless ``check`` raises.

        ``in_place`` skips the layout's shuffle. Use it when each task writes to few partitions.
        """
        if in_place:
            version = self.versions.new(WriteMode.REPLACE, label)
            layout = UnshuffledLayout(**vars(self.layout))
            return self._finish(self._write(df, version, layout), check)
        return self._finish(self.draft(df, WriteMode.REPLACE, label), check)

    def replace_from(
        self, start_day: int, df: DataFrame, label: str = "", check: Check | None = None
    ) -> DataFrame:
        """Like ``replace``, for dates on or after ``start_day`` (days since the Unix epoch)."""
        draft = self.draft(df, WriteMode.REPLACE_PARTITIONS, label)
        self.versions.note_replaced(draft, [f"{_FROM_DATE_PREFIX}{start_day}"])
        return self._finish(draft, check)

    def rewrite(
        self,
        covering: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str = "",
        check: Check | None = None,
    ) -> None:
        """Overwrite only the partitions that the rows of ``covering`` belong to.

        ``transform`` maps their existing rows to new rows, which must stay in the same partitions.
        """
        df, layout = self.scan()
        partitions = [] if self.is_new() else layout.partitions_of(covering)
        existing = df.filter(layout.partition().isin(partitions)).selectExpr(
            self.schema.names
        )
        draft = self.draft(transform(existing), WriteMode.REPLACE_PARTITIONS, label)
        self.versions.note_replaced(draft, partitions)
        self._finish(draft, check)

    def exchange(
        self,
        keys: DataFrame,
        df: DataFrame,
        label: str = "",
        check: Check | None = None,
    ) -> None:
        """Delete the rows that match the distinct ``keys`` and insert ``df``."""

        def delete_and_insert(existing: DataFrame) -> DataFrame:
            if self.is_new():
                return df
            unmatched = existing.join(
                broadcast_if_small(keys), keys.columns, "left_anti"
            )
            return unmatched.unionByName(df.selectExpr(self.schema.names))

        self.rewrite(keys, delete_and_insert, label, check)

    def upsert(
        self,
        df: DataFrame,
        key_columns: list[str],
        label: str = "",
        check: Check | None = None,
    ) -> None:
        """Upsert ``df`` on ``key_columns``. ``df`` is evaluated more than once."""
        self.exchange(df.select(key_columns), df, label, check)

    def _write(self, df: DataFrame, version: Version, layout: Layout) -> Version:
        df = df.selectExpr(*map(_enforce_not_null_sql, self.schema)).to(
            self.schema.toNullable()
        )
        writer = (
            layout.arrange(df)
            .write.partitionBy(*layout.folders)
            .options(**self._options())
        )
        writer.save(f"{self.folder.path}/{version.folder}", self.file_format)
        return version

    def _finish(self, draft: Version, check: Check | None = None) -> DataFrame:
        written = self.written_by(draft)
        if check:
            check(written)
        self.publish(draft)
        return written

    def _scan(
        self, versions: Sequence[Version], inherited: DataFrame | None = None
    ) -> tuple[DataFrame, Layout]:
        reader = self.spark.read.options(basePath=self.folder.path, **self._options())
        paths = [f"{self.folder.path}/{version.folder}" for version in versions]
        df = reader.load(paths, self.file_format, self.schema) if paths else None
        has_files = df is not None and "version" in df.columns
        layout = self.layout.as_stored(df.columns) if has_files else self.layout
        if inherited is not None or not has_files:
            base_df = (
                empty_dataframe(self.spark, self.schema)
                if inherited is None
                else inherited
            )
            base_df = layout.with_folders(
                base_df.selectExpr(*self.schema.names, "'0' AS version")
            )
            df = df.unionByName(base_df) if has_files else base_df
        predicates = []
        for index, version in enumerate(versions):
            if replaced := self.versions.replaced_by(version):
                newer = _to_sql_list(v.name for v in versions[index:])
                predicates.append(
                    f"(version IN ({newer}) OR NOT ({_replaced_rows_predicate(replaced, layout)}))"
                )
        return df.filter(" AND ".join(predicates)) if predicates else df, layout

    def _options(self) -> dict[str, str]:
        if self.file_format == "json":
            return {"ignoreNullFields": "false", "mode": "FAILFAST"}
        # Prices and indicators have high cardinality, so dictionary encoding only adds overhead.
        double_columns = (
            field.name for field in self.schema if field.dataType == DoubleType()
        )
        plain_encoding = {
            f"parquet.enable.dictionary#{name}": "false" for name in double_columns
        }
        return {"compression": "zstd", **plain_encoding}


def _replaced_rows_predicate(replaced: Sequence[str], layout: Layout) -> str:
    """Build a SQL predicate matching rows in the partitions or date ranges a write replaced."""
    start_days = [
        name.removeprefix(_FROM_DATE_PREFIX)
        for name in replaced
        if name.startswith(_FROM_DATE_PREFIX)
    ]
    predicates = [f"{layout.date} >= date_from_unix_date({day})" for day in start_days]
    if partitions := [
        name for name in replaced if not name.startswith(_FROM_DATE_PREFIX)
    ]:
        predicates.append(f"{layout.path} IN ({_to_sql_list(partitions)})")
    return " OR ".join(predicates)


def _to_sql_list(names: Iterable[str]) -> str:
    return ", ".join(f"'{name}'" for name in names)


def _enforce_not_null_sql(field: StructField) -> str:
    """Build SQL that selects a column and fails the write on a null if the field is required."""
    name = field.name
    error_sql = f"raise_error('Required column {name} holds null.')"
    return name if field.nullable else f"coalesce({name}, {error_sql}) AS {name}"

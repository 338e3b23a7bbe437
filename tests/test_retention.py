"""Tests for landing zone retention and the side outputs written by catalog queries."""

from datetime import timedelta

import pytest

from candlemill.plans import queries as plans
from candlemill.plans.maintenance import FILE_LISTING, expire_landing
from candlemill.sources import queries as sources
from candlemill.storage.landing import LandingZone
from candlemill.storage.table import Table
from tests.building import (
    NOON,
    bar,
    collect_column,
    day,
    make_source_df,
    landed,
    make_record,
    write_tables,
)

YEAR = timedelta(days=365)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def output(tmp_path, monkeypatch):
    """Redirect the side outputs of catalog queries to a temporary directory and return its path."""
    for module in (plans, sources):
        monkeypatch.setattr(module, "fresh_folder", lambda *_: str(tmp_path / "output"))
    return str(tmp_path / "output")


def test_expire_landing_deletes_expired_and_overwritten_data(spark, tmp_path):
    def make_fetched_df(*fetches):
        rows = (
            make_record(0, fetched_at, bar(symbol, day(0), close))
            for symbol, close, fetched_at in fetches
        )
        return make_source_df(spark, "fetched_bars", list(rows)).selectExpr(
            "*", "'food' AS sector"
        )

    landing = LandingZone(spark, str(tmp_path))
    overwritten_file = landed(
        "ticker=A/full_history.json", bar("A", day(0)), written_at=NOON + YEAR
    )
    landing.whole_files.replace(
        make_source_df(spark, "landed_files", [overwritten_file, landed("notes.txt")])
    )
    landing.land_days(
        make_fetched_df(("A", 2.5, NOON), ("B", 3.5, NOON + ONE_MICROSECOND))
    )
    landing.land_histories(
        make_fetched_df(("A", 4.5, NOON), ("B", 5.5, NOON + ONE_MICROSECOND))
    )

    first_run_df, second_run_df = (
        expire_landing(landing, NOON + YEAR) for _ in range(2)
    )

    assert (
        first_run_df.filter("expired").count(),
        second_run_df.filter("expired").count(),
    ) == (3, 0)
    assert collect_column(landing.all_day_lines(), "close") == [3.5]
    assert collect_column(landing.history_lines(), "close") == [5.5]
    stored_df = spark.read.json([str(file) for file in tmp_path.rglob("*.json")])
    assert sorted(collect_column(stored_df, "close")) == [3.5, 5.5]
    assert len(list(tmp_path.glob("whole_files/*"))) == 1


def test_expire_landed_files_writes_listing_of_retained_files(spark, tmp_path, output):
    age_by_path = {
        "old.txt": YEAR,
        "young.txt": YEAR - ONE_MICROSECOND,
        "new.txt": timedelta(),
    }
    files = [landed(path, written_at=NOON - age) for path, age in age_by_path.items()]
    expired_df = plans.expire_landed_files(
        spark, write_tables(tmp_path, landed_files=files)
    )
    assert [row.path for row in expired_df.collect()] == ["old.txt"]
    retained_df = Table(spark, output, FILE_LISTING).read()
    assert sorted(row.path for row in retained_df.collect()) == ["new.txt", "young.txt"]

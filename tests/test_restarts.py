"""Crash recovery tests that inject a failure before each write step in turn, then restart."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import count

import pytest

from tests.support import collect_multiset, frame
from tripmill.periods import Interval
from tripmill.session import changed_settings
from tripmill.sources.filesystem import StoragePath
from tripmill.tables import incremental
from tripmill.tables.layout import Layout
from tripmill.tables.table import Table

KEY_COLUMNS = ["time", "vendor"]
LAYOUT = Layout("time", "part", "month")
JANUARY = "2019-01-10"
FEBRUARY = "2019-02-10"
MARCH = "2019-03-10"

# All methods a writer uses to change a table's visible state.
CRASH_POINTS = [
    (StoragePath, "move_to"),
    (Table, "drop_partitions"),
    (Table, "_rename_to"),
    (Table, "_sync_partitions"),
]


class SimulatedCrash(BaseException):
    """Simulated process crash that bypasses ``except Exception`` handlers."""


@pytest.fixture
def trips(spark):
    return lambda *rows: frame(
        spark, "time TIMESTAMP_NTZ, vendor BIGINT, note STRING", *rows
    )


@pytest.fixture
def stopped_tables(spark, namespace, monkeypatch):
    """Provide a generator function that crashes ``write`` before each step and yields the resulting table.

    Each crash uses a fresh table with one file per row.
    """

    def inject_crash(crash_step, call_counter, original):
        def wrapper(*args):
            if next(call_counter) == crash_step:
                raise SimulatedCrash
            return original(*args)

        return wrapper

    def generate_crashed_tables(initial_df, write):
        for crash_step in count():
            table = namespace.table(f"trips_{crash_step}").replace(initial_df, LAYOUT)
            call_counter = count()
            with monkeypatch.context() as patch:
                for cls, method_name in CRASH_POINTS:
                    patch.setattr(
                        cls,
                        method_name,
                        inject_crash(
                            crash_step, call_counter, getattr(cls, method_name)
                        ),
                    )
                try:
                    write(table)
                    assert crash_step > 3
                    return
                except SimulatedCrash:
                    pass
            yield namespace.table(table.name)

    with changed_settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        yield generate_crashed_tables


def notes(table):
    return collect_multiset(table.read(), "note")


def test_insert_only_merge_retry_preserves_duplicates_of_new_keys(
    stopped_tables, trips
):
    def write(table):
        incremental.merge_insert_only(
            table,
            trips(*[(JANUARY, 2, "repeat")] * 2, (FEBRUARY, 1, "new")),
            KEY_COLUMNS,
        )

    for table in stopped_tables(trips((JANUARY, 1, "old")), write):
        write(table)
        assert notes(table) == {"old": 1, "repeat": 2, "new": 1}


def test_interrupted_upsert_is_rolled_back_or_completed_before_next_write(
    stopped_tables, trips
):
    def write(table):
        incremental.merge_upsert(table, trips((None, 1, "changed")), KEY_COLUMNS)

    outcomes = []
    for table in stopped_tables(trips((None, 1, "old"), (None, 2, "kept")), write):
        table.append(trips((None, 3, "appended")))
        outcomes.append(notes(table))
    rolled_back, *completed = outcomes
    assert rolled_back == Counter(["old", "kept", "appended"])
    assert completed == [Counter(["changed", "kept", "appended"])] * len(completed)


def test_interrupted_merge_does_not_advance_high_water_mark_past_missing_rows(
    stopped_tables, trips
):
    def write(table):
        source_df = trips(
            (JANUARY, 1, "changed"), (FEBRUARY, 1, "new"), (MARCH, 1, "newest")
        )
        incremental.merge_above_high_water_mark(
            table, source_df, KEY_COLUMNS, timedelta(days=1)
        )

    for table in stopped_tables(trips((JANUARY, 1, "old")), write):
        write(table)
        assert notes(table) == Counter(["changed", "new", "newest"])


def test_replace_interval_retry_preserves_rows_outside_interval(stopped_tables, trips):
    def write(table):
        incremental.replace_interval(
            table, trips((JANUARY, 1, "new")), Interval.of_days(JANUARY)
        )

    for table in stopped_tables(
        trips((JANUARY, 1, "old"), ("2019-01-20", 1, "kept")), write
    ):
        write(table)
        assert notes(table) == Counter(["new", "kept"])


def test_interrupted_replace_recovers_to_old_or_new_table(
    spark, namespace, stopped_tables, trips
):
    def write(table):
        table.replace(trips((JANUARY, 1, "new")), LAYOUT)

    crashed_tables = stopped_tables(trips((JANUARY, 1, "old")), write)
    outcomes = [
        notes(table.create_if_absent(trips().schema, LAYOUT))
        for table in crashed_tables
    ]
    assert outcomes == [{"old": 1}, {"new": 1}, {"new": 1}, {"new": 1}]
    assert not [
        table
        for table in spark.catalog.listTables(namespace.name)
        if "replaced" in table.name
    ]

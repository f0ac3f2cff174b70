"""Value history and unloaded rows, on workbook rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.conftest import rows_of
from vitrina.operators import history, ingest
from vitrina.sources.tables import read_sheet_rows

SCHEMA = "source string, row_no long, received_at timestamp_ntz, entity string, object string, characteristic string, value string"
MONDAY, TUESDAY, FRIDAY = (datetime(2026, 3, d) for d in (2, 3, 6))


def clean(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_history_folds_repeated_values(spark):
    rows = [("b", 7, MONDAY, "Saw", "Saw 1", "power", "5"), ("b", 9, MONDAY, "Saw", "Saw 1", "power", "6"),
            ("a", 7, TUESDAY, "Saw", "Saw 1", "power", "6"), ("c", 7, TUESDAY, "Saw", "Saw 1", "power", "6 "),
            ("d", 7, FRIDAY, "Saw", "Saw 1", "power", "6"), ("d", 8, FRIDAY, "Saw", "Saw 2", "power", "1"),
            ("e", 8, FRIDAY, "Saw", "Saw 2", "power", None)]
    got = history.value_history(clean(spark, rows))
    key = ("Saw", "Saw 1", "power")
    assert rows_of(got) == sorted([(*key, "b", "6", MONDAY, TUESDAY), (*key, "c", "6 ", TUESDAY, FRIDAY), (*key, "d", "6", FRIDAY, None),
                                   ("Saw", "Saw 2", "power", "d", "1", FRIDAY, None)], key=repr)
    assert rows_of(history.values_at(got, datetime(2026, 3, 4))) == [(*key, "6 ")]
    assert rows_of(history.values_at(got, datetime(2026, 3, 1))) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_open_values_are_those_of_the_last_loads(spark, data_root, folder):
    rows = ingest.clean_rows(read_sheet_rows(spark, str(data_root / folder)))
    standing = history.value_history(rows).where("valid_to is null").select(*history.KEY, "value")
    assert rows_of(standing) == rows_of(ingest.Staged(None, clean=rows, per_workbook=True).values)


def test_unloaded_rows_tell_why(spark):
    rows = [("a", 6, MONDAY, None, None, "power", "5"), ("a", 7, MONDAY, "", " тип 1", "power", "5"), ("a", 8, MONDAY, "Saw", "Saw 1", None, "5"),
            ("a", 9, MONDAY, "Saw", "Saw 1", "power", None), ("a", 10, MONDAY, "Saw", "Saw 1", "power", "5"), ("b", 6, MONDAY, "Saw", "Saw 1", "power", "5"),
            ("b", 7, MONDAY, "Saw", "Saw 1", None, None)]
    got = {(r.source, r.row_no): (r.reason, r.standing_source, r.standing_row_no) for r in history.unloaded_rows(clean(spark, rows)).collect()}
    assert got == {("a", 6): ("no object", None, None), ("a", 7): ("no entity", None, None), ("a", 8): ("no characteristic", None, None),
                   ("a", 9): ("no value", None, None), ("a", 10): ("overridden", "b", 6)}


def test_unloaded_rows_and_values_add_up(spark, sf001):
    rows = ingest.clean_rows(read_sheet_rows(spark, sf001)).cache()
    considered = rows.where("characteristic is not null or value is not null").count()
    assert history.unloaded_rows(rows).count() + ingest.stage_values(rows).count() == considered

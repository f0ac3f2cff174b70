"""Workbook staging: a golden sheet, and invariance to how rows are sliced."""

from datetime import datetime

from pyspark.sql import functions as F

from tests.conftest import rows_of
from vitrina.operators import ingest
from vitrina.schemas import SHEET_ROWS


def golden_sheet(spark, source="book.xlsx"):
    """A small workbook made up for the test: header, preamble (with a blank
    row among it), then data."""
    cells = {
        1: {"c1": "Наименование", "c5": "Характеристика"},
        2: {"c1": "Шапка тип 1", "c6": "мин", "c7": "макс"},
        3: {},
        4: {"c0": "x"}, 5: {"c0": "x"}, 6: {"c0": "x"},
        7: {"c5": "Сирота", "c8": "x"},
        8: {"c1": "Насос тип 1", "c4": "число", "c5": "Напор", "c6": "10", "c7": "20",
            "c10": "м", "c11": "Насосы", "c14": "Техника"},
        9: {"c4": "число", "c5": "Масса", "c6": "0", "c10": "кг"},
        10: {"c4": "текст", "c5": "Цвет", "c8": "красный", "c10": "-"},
        11: {"c5": "Цвет", "c8": "белый", "c9": "синий"},
        12: {"c5": "Цвет"},
        13: {"c1": "Насос тип 2", "c4": "текст", "c5": "Напор", "c7": "5.5", "c8": "лишнее",
             "c10": "бар", "c11": "Другое", "c14": "Другое"},
        14: {"c5": "Паспорт", "c9": "https://example.org/p"},
        15: {"c1": "Стол", "c5": "Цвет", "c10": "RAL", "c11": "Столы", "c14": "Мебель"},
        16: {"c5": "Цвет", "c8": "белый"},
        17: {"c1": "Насос тип 3"},
        18: {"c1": "Насос тип 2", "c5": "Цвет", "c8": "белый"},
    }
    at = datetime(2026, 3, 1, 12, 0)
    rows = []
    for row_no, c in cells.items():
        rows.append((source, row_no, at, *[c.get(f"c{i}") for i in range(15)]))
    rows.append(rows[9])  # a row delivered twice
    return spark.createDataFrame(rows, SHEET_ROWS)


def test_golden_sheet_staging(spark):
    s = ingest.Staged(golden_sheet(spark), slice_width=4)
    assert rows_of(s.entities) == [("Насос", "Техника", "Насосы"), ("Стол", "Мебель", "Столы")]
    assert rows_of(s.objects) == sorted([("Насос", "Насос тип 1"), ("Насос", "Насос тип 2"),
                                         ("Насос", "Насос тип 3"), ("Стол", "Стол")], key=repr)
    assert rows_of(s.characteristics) == sorted([
        ("Насос", "Напор", "число", "м"), ("Насос", "Масса", "число", "кг"),
        ("Насос", "Цвет", "текст", None), ("Насос", "Паспорт", None, None),
        ("Стол", "Цвет", None, None)], key=repr)
    assert rows_of(s.values) == sorted([
        ("Насос", "Насос тип 1", "Напор", "10...20"), ("Насос", "Насос тип 1", "Масса", "≥0"),
        ("Насос", "Насос тип 1", "Цвет", "белый"), ("Насос", "Насос тип 2", "Напор", "≤5.5"),
        ("Насос", "Насос тип 2", "Паспорт", "https://example.org/p"),
        ("Насос", "Насос тип 2", "Цвет", "белый"), ("Стол", "Стол", "Цвет", "белый")], key=repr)
    tax = rows_of(s.taxonomy)
    assert tax == sorted([("category", "Мебель", None), ("category", "Техника", None),
                          ("subcategory", "Мебель", "Столы"),
                          ("subcategory", "Техника", "Насосы")], key=repr)


def test_clean_rows_do_not_depend_on_slicing(spark, sf01):
    sheet = spark.read.parquet(f"{sf01}/sheet_rows.parquet")
    wide = rows_of(ingest.sheet_clean_rows(sheet))
    narrow = rows_of(ingest.sheet_clean_rows(sheet, slice_width=5))
    assert wide == narrow and len(wide) > 1000


def test_staging_does_not_depend_on_file_split(spark, sf01, tmp_path):
    sheet = spark.read.parquet(f"{sf01}/sheet_rows.parquet")
    sheet.repartition(7, F.col("row_no")).write.parquet(str(tmp_path / "split"))
    split = spark.read.schema(SHEET_ROWS).parquet(str(tmp_path / "split"))
    assert rows_of(ingest.Staged(sheet).values) == rows_of(ingest.Staged(split).values)


def test_per_workbook_loads_let_the_later_workbook_win(spark):
    early = golden_sheet(spark, "a.xlsx")
    late = golden_sheet(spark, "b.xlsx").withColumn("received_at", F.lit(datetime(2026, 3, 2)))
    late = late.withColumn("c8", F.when(F.col("row_no") == 18, F.lit("чёрный")).otherwise(F.col("c8")))
    late = late.withColumn("c14", F.when(F.col("row_no") == 8, F.lit("Насосная техника"))
                           .otherwise(F.col("c14")))
    s = ingest.Staged(early.unionByName(late), per_workbook=True)
    vals = dict(((r.object, r.characteristic), r.value) for r in s.values.collect())
    assert vals[("Насос тип 2", "Цвет")] == "чёрный"
    ents = {r.entity: r.category for r in s.entities.collect()}
    assert ents["Насос"] == "Насосная техника"
    cats = {r.category for r in s.taxonomy.where("level = 'category'").collect()}
    assert {"Техника", "Насосная техника", "Мебель"} <= cats


def test_whole_rows_are_shuffled_once(spark):
    plan = ingest.clean_rows(golden_sheet(spark).repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    # Aggregates that carry the last cell of a row move whole rows.
    assert sum("first(c10" in line for line in plan.split("\n")) == 1

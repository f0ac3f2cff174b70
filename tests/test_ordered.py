"""Slice-parallel order helpers equal plain windows, also for one hot group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrina.operators import ordered


def _rows(spark):
    # One hot group holding most rows, a few small ones, sparse order keys
    # and NULL values among them.
    data = [("hot", i * 3, None if i % 4 else f"v{i}", i % 5) for i in range(400)]
    data += [(f"g{k}", i * 7, f"w{i}" if i % 2 else None, 1) for k in range(5) for i in range(9)]
    return spark.createDataFrame(data, "g string, o long, v string, n long")


def test_latest_non_null_matches_window(spark):
    df = _rows(spark)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    expected = {(r.g, r.o): r.x for r in df.select(
        "g", "o", F.last("v", ignorenulls=True).over(w).alias("x")).collect()}
    got = ordered.latest_non_null(df, ["g"], "o", "v", "x", slice_width=10)
    assert {(r.g, r.o): (r.x.v if r.x else None) for r in got.collect()} == expected


def test_running_total_matches_window(spark):
    df = _rows(spark)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    expected = {(r.g, r.o): r.x for r in df.select("g", "o", F.sum("n").over(w).alias("x")).collect()}
    got = ordered.running_total(df, ["g"], "o", "n", "x", slice_width=16)
    assert {(r.g, r.o): r.x for r in got.collect()} == expected


def test_positions_match_row_number(spark):
    df = _rows(spark)
    w = Window.partitionBy("g").orderBy("v", "o")
    expected = {(r.g, r.o): r.x for r in df.select("g", "o", F.row_number().over(w).alias("x")).collect()}
    got = ordered.positions(df, ["g"], ["v", "o"], "x", num_slices=7)
    assert {(r.g, r.o): r.x for r in got.collect()} == expected
    whole = ordered.positions(df, [], ["g", "o"], "x", num_slices=5)
    assert sorted(r.x for r in whole.collect()) == list(range(1, df.count() + 1))


def test_positions_of_many_rows(spark):
    """More rows than a range partitioning samples, with a further column read from the result."""
    rows = spark.range(150_000).selectExpr("id % 3 AS g", "md5(CAST(id AS STRING)) AS k", "id", "repeat('x', 20) AS more")
    got = ordered.positions(rows, ["g"], ["k", "id"], "at", num_slices=16)
    right = F.row_number().over(Window.partitionBy("g").orderBy("k", "id"))
    assert got.withColumn("right", right).where("at <> right OR more IS NULL").count() == 0
    assert got.count() == 150_000

"""Sketch-based counts stay within their promised tolerance of exact counts."""

from pyspark.sql import functions as F

from vitrina.operators import facets, taxonomy
from vitrina.sources.tables import read_catalog


def test_approx_subcategory_counts(spark, sf01):
    cat = read_catalog(spark, sf01)
    exact = {(r.category, r.subcategory): r.object_count
             for r in taxonomy.subcategory_counts(cat).collect()}
    approx = {(r.category, r.subcategory): r.approx_count
              for r in taxonomy.approx_subcategory_counts(cat).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert (approx[key] == 0) if n == 0 else abs(approx[key] - n) <= 0.05 * n


def test_approx_facet_cardinality(spark, sf01):
    cat = read_catalog(spark, sf01)
    values = facets.facet_values(cat).where("value IS NOT NULL")
    exact = {(r.entity_id, r.characteristic_id): r["count"]
             for r in values.groupBy("entity_id", "characteristic_id").count().collect()}
    got = {(r.entity_id, r.characteristic_id): r.approx_distinct
           for r in facets.approx_facet_cardinality(cat).collect()}
    for key, est in got.items():
        n = exact.get(key, 0)
        assert est == n if n <= 100 else abs(est - n) <= 0.05 * n
    assert len(got) == facets.entity_characteristic_names(cat).count()


def test_sketch_is_exact_for_small_and_close_for_large_groups(spark):
    sizes = {"a": 100, "b": 5_000, "c": 100_000}
    rows = spark.range(100_000).selectExpr("id", "explode(array('a', 'b', 'c')) AS g").where(
        "g = 'c' OR id < 5000 AND g = 'b' OR id < 100")
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("id", facets.SKETCH_SIZE))
    got = {r.g: r.n for r in rows.groupBy("g").agg(sketch.alias("n")).collect()}
    assert got["a"] == 100 and got["b"] == 5_000 and abs(got["c"] - sizes["c"]) <= 0.05 * sizes["c"]

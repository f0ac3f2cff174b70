"""Category pages, cart pages and the search box agree with the wider jobs."""

from pyspark.sql import functions as F

from tests.conftest import rows_of
from vitrina.plans import carts, catalog


def test_category_documents_are_those_of_the_named_page(spark, sf001):
    page = catalog.browse_category(spark, sf001)
    category, subcategory = page.select("category", "subcategory").first()
    ids = page.where((F.col("category") == category) & (F.col("subcategory") == subcategory))
    got = catalog.category_documents(spark, sf001, category, subcategory)
    wanted = catalog.entity_documents(spark, sf001).join(ids, F.col("id") == F.col("entity_id"), "left_semi")
    assert got.columns == wanted.columns
    assert rows_of(got) == rows_of(wanted) != []
    assert catalog.category_documents(spark, sf001, category, "no such page").count() == 0


def test_page_facets_are_the_panel_of_the_lead_family(spark, sf001):
    lead, panel = catalog.lead_entity(spark, sf001), catalog.facet_panel(spark, sf001)
    got = rows_of(catalog.page_facets(spark, sf001))
    assert got == rows_of(lead.join(panel, "entity_id").select(
        "category", "subcategory", "entity_id", "entity_name", "characteristic_id", "name", "values")) != []


def test_cart_documents_carry_the_quantities_of_the_cart_page(spark, sf001):
    docs = carts.cart_documents(spark, sf001)
    lines = docs.select("session_id", F.explode("objects").alias("o")).select("session_id", "o.id", "o.quantity")
    assert rows_of(lines) == rows_of(carts.cart_view(spark, sf001).select("session_id", "object_id", "quantity")) != []
    bare = F.transform("objects", lambda o: o.dropFields("quantity"))
    assert rows_of(docs.withColumn("objects", bare)) == rows_of(carts.documents_for_objects(spark, sf001))

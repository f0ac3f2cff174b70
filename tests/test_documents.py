"""Nested documents, taxonomy and facets on the edge catalog."""

from tests.conftest import rows_of
from tests.fixtures import edge_catalog
from vitrina.operators import documents, facets, taxonomy, views


def test_taxonomy_counts_and_defaults(spark):
    cat = edge_catalog(spark)
    assert rows_of(taxonomy.subcategory_counts(cat)) == sorted(
        [("Attic", None, 0), ("Tools", "Drills", 3), ("Tools", "Saws", 0)], key=repr)
    tree = {r.name: (r.position, r.total, [tuple(s) for s in r.subcategories])
            for r in taxonomy.category_tree(cat).collect()}
    assert tree == {"Attic": (1, 0, []), "Tools": (2, 3, [("Drills", 3), ("Saws", 0)])}
    sel = taxonomy.default_selection(cat).first()
    assert (sel.category, sel.subcategory) == ("Attic", "Drills")
    assert documents.landing_documents(cat, taxonomy.default_selection(cat)).count() == 0


def test_flat_views(spark):
    cat = edge_catalog(spark)
    assert views.entity_rows(cat).count() == 8
    assert views.object_rows(cat).count() == 7


def test_entity_documents(spark):
    cat = edge_catalog(spark)
    docs = {r.name: r for r in documents.entity_documents(cat).collect()}
    drill = docs["Drill"]
    assert [o.name for o in drill.objects] == ["D 10", "D 2", "D 3"]
    assert [c.name for c in drill.characteristics] == ["power", "color", "note"]
    d10 = drill.objects[0].characteristics_info
    assert sorted(v.name for v in d10.values()) == ["color", "power"]
    assert drill.objects[2].characteristics_info == {}
    assert docs["Auger"].objects == [] and docs["Loose"].category == ""
    browse = rows_of(taxonomy.browse_category(cat))
    assert sorted((r[4], r[3]) for r in browse) == [(1, "Auger"), (2, "Drill")]


def test_documents_for_chosen_objects(spark):
    cat = edge_catalog(spark)
    chosen = spark.createDataFrame([(9, 1)], "session_id long, object_id long")
    doc = documents.documents_for_objects(cat, chosen, ["session_id"]).first()
    assert [c.name for c in doc.characteristics] == ["power", "color"]
    assert [o.id for o in doc.objects] == [1]


def test_facets(spark):
    cat = edge_catalog(spark)
    panel = {r.name: r.values for r in facets.facet_panel(cat).collect()}
    assert panel == {"power": ["0", "500"], "color": ["red"], "note": [""], "unused": []}
    comp = {r.entity_id: (r.declared, r.objects, r.filled) for r in facets.catalog_completeness(cat).collect()}
    assert comp[1] == (4, 3, 4) and comp[2] == (0, 0, 0)


def test_json_export_round_trip(spark, tmp_path):
    cat = edge_catalog(spark)
    import json
    path = str(tmp_path / "docs")
    documents.write_documents_jsonl(documents.entity_documents(cat), path)
    back = {r.entity_id: json.loads(r.document) for r in documents.read_documents_jsonl(spark, path).collect()}
    assert back[1]["id"] == "1" and back[1]["objects"][1]["name"] == "D 2"
    assert set(back[1]["objects"][1]["characteristics_info"]) == {"1", "2"}

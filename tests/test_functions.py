"""Scalar rules: names, values, units, trimming, links, search escapes, ids."""

from pyspark.sql import functions as F

from vitrina.functions import cart_json, text


def _eval(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_entity_name_cases(spark):
    names = ["A тип 1", "A тип 1", "A тип 1 тип 2", "A Тип 1", "тип 1", "A тип 1 ",
             " тип 1", "Стол", None, "A тип 1\n", "A тип 1\n\n"]
    assert _eval(spark, names, text.entity_name) == [
        "A", "A", "A тип 1", "A Тип 1", "тип 1", "A тип 1 ", "", "Стол", None, "A", "A тип 1\n\n"]


def test_compose_value_precedence(spark):
    df = spark.createDataFrame(
        [("10", "20", "x", "y"), ("0", None, None, None), (None, "5.5", "x", None),
         (None, None, None, "https://example.org/p"), (None, None, "-", "y"), (None, None, None, None)],
        "lo string, hi string, v string, fb string")
    got = [r[0] for r in df.select(text.compose_value("lo", "hi", "v", "fb")).collect()]
    assert got == ["10...20", "≥0", "≤5.5", "https://example.org/p", "-", None]


def test_normalize_unit(spark):
    assert _eval(spark, ["-", "кг", None, "--"], text.normalize_unit) == [None, "кг", None, "--"]


def test_strip_text_unicode_whitespace(spark):
    assert _eval(spark, ["\t a b  ", " ", "x", "  "], text.strip_text) == [
        "a b", "", "x", ""]


def test_uri_component(spark):
    got = _eval(spark, ["Насосы и клапаны", "a+b!~*'()", "50% off/x"], text.uri_component)
    assert got == ["%D0%9D%D0%B0%D1%81%D0%BE%D1%81%D1%8B%20%D0%B8%20%D0%BA%D0%BB%D0%B0%D0%BF%D0%B0"
                   "%D0%BD%D1%8B", "a%2Bb!~*'()", "50%25%20off%2Fx"]


def test_like_escapes_keep_only_meaningful_backslashes(spark):
    got = _eval(spark, ["%dr\\ill%", "%\\%%", "%a\\\\b%", "%\\_x%"], text.like_escapes)
    assert got == ["%drill%", "%\\%%", "%a\\\\b%", "%\\_x%"]


def test_is_link_and_display(spark):
    df = spark.createDataFrame([("http://x", "мм"), ("HTTP://x", ""), ("5", None)],
                               "v string, u string")
    got = df.select(text.is_link("v"), text.display_value("v", "u")).collect()
    assert [tuple(r) for r in got] == [(True, "http://x мм"), (False, "HTTP://x"), (False, "5")]


def test_stable_id_depends_on_path_only(spark):
    df = spark.createDataFrame([("A", "B"), ("A", "B"), ("AB", ""), ("A", None)], "a string, b string")
    ids = [r[0] for r in df.select(text.stable_id("objects", "a", "b")).collect()]
    assert ids[0] == ids[1] and len({ids[0], ids[2], ids[3]}) == 3
    assert all(isinstance(i, int) and -(1 << 63) <= i < 1 << 63 for i in ids)


def test_cart_body_fields(spark):
    # Request bodies made up for the test, odd ones included.
    bodies = ['{"object_id": "30", "quantity": 3}', '{"object_id": 5, "quantity": 2.7}',
              '{"object_id": "obj-1"}', '{"object_id": "7", "quantity": " 3 "}',
              '{"object_id": "7", "quantity": null}', '{"object_id": 7.0, "quantity": -2.7}',
              'not json', None, '{"object_id": "-4", "quantity": "2.5"}',
              '{"object_id": "8", "quantity": "+2"}', '{"object_id": 12345678901234567890}']
    df = cart_json.with_body_fields(spark.createDataFrame([(b,) for b in bodies], "body string"))
    got = [(r._object_id, r._quantity) for r in df.collect()]
    assert got == [(30, 3), (5, 2), (None, 1), (7, 3), (7, None), (None, -2), (None, None),
                   (None, None), (-4, None), (8, 2), (None, 1)]

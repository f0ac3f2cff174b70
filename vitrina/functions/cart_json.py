"""Parsing of cart request bodies: ``{"object_id": ..., "quantity": ...}``.

The JSON is parsed once into a VARIANT and each field's JSON type decides
how it reads, so a number and a numeric string are told apart without any
Python. Parsing happens in stages of projections (parse, pick fields, type
them, read them), so each body is parsed once per row, not once per branch
of the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_OBJECT_ID_TEXT = r"^-?[0-9]+\z"
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def _is_integral(t: Column) -> Column:
    return t.isin(*_INTEGRAL) | t.rlike(r"^DECIMAL\(\d+,0\)$")


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGRAL) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def with_body_fields(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_object_id`` and ``_quantity`` read from the JSON body.

    object id: a JSON integer, or a JSON string of an optional '-' and
    digits, as bigint; otherwise NULL. quantity: absent gives 1; a number is
    truncated toward zero; a string of an optional sign and digits
    (surrounding whitespace allowed) reads as that integer; otherwise NULL.
    """
    parsed = df.withColumn("_v", F.try_parse_json(F.col(body)))
    fields = (parsed
              .withColumn("_ov", F.try_variant_get("_v", "$.object_id", "variant"))
              .withColumn("_qv", F.try_variant_get("_v", "$.quantity", "variant")))
    typed = (fields
             .withColumn("_ot", F.schema_of_variant("_ov"))
             .withColumn("_qt", F.schema_of_variant("_qv"))
             .withColumn("_os", F.try_variant_get("_ov", "$", "string"))
             .withColumn("_oraw", F.get_json_object(F.col(body), "$.object_id"))
             .withColumn("_qs", F.regexp_replace(F.try_variant_get("_qv", "$", "string"),
                                                 _EDGE_SPACE, "")))
    ot, qt, os_, qs = F.col("_ot"), F.col("_qt"), F.col("_os"), F.col("_qs")
    # The parser normalizes 7.0 to an integral decimal; the raw text tells
    # a JSON integer from a number written with a fraction or exponent.
    integer_text = F.col("_oraw").rlike(_OBJECT_ID_TEXT)
    object_id = (F.when(_is_integral(ot) & integer_text, F.try_variant_get("_ov", "$", "long"))
                 .when((ot == F.lit("STRING")) & os_.rlike(_OBJECT_ID_TEXT), os_.try_cast("long")))
    quantity = (F.when(F.col("_v").isNotNull() & F.col("_qv").isNull(), F.lit(1).cast("long"))
                .when(_is_number(qt), F.try_variant_get("_qv", "$", "long"))
                .when((qt == F.lit("STRING")) & qs.rlike(_SIGNED_DIGITS), qs.try_cast("long")))
    return (typed.withColumn("_object_id", object_id).withColumn("_quantity", quantity)
            .drop("_v", "_ov", "_qv", "_ot", "_qt", "_os", "_qs", "_oraw"))

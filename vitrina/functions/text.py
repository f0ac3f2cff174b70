"""Text rules of the catalog: names, values, units, search patterns, links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The variant marker that ends an object name: "<family> тип <number>".
VARIANT_MARKER = "тип"
# One trailing "(whitespace run) тип (whitespace run) digits" at the very end
# of the text, or before its final line feed. (?U) makes \s and \d follow
# Unicode, so no-break spaces count.
_VARIANT_SUFFIX = r"(?U)\s+" + VARIANT_MARKER + r"\s+\d+\n?\z"
# Leading or trailing runs of Unicode whitespace.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"

RANGE_SEPARATOR = "..."
LOWER_BOUND = "≥"
UPPER_BOUND = "≤"
NO_UNIT = "-"
LINK_PREFIX = "http"
KEY_SEPARATOR = "\u001f"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entity_name(name) -> Column:
    """Product-family name of a variant name: drop one trailing 'тип N'.

    Case-sensitive ('Тип' stays); a trailing space after the digits keeps
    the name whole, a single final line feed goes with them; only one suffix goes, so 'A тип 1 тип 2' gives 'A тип 1'.
    """
    return F.regexp_replace(_c(name), _VARIANT_SUFFIX, "")


def strip_text(s) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break spaces...)."""
    return F.regexp_replace(_c(s), _EDGE_SPACE, "")


def name_key(name) -> Column:
    """A name in lower case with single spaces, to find names that differ only in these."""
    return F.lower(F.btrim(F.regexp_replace(_c(name), r"(?U)\s+", " ")))


def normalize_unit(unit) -> Column:
    """A unit of exactly '-' means no unit."""
    u = _c(unit)
    return F.when(u == F.lit(NO_UNIT), F.lit(None).cast("string")).otherwise(u)


def compose_value(lo, hi, value, fallback) -> Column:
    """'lo...hi', else '≥lo', else '≤hi', else value, else fallback.

    Any non-NULL cell counts as present, '0' and '-' included.
    """
    lo, hi, value, fallback = _c(lo), _c(hi), _c(value), _c(fallback)
    return (
        F.when(lo.isNotNull() & hi.isNotNull(), F.concat(lo, F.lit(RANGE_SEPARATOR), hi))
        .when(lo.isNotNull(), F.concat(F.lit(LOWER_BOUND), lo))
        .when(hi.isNotNull(), F.concat(F.lit(UPPER_BOUND), hi))
        .otherwise(F.coalesce(value, fallback))
    )


def blank_if_null(c) -> Column:
    return F.coalesce(_c(c), F.lit(""))


def contains_pattern(q) -> Column:
    """'%q%' for a non-blank cleaned query, NULL for a blank one."""
    q = _c(q)
    return F.when(q == F.lit(""), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("%"), q, F.lit("%"))
    )


def like_escapes(pattern) -> Column:
    """Make a LIKE pattern whose backslash escapes any character acceptable to Spark.

    In the catalog's search, a backslash makes the next character literal.
    Spark's LIKE only accepts a backslash before '%', '_' or another
    backslash, so escape pairs are read left to right and the backslash is
    dropped before ordinary characters, which are literal anyway.
    """
    return F.regexp_replace(_c(pattern), r"(?s)(\\[%_\\])|\\(.)", "$1$2")


def is_link(value) -> Column:
    """True when the value starts with 'http' (case-sensitive)."""
    return _c(value).startswith(LINK_PREFIX)


def display_value(value, unit) -> Column:
    """The value, then one space and the unit when it has one."""
    u = _c(unit)
    return F.when(u.isNull() | (u == F.lit("")), _c(value)).otherwise(
        F.concat(_c(value), F.lit(" "), u)
    )


def uri_component(s) -> Column:
    """Percent-encode UTF-8 bytes of all but A-Z a-z 0-9 - _ . ! ~ * ' ( ).

    ``url_encode`` is form encoding: it writes '+' for a space and also
    escapes ! ~ ' ( ), which a URI component keeps. A '+' in its output can
    only come from a space, because a literal '+' is written as %2B.
    """
    e = F.url_encode(_c(s))
    for code, char in (("+", "%20"), ("%21", "!"), ("%7E", "~"), ("%27", "'"),
                       ("%28", "("), ("%29", ")")):
        e = F.replace(e, F.lit(code), F.lit(char))
    return e


def stable_id(table: str, *parts) -> Column:
    """A 64-bit id from a table name and a natural-key path.

    The first 16 hex digits of the MD5 of the path, joined with U+001F. It
    depends on the path alone, so every run, split and cluster reproduces
    it and later loads give existing rows their old ids. Half of all ids are
    negative.
    """
    key = F.concat_ws(KEY_SEPARATOR, F.lit(table), natural_key(*parts))
    return F.conv(F.substring(F.md5(key), 1, 16), 16, -10).cast("long")


def natural_key(*parts) -> Column:
    """The parts of a natural-key path joined with U+001F; NULL parts as ''."""
    return F.concat_ws(KEY_SEPARATOR, *[F.coalesce(_c(p), F.lit("")) for p in parts])

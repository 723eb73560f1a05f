"""Reading untyped JSON fields through Spark's VARIANT type.

A struct schema would merge a missing key with a JSON null and ``false`` with
``"false"``; the exports give those different meanings, so each field is read from
a VARIANT and its JSON type inspected.  Every helper takes and returns Columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT)$"
NUMBER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
INTEGER_TEXT = "^-?[0-9]+\\z"
# JSON spellings of numeric zero, which count as false.
ZERO_NUMBER = "^-?0+(\\.0*)?([eE][+-]?[0-9]+)?$"
# JSON values that count as false for a media field, besides zero.
FALSY_JSON = ["null", "false", '""', "[]", "{}"]


def field(v: Column, key: str) -> Column:
    """The VARIANT value under ``key``; SQL NULL when the key is missing."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def json_type(v: Column) -> Column:
    """Spark's name for the JSON type of a VARIANT value ('STRING', 'BIGINT', 'VOID', ...)."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def counter_or_zero_when_missing(v: Column, key: str) -> Column:
    """An export counter: 0 when the key is missing, NULL when JSON null, else the number."""
    x = field(v, key)
    return (
        F.when(x.isNull(), F.lit(0))
        .when(is_json_null(x), F.lit(None).cast("int"))
        .otherwise(F.try_variant_get(x, "$", "int"))
    )


def truthy(x: Column) -> Column:
    """Python-style truth of a JSON value: missing, null, false, 0, '', [] and {} are false."""
    js = F.to_json(x)
    return (
        x.isNotNull()
        & ~js.isin(*FALSY_JSON)
        & ~(json_type(x).rlike(NUMBER_TYPES) & js.rlike(ZERO_NUMBER))
    )


def media_flag(entry: Column) -> Column:
    """1 when the entry's media_type or photo is truthy, else 0."""
    return F.when(truthy(field(entry, "media_type")) | truthy(field(entry, "photo")), 1).otherwise(0)


def rich_text(entry: Column) -> Column:
    """An export entry's text.

    A string is kept; a list of strings and ``{"type", "text"}`` objects is joined in
    order with no separator; missing or null gives NULL.
    """
    t = field(entry, "text")
    parts = F.transform(
        F.try_variant_get(t, "$", "array<variant>"),
        lambda p: F.when(json_type(p) == "STRING", F.try_variant_get(p, "$", "string"))
        .otherwise(F.try_variant_get(p, "$.text", "string")),
    )
    return (
        F.when(t.isNull() | is_json_null(t), F.lit(None).cast("string"))
        .when(json_type(t).startswith("ARRAY"), F.array_join(parts, ""))
        .otherwise(F.try_variant_get(t, "$", "string"))
    )


def is_rich_text(entry: Column) -> Column:
    t = field(entry, "text")
    return t.isNotNull() & json_type(t).startswith("ARRAY")


def integer_like(x: Column, sql_type: str = "bigint") -> Column:
    """A JSON integer, or text spelling one in decimal digits, that ``sql_type`` can hold (JSON null
    is accepted)."""
    ty = json_type(x)
    whole = ty.rlike(INTEGER_TYPES) | ((ty == "STRING") & F.try_variant_get(x, "$", "string").rlike(INTEGER_TEXT))
    return is_json_null(x) | (whole & F.try_variant_get(x, "$", sql_type).isNotNull())


def string_like(x: Column) -> Column:
    return is_json_null(x) | (json_type(x) == "STRING")


def boolean_like(x: Column) -> Column:
    return is_json_null(x) | (json_type(x) == "BOOLEAN")


# Spark's parser also takes single quotes and NaN, which JSON doesn't have.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _enclosed(body: Column) -> Column:
    """The text as the first member of an object that its own hash ends: no text can end it itself."""
    return F.concat(F.lit('{"value":'), body, F.lit(',"end":'), F.xxhash64(body).cast("string"), F.lit("}"))


def json_value(body: Column, value_type: str) -> Column:
    """Parse a whole text as one JSON value of the given type: a struct with it as ``value``.

    Whether the text is one JSON value at all says :func:`whole_value`.
    """
    return F.from_json(_enclosed(body), f"value {value_type}, end long", _STRICT)


def whole_value(parsed: Column, body: Column) -> Column:
    """Whether a text is exactly one JSON value, given its :func:`json_value`.

    Text cut short never reaches the enclosing object's end.  Text with more after the value adds
    members to that object.
    """
    members = F.json_object_keys(_enclosed(body)) == F.array(F.lit("value"), F.lit("end"))
    return F.coalesce((parsed["end"] == F.xxhash64(body)) & members, F.lit(False))

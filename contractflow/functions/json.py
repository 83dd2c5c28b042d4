"""Strict JSON decoding as Spark column expressions, on the variant type.

``from_json`` is lenient (numbers become strings, trailing text is ignored), so
payloads are parsed with ``try_parse_json`` and each field's JSON type is read
back with ``schema_of_variant``.  Everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that ``schema_of_variant`` gives a JSON string and a JSON number.
STRING_TYPE = "STRING"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")

# JSON kinds reported by ``json_kind``.
ABSENT, NULL, STRING, NUMBER, BOOLEAN, OBJECT, ARRAY = (
    "absent", "null", "string", "number", "boolean", "object", "array"
)


def parse_object(value: Column) -> Column:
    """The payload as a variant when it is exactly one JSON object, else null.

    ``value`` may be binary (broker bytes) or string.  Null, invalid UTF-8,
    anything but a single object, single quotes, NaN, trailing text and
    repeated field names all give null.  ``try_parse_json`` stops at the end
    of the first JSON value, so the payload is parsed inside an array together
    with its own hash: the hash survives as element 1 only when nothing
    trails the payload.
    """
    text = value.cast("string")
    digest = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), digest.cast("string"), F.lit("]"))
    )
    whole = F.try_variant_get(wrapped, "$[1]", "bigint") == digest
    # Valid JSON whose first non-blank character is "{" is an object.
    is_object = text.rlike(r"^\s*\{")
    return F.when(
        F.is_valid_utf8(text) & whole & is_object,
        F.try_variant_get(wrapped, "$[0]", "variant"),
    )


def with_parsed_object(df, value_col: str, out_col: str, keep):
    """``keep`` columns plus ``out_col``: the payload as a variant object, or null.

    Same rules as :func:`parse_object`, in two projections so the parse and
    the hash are each computed once per row (a value used under a ``CASE``
    branch is not shared by common-subexpression elimination).
    """
    text = F.col(value_col).cast("string")
    digest = F.xxhash64(text)
    staged = df.select(
        *keep,
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), digest.cast("string"), F.lit("]"))).alias("_wrapped"),
        digest.alias("_digest"),
        (F.is_valid_utf8(text) & text.rlike(r"^\s*\{")).alias("_shape_ok"),
    )
    whole = F.try_variant_get(F.col("_wrapped"), "$[1]", "bigint") == F.col("_digest")
    return staged.select(
        *keep,
        F.when(F.col("_shape_ok") & whole, F.try_variant_get(F.col("_wrapped"), "$[0]", "variant")).alias(out_col),
    )


def field_path(name: str) -> str:
    """A variant path naming one top-level field, quoting any name."""
    escaped = name.replace("\\", "\\\\").replace('"', '\\"')
    return f'$["{escaped}"]'


def get_field(record: Column, name: str) -> Column:
    """The field as a variant; SQL null when absent (JSON null stays a value)."""
    return F.try_variant_get(record, field_path(name), "variant")


def is_number(schema: Column) -> Column:
    """Whether a variant of this ``schema_of_variant`` is a JSON number."""
    return schema.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | schema.startswith("DECIMAL")


def json_kind(v: Column, schema: Column | None = None) -> Column:
    """The JSON type of a variant: absent, null, string, number, boolean, object or array.

    ``schema`` may pass a precomputed ``schema_of_variant(v)`` column.
    """
    s = F.schema_of_variant(v) if schema is None else schema
    return (
        F.when(v.isNull(), F.lit(ABSENT))
        .when(s == "VOID", F.lit(NULL))
        .when(s == STRING_TYPE, F.lit(STRING))
        .when(is_number(s), F.lit(NUMBER))
        .when(s == "BOOLEAN", F.lit(BOOLEAN))
        .when(s.startswith("OBJECT"), F.lit(OBJECT))
        .when(s.startswith("ARRAY"), F.lit(ARRAY))
        .otherwise(F.lit("other"))
    )


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def as_double(v: Column) -> Column:
    """A JSON number as a double; values beyond the double range become infinite."""
    return F.try_variant_get(v, "$", "double")


def object_keys_and_values(record: Column) -> Column:
    """The top-level object as ``map<string, variant>`` (null when not an object)."""
    return F.try_variant_get(record, "$", "map<string,variant>")

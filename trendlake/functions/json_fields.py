"""Typed access to the fields of a landed JSON object.

A body is read against a declared struct whose fields are VARIANTs, which keep
each value's JSON kind (string, integer, other); a text-typed read would lose
it. Jobs project the kind and the text of each field once and derive the typed
value from them in a second step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.functions.parsing import DIGITS, empty_as_null, strip_ws
from trendlake.schemas import JSON_BODY_SCHEMA

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(body: Column | str, schema: StructType = JSON_BODY_SCHEMA) -> Column:
    """The body as a struct of ``schema`` when it is exactly one JSON object, else NULL.

    Fields are matched by exact name, missing ones are NULL and others are
    dropped. Of a repeated key the last value counts. Spark's readers stop after
    the first value, so the body is read as a list that must hold one object,
    and the list must be the first of two fields of an object: a body that
    closes the list by itself shows up as a further field.
    """
    b = F.col(body) if isinstance(body, str) else body
    fields = F.json_object_keys(F.concat(F.lit('{"list":['), b, F.lit('],"end":1}')))
    listed = F.from_json(F.concat(F.lit("["), b, F.lit("]")), f"array<{schema.simpleString()}>", STRICT)
    whole = strip_ws(b).startswith("{") & (fields == F.array(F.lit("list"), F.lit("end"))) & (F.size(listed) == 1)
    return F.when(whole, F.get(listed, F.lit(0)))


def value_kind(x: Column) -> Column:
    """A VARIANT value's kind: ``STRING``, ``BIGINT`` for a JSON integer, ``VOID`` for null, or another type's name."""
    return F.schema_of_variant(x)


def value_text(x: Column) -> Column:
    """A VARIANT value as trimmed text (strings unescaped, numbers written out)."""
    return strip_ws(F.try_variant_get(x, "$", "string"))


def text_from(kind: Column, text: Column) -> Column:
    """A JSON string's trimmed text, empty as NULL; missing, null and non-string values give NULL."""
    return F.when(kind == "STRING", empty_as_null(text))


def integral_from(kind: Column, text: Column, type_name: str) -> Column:
    """A JSON integer, or a string of decimal digits, that fits ``type_name``; else NULL. ``12.0`` is no integer."""
    return F.when((kind == "BIGINT") | ((kind == "STRING") & text.rlike(DIGITS)), text.try_cast(type_name))

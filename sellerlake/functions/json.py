"""Typed extraction from JSON payloads.

Payloads are parsed once into a VARIANT and every field is read from it as text
and then cast strictly. Reading through text keeps decimals exact (a double
would turn 12345678.10 into 1.23456781E7) and accepts numbers given either as
JSON numbers or as quoted strings; a value that cannot be cast raises instead
of silently becoming NULL. A missing field or a JSON null gives NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.types import KINDS

# A field specification: output column, JSON path inside the payload, kind.
# Kinds are the names in sellerlake.types.KINDS plus "epoch" (seconds since
# 1970 read as a UTC timestamp).
FieldSpec = tuple[str, str, str]


def parsed(col: str | Column) -> Column:
    """Parse JSON text into a VARIANT; invalid JSON raises."""
    return F.parse_json(col if isinstance(col, Column) else F.col(col))


def json_text(variant: Column, path: str) -> Column:
    """The scalar at ``path`` as text (NULL when missing or JSON null)."""
    return F.variant_get(variant, path, "string")


def json_value(variant: Column, path: str, kind: str) -> Column:
    """The value at ``path`` cast strictly to ``kind``."""
    text = json_text(variant, path)
    if kind == "string":
        return text
    if kind == "epoch":
        return F.timestamp_seconds(text.cast("bigint"))
    return text.cast(KINDS[kind])


def field_columns(variant: Column, fields: Iterable[FieldSpec]) -> list[Column]:
    """One typed column per field specification."""
    return [json_value(variant, path, kind).alias(name) for name, path, kind in fields]


def project_json(
    df: DataFrame, col: str, fields: Sequence[FieldSpec], keep: Sequence[str] = ()
) -> DataFrame:
    """Keep ``keep`` columns and add one typed column per field of the JSON in ``col``."""
    v = parsed(col)
    return df.select(*[F.col(c) for c in keep], *field_columns(v, fields))


def json_array(variant: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when missing or not an array."""
    return F.try_variant_get(variant, path, "array<variant>")


def explode_json(
    df: DataFrame, variant_col: str, path: str, pos: str = "pos", element: str = "element"
) -> DataFrame:
    """One row per element of the array at ``path``, keeping the parent columns.

    An empty or missing array drops the parent row (an inner lateral join), and
    ``pos`` is the element's 0-based position.
    """
    parents = [c for c in df.columns]
    return df.select(*parents, F.posexplode(json_array(F.col(variant_col), path)).alias(pos, element))


def variant_kind(value: Column) -> Column:
    """The JSON type of a VARIANT value as Spark names it (BIGINT, STRING, OBJECT<...>, ...)."""
    return F.schema_of_variant(value)


def is_falsy(value: Column) -> Column:
    """True when a JSON key part would count as absent: missing, null, "", 0, false, [] or {}."""
    kind = variant_kind(value)
    number = kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    return (
        value.isNull()
        | F.is_variant_null(value)
        | ((kind == "STRING") & (F.variant_get(value, "$", "string") == ""))
        | (number & (F.try_variant_get(value, "$", "double") == 0))
        | ((kind == "BOOLEAN") & ~F.variant_get(value, "$", "boolean"))
        | (kind.startswith("ARRAY") & (F.coalesce(F.array_size(F.try_variant_get(value, "$", "array<variant>")), F.lit(0)) == 0))
        | (kind.startswith("OBJECT") & (F.variant_get(value, "$", "string") == "{}"))
    )

"""Typed reads of JSON fields held in variants, with the feed's coercion rules.

A field can be absent (SQL NULL from ``variant_get``), JSON null (a variant
null) or a value. Numbers may arrive as numeric text; integer fields take
whole values only (3000.0 is 3000, 2.5 is invalid); text fields take JSON
strings only, stripped of surrounding Unicode white space. NaN and infinite
values are not valid numbers.

Each reader returns a ``Field``: the typed value (NULL when it failed) and a
boolean ``bad`` that is true when the field breaks its rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


@dataclass
class Field:
    value: Column
    bad: Column


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def get(v: Column, key: str) -> Column:
    """The variant at top-level ``key`` of object ``v``; SQL NULL when absent."""
    path = "$." + key if key.isidentifier() else "$['" + key + "']"
    return F.try_variant_get(v, path, "variant")


def is_absent(field: Column) -> Column:
    return field.isNull()


def is_json_null(field: Column) -> Column:
    return F.coalesce(F.is_variant_null(field), F.lit(False))


#: Decimal numbers as text; a plain cast would also take "12d" and hexadecimal forms.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def type_of(field: Column) -> Column:
    return F.schema_of_variant(field)


def _as_double(field: Column) -> Column:
    return F.try_variant_get(field, "$", "double")


def _valid_number(field: Column) -> tuple[Column, Column]:
    t = type_of(field)
    d = _as_double(field)
    written = F.try_variant_get(field, "$", "string").rlike(_DECIMAL_TEXT)
    typed_ok = t.rlike(_NUMERIC_TYPES) | ((t == "STRING") & written)
    ok = typed_ok & d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return ok, d


def _present(field: Column) -> Column:
    return field.isNotNull() & ~is_json_null(field)


def text(field: Column, required: bool) -> Field:
    """A JSON string, stripped. Absent or null: NULL (bad when required)."""
    present = _present(field)
    ok = present & (type_of(field) == "STRING")
    value = F.when(ok, strip_text(F.try_variant_get(field, "$", "string")))
    bad = F.when(present, ~ok).otherwise(F.lit(required))
    return Field(value, bad)


def number(field: Column, required: bool, when_null: float | None = None,
           when_absent: float | None = None, null_is_bad: bool | None = None,
           absent_is_bad: bool | None = None) -> Field:
    """A double from a JSON number or numeric text.

    ``when_null`` / ``when_absent`` give defaults; otherwise a missing value is
    NULL and bad exactly when ``required`` (overridable per case).
    """
    ok, d = _valid_number(field)
    absent, null = is_absent(field), is_json_null(field)
    null_bad = required if null_is_bad is None else null_is_bad
    absent_bad = required if absent_is_bad is None else absent_is_bad
    if when_null is not None:
        null_bad = False
    if when_absent is not None:
        absent_bad = False
    value = (F.when(absent, F.lit(when_absent).cast("double"))
             .when(null, F.lit(when_null).cast("double"))
             .when(ok, d))
    bad = F.when(absent, F.lit(absent_bad)).when(null, F.lit(null_bad)).otherwise(~ok)
    return Field(value, bad)


def whole(field: Column, required: bool, spark_type: str = "bigint",
          when_null: int | None = None, when_absent: int | None = None,
          keep_null: bool = False) -> Field:
    """A whole number (``bigint`` or ``int``) from a JSON number or numeric text.

    3000.0 and "3000" are accepted, 2.5 is not; values outside the type's
    range are bad. ``keep_null`` lets a JSON null through as NULL.
    """
    ok, d = _valid_number(field)
    exact = F.coalesce(F.try_variant_get(field, "$", spark_type), d.try_cast(spark_type))
    is_whole = ok & (d == F.floor(d)) & exact.isNotNull()
    absent, null = is_absent(field), is_json_null(field)
    absent_bad = required and when_absent is None
    null_bad = required and when_null is None and not keep_null
    value = (F.when(absent, F.lit(when_absent).cast(spark_type))
             .when(null, F.lit(when_null).cast(spark_type))
             .when(is_whole, exact))
    bad = F.when(absent, F.lit(absent_bad)).when(null, F.lit(null_bad)).otherwise(~is_whole)
    return Field(value, bad)


def rounded(field: Column) -> Field:
    """An optional bigint from any number or numeric text, rounded with halves away from zero.

    Values outside the bigint range are bad; an absent or null field is NULL.
    """
    ok, d = _valid_number(field)
    exact = F.try_variant_get(field, "$", "decimal(38,18)")
    near = F.when(exact.isNotNull(), F.round(exact).try_cast("bigint")).otherwise(F.round(d).try_cast("bigint"))
    present = _present(field)
    return Field(F.when(present & ok, near), present & ~(ok & near.isNotNull()))


def error_list(checks: dict[str, Column]) -> Column:
    """Sorted, distinct names of the fields whose ``bad`` column is true."""
    names = [F.when(bad, F.lit(name)) for name, bad in checks.items()]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*names))))

"""Field access on catalog records, typed (landed lists) or raw JSON (variant).

Records arrive in two shapes.  Landed page records are typed: every field is an
array column and a null array means the key was absent.  Raw API records are
schemaless JSON, parsed to ``VARIANT``: a field may be a list, a bare scalar, a
JSON null or absent.  The helpers here give both shapes the same meaning:

* the *first value* of a field is its first list element, or the bare value
  when the field is not a list; null for an absent field, a JSON null or an
  empty list;
* text of a value is the string itself, or the JSON text of any other value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- typed lists


def first_element(arr: Column) -> Column:
    """First element of an array column; null when the array is null or empty."""
    return F.get(arr, 0)


def list_has_exact(arr: Column, value: str) -> Column:
    """True when an array holds an element exactly equal to ``value``.

    Case, inner and outer spaces count.  Null arrays, empty arrays and null
    elements never match; the result is never null.
    """
    return F.coalesce(F.exists(arr, lambda e: e == F.lit(value)), F.lit(False))


# ------------------------------------------------------------------- variants


def raw_field(record: Column, key: str) -> Column:
    """The value of JSON key ``key`` of a variant record (keys may hold ':')."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(record, f"$['{escaped}']", "variant")


def variant_kind(v: Column) -> Column:
    """Kind of a variant value.

    One of 'absent' (SQL null), 'null' (JSON null), 'array', 'object',
    'string', 'boolean' or 'number'.
    """
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(schema == F.lit("VOID"), F.lit("null"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema == F.lit("STRING"), F.lit("string"))
        .when(schema == F.lit("BOOLEAN"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def is_json_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def as_array(v: Column) -> Column:
    """The elements of a JSON list as ``array<variant>``; null when not a list."""
    return F.try_variant_get(v, "$", "array<variant>")


def variant_string(v: Column) -> Column:
    """The string of a JSON string value; null for every other kind."""
    return F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))


def variant_text(v: Column) -> Column:
    """A JSON string as itself, any other non-null value as its JSON text."""
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(is_json_string(v), F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def first_value(v: Column) -> Column:
    """First list element, or the value itself when it is not a list.

    Null for an absent field, a JSON null and an empty list; a JSON null first
    element is also null.
    """
    element = F.try_variant_get(v, "$[0]", "variant")
    first = F.coalesce(element, F.when(as_array(v).isNull(), v))
    return F.when(~F.is_variant_null(first), first)


def first_value_text(v: Column) -> Column:
    """Text of a field's first value (see :func:`variant_text`)."""
    return variant_text(first_value(v))


def first_value_json(v: Column) -> Column:
    """JSON text of a field's first value: strings quoted, numbers as written."""
    return F.to_json(first_value(v))


def keyword_list(v: Column) -> Column:
    """A raw keywords value as a text array for tag joining.

    A list gives the text of each element (a JSON null element stays null and
    later reads ``None``); a string gives its characters, an object its keys; ``false``, ``0`` and
    a JSON null give null (no tags); any other scalar gives its JSON text as the
    only element.
    """
    arr = as_array(v)
    kind = variant_kind(v)
    s = variant_string(v)
    as_texts = F.transform(arr, lambda e: variant_text(e))
    chars = F.filter(F.split(s, "", -1), lambda c: c != F.lit(""))
    scalar = F.array(variant_text(v))
    names = F.json_object_keys(F.to_json(v))
    falsy = is_falsy_scalar(v)
    return (
        F.when(arr.isNotNull(), as_texts)
        .when(kind == F.lit("string"), chars)
        .when(kind == F.lit("object"), names)
        .when(kind.isin("absent", "null") | falsy, F.lit(None).cast("array<string>"))
        .otherwise(scalar)
    )


def is_falsy_scalar(v: Column) -> Column:
    """JSON ``false`` or a number equal to zero."""
    kind = variant_kind(v)
    as_double = F.try_variant_get(v, "$", "double")
    as_bool = F.try_variant_get(v, "$", "boolean")
    return F.coalesce(
        ((kind == F.lit("boolean")) & ~as_bool) | ((kind == F.lit("number")) & (as_double == 0)),
        F.lit(False),
    )


def is_truthy_number_or_true(v: Column) -> Column:
    """JSON ``true`` or a non-zero number: a keywords value that breaks tag joining.

    Only these and strings that hold a number convert to a non-zero number, so the
    kind of lists is never looked up.
    """
    return F.when(F.try_variant_get(v, "$", "double") != 0, ~is_json_string(v)).otherwise(F.lit(False))


def raw_jurisdiction_matches(jurisdiction_value: Column, jurisdiction: str) -> Column:
    """Membership test of the collector on a raw jurisdiction value.

    A list matches when one of its string elements equals ``jurisdiction``
    exactly; a string matches when it contains ``jurisdiction``; any other
    value never matches.  Never null.
    """
    arr = as_array(jurisdiction_value)
    in_list = F.exists(arr, lambda e: (F.try_variant_get(e, "$", "string") == F.lit(jurisdiction)) & is_json_string(e))
    in_text = variant_string(jurisdiction_value).contains(jurisdiction)
    return F.coalesce(F.when(arr.isNotNull(), in_list).otherwise(in_text), F.lit(False))


def raw_jurisdiction_text(jurisdiction_value: Column) -> Column:
    """A raw jurisdiction value as one text: list elements concatenated, a string as is.

    Non-string list elements contribute their text; null elements nothing.
    Any other value (absent, JSON null, number, object) gives ''.
    """
    arr = as_array(jurisdiction_value)
    joined = F.array_join(F.transform(arr, lambda e: variant_text(e)), "")
    return F.coalesce(
        F.when(arr.isNotNull(), joined).otherwise(variant_string(jurisdiction_value)),
        F.lit(""),
    )


def is_object(v: Column) -> Column:
    """True when a variant value is a JSON object.

    A cast to a struct without fields looks at the value's own type only, while its
    schema would describe everything in it.
    """
    return F.try_variant_get(v, "$", "struct<>").isNotNull()

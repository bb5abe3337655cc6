"""Column-to-column expressions shared by every operator."""

from catalogflow.functions.dates import epoch_seconds_to_day, month_start, utc_day, year_of
from catalogflow.functions.fields import (
    first_element,
    first_value,
    first_value_json,
    first_value_text,
    is_object,
    list_has_exact,
    raw_field,
    raw_jurisdiction_matches,
    raw_jurisdiction_text,
    variant_kind,
    variant_text,
)
from catalogflow.functions.text import (
    clean_tag_pieces,
    collapse_ws,
    join_keywords,
    na_to_null,
    normalise_format,
    split_tags,
    strip_ws,
    word_set,
)


def build_source_url(alias, base: str):
    """Dataset page address: ``base`` followed by the alias exactly as stored.

    The alias is not stripped first.  Null when the alias is null or ''.
    """
    from pyspark.sql import functions as F

    return F.concat(F.lit(base), F.nullif(alias, F.lit("")))


__all__ = [
    "build_source_url",
    "clean_tag_pieces",
    "collapse_ws",
    "epoch_seconds_to_day",
    "first_element",
    "first_value",
    "first_value_json",
    "first_value_text",
    "is_object",
    "join_keywords",
    "list_has_exact",
    "month_start",
    "na_to_null",
    "normalise_format",
    "raw_field",
    "raw_jurisdiction_matches",
    "raw_jurisdiction_text",
    "split_tags",
    "strip_ws",
    "utc_day",
    "variant_kind",
    "variant_text",
    "word_set",
    "year_of",
]

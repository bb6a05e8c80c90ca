"""Column expressions for parsing and normalizing strings."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, split, translate, when

_PADDING_CHARS = "".join(map(chr, range(ord(" ") + 1)))
_UNPADDED_LINE_PATTERN = r"\A[^\x00-\x20]++(?:(?<!,) (?!,)[^\x00-\x20]++)*+\z"
_FIELD_PADDING_PATTERN = r"(?<![^,])[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++(?![^,])"


def strip(text: Column) -> Column:
    """Remove spaces and control characters from both ends; ``trim`` would leave tabs."""
    return btrim(text, lit(_PADDING_CHARS))


def split_and_trim(line: Column) -> Column:
    """Split on commas and trim each field. Padding is rare, so a cheap check skips the replace for most lines."""
    return split(
        when(line.rlike(_UNPADDED_LINE_PATTERN), line).otherwise(
            regexp_replace(line, _FIELD_PADDING_PATTERN, "")
        ),
        ",",
    )


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Return null for other input or on 64-bit overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

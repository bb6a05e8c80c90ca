"""Column expressions that build JSON from already serialized fragments.

``to_json`` cannot write mixed-type arrays or embed a list that was serialized in parallel, and the
dashboard reports need both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)


def json_string(text: Column) -> Column:
    """Serialize text as a quoted JSON string, escaping only what JSON requires."""
    array_json = to_json(array(text))
    return array_json.substr(lit(2), length(array_json) - 2)


def json_number(number: Column) -> Column:
    """Serialize a value as an unquoted JSON number or ``null``."""
    return coalesce(number.cast("string"), lit("null"))


def json_fixed_point(number: Column, decimals: int) -> Column:
    """Serialize a finite double with a fixed number of decimal places, rounding half away from zero."""
    decimal_text = number.try_cast(f"decimal(38, {decimals})").cast("string")
    overflow_fallback = when(
        number.isNotNull(), format_string(f"%.{decimals}f", number)
    )
    return json_number(coalesce(decimal_text, overflow_fallback))


def json_array(*items: Column) -> Column:
    """Build a JSON array from serialized items, skipping SQL nulls."""
    return concat(lit("["), concat_ws(",", *items), lit("]"))


def json_object(*serialized_members: Column, **members: Column) -> Column:
    """Build a JSON object from serialized ``"name":value`` members, followed by the keyword members."""
    named_members = [
        concat(lit(f'"{name}":'), value) for name, value in members.items()
    ]
    return concat(
        lit("{"), concat_ws(",", *serialized_members, *named_members), lit("}")
    )


def concat_sorted(item: Column, *sort_cols: str) -> Column:
    """Aggregate a group's non-null items into a comma-separated string, ordered by ``sort_cols``."""
    entries = sort_array(collect_list(struct(*sort_cols, item.alias("_item"))))
    return array_join(entries["_item"], ",")

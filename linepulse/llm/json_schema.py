"""Strict JSON parsing and JSON Schema validation as expressions over Spark's variant type.

Variants store object keys in sorted order, so ``to_json`` produces canonical output: sorted keys, no whitespace,
and no trailing zeros in decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    concat,
    create_map,
    exists,
    flatten,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

# Maps the first character of a JSON value to its type; anything else is a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_BOUND_KEYWORDS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
}


def parse_json_strict(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value with no duplicate keys."""
    # Spark's parser ignores trailing content, so parse the text as the first element of a two-element array.
    wrapped = try_parse_json(concat(lit("["), text, lit(",0]"))).try_cast(
        "array<variant>"
    )
    return transform(array(wrapped), lambda values: when(size(values) == 2, values[0]))[
        0
    ]


def json_type_of(value: Column) -> Column:
    type_map = create_map(
        *(lit(x) for pair in _TYPE_BY_FIRST_CHAR.items() for x in pair)
    )
    return coalesce(
        try_element_at(type_map, substring(_text(value), 1, 1)), lit("number")
    )


def find_violations(value: Column, schema: Column, exempt_pattern: str) -> Column:
    """Validate a value recursively against a schema and return a sorted array of ``keyword:path`` violations.

    Supports ``type``, ``enum``, ``required``, ``additionalProperties: false`` and numeric and length bounds,
    descending through ``properties`` and ``items``. Other keywords are ignored, as is any part of the value whose
    canonical JSON matches ``exempt_pattern``.
    """

    def validate_level(acc: Column, _: Column) -> Column:
        nodes = F.filter(
            acc["nodes"],
            lambda node: node["schema"].isNotNull()
            & ~_text(node["value"]).rlike(exempt_pattern),
        )
        violations = concat(acc["found"], flatten(transform(nodes, _node_violations)))
        return struct(
            flatten(transform(nodes, _child_nodes)).alias("nodes"),
            violations.alias("found"),
        )

    root = array(_make_node(lit("$"), value, schema)).alias("nodes")
    # The number of nesting keywords is an upper bound on the schema depth.
    levels = sequence(lit(0), regexp_count(_text(schema), lit('"(properties|items)":')))
    result = aggregate(
        levels,
        struct(root, array().cast("array<string>").alias("found")),
        validate_level,
    )
    return sort_array(result["found"])


def _text(value: Column) -> Column:
    return coalesce(to_json(value), lit("null"))


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_keyword(node: Column, keyword: str, data_type: str) -> Column:
    return try_variant_get(node["schema"], f"$.{keyword}", data_type)


def _concat_non_null(*array_cols: Column) -> Column:
    """Concatenate array columns, skipping null arrays."""
    return flatten(array_compact(array(*array_cols)))


def _child_nodes(node: Column) -> Column:
    properties = _get_keyword(node, "properties", "map<string, variant>")

    def make_field_node(entry: Column) -> Column:
        path = concat(node["path"], lit("."), entry["key"])
        return _make_node(
            path, entry["value"], try_element_at(properties, entry["key"])
        )

    def make_item_node(value: Column, index: Column) -> Column:
        return _make_node(
            concat(node["path"], lit("["), index, lit("]")),
            value,
            _get_keyword(node, "items", "variant"),
        )

    fields = map_entries(node["value"].try_cast("map<string, variant>"))
    return _concat_non_null(
        transform(fields, make_field_node),
        transform(node["value"].try_cast("array<variant>"), make_item_node),
    )


def _node_violations(node: Column) -> Column:
    value, path = node["value"], node["path"]
    measures = {
        "number": value.try_cast("double"),
        "string": length(value.try_cast("string")),
        "array": size(value.try_cast("array<variant>")),
    }

    def check_constraints(json_type: Column) -> Column:
        allowed_types = coalesce(
            _get_keyword(node, "type", "array<string>"),
            array(_get_keyword(node, "type", "string")),
        )
        is_integer = (json_type == "number") & (measures["number"] % 1 == 0)
        violated = {
            "type": ~array_contains(allowed_types, json_type)
            & ~(is_integer & array_contains(allowed_types, "integer")),
            "enum": ~exists(
                _get_keyword(node, "enum", "array<variant>"),
                lambda x: _text(x) == _text(value),
            ),
        }
        for bounded_type, (min_key, max_key) in _BOUND_KEYWORDS.items():
            violated[min_key] = (json_type == bounded_type) & (
                _get_keyword(node, min_key, "double") > measures[bounded_type]
            )
            violated[max_key] = (json_type == bounded_type) & (
                _get_keyword(node, max_key, "double") < measures[bounded_type]
            )
        return array_compact(
            array(
                *(
                    when(condition, concat(lit(f"{keyword}:"), path))
                    for keyword, condition in violated.items()
                )
            )
        )

    def format_violations(keyword: str, names: Column) -> Column:
        return transform(
            names, lambda name: concat(lit(f"{keyword}:"), path, lit("."), name)
        )

    keys = map_keys(value.try_cast("map<string, variant>"))
    declared = coalesce(
        map_keys(_get_keyword(node, "properties", "map<string, variant>")), array()
    )
    undeclared = when(
        ~_get_keyword(node, "additionalProperties", "boolean"),
        array_except(keys, declared),
    )
    return _concat_non_null(
        transform(array(json_type_of(value)), check_constraints)[0],
        format_violations(
            "required",
            array_except(_get_keyword(node, "required", "array<string>"), keys),
        ),
        format_violations("additionalProperties", undeclared),
    )

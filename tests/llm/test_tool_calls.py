"""Tests for linking, ordering, validating and serialising tool calls. All chat turns are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import col, from_json, lit, parse_json

from linepulse.llm.json_schema import parse_json_strict, find_violations
from linepulse.llm.tool_calls import TOOL_CALLS_SCHEMA, link_tool_calls
from tests.explain import get_query_plan
from tests.llm.texts import documents, add_conflicting_columns

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string, tool_calls string, tool_call_id string"
STOP_SCHEMA = {
    "type": "object",
    "properties": {"city": {"type": "string", "minLength": 2}},
    "required": ["city"],
}
TRIP_SCHEMA = {
    "type": "object",
    "properties": {
        "days": {"type": "integer", "minimum": 1, "maximum": 9},
        "by": {"enum": ["rail", 1, None]},
        "note": {"type": ["string", "null"]},
        "stops": {"type": "array", "items": STOP_SCHEMA, "maxItems": 2},
    },
    "required": ["days"],
    "additionalProperties": False,
}
TOOLS = [
    ("trip", json.dumps(TRIP_SCHEMA)),
    ("trip", json.dumps(TRIP_SCHEMA)),
    ("any", None),
    ("broken", "{"),
    (None, "{}"),
]


def make_tool_call(
    call_id: str | None,
    *dependencies: str,
    name: str | None = "any",
    arguments: str | None = "",
) -> dict:
    default_arguments = json.dumps(
        {"after": [{"$ref": dependency} for dependency in dependencies]}
    )
    return {
        "id": call_id,
        "name": name,
        "arguments": default_arguments if arguments == "" else arguments,
    }


def make_assistant_message(
    conv_id: int | None, turn: int | None, *calls: dict | None, text: str | None = None
) -> tuple:
    return conv_id, turn, "assistant", text, json.dumps(calls), None


def make_tool_message(
    conv_id: int | None,
    turn: int | None,
    call_id: str | None,
    text: str | None = "done",
) -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def run_link_tool_calls(spark, rows: list[tuple]):
    messages = documents(spark, rows, MESSAGES_SCHEMA).withColumn(
        "tool_calls", from_json("tool_calls", TOOL_CALLS_SCHEMA)
    )
    return link_tool_calls(
        add_conflicting_columns(messages),
        documents(spark, TOOLS, "name string, parameters string"),
    )


DEPENDENCY_GRAPH = {
    f"n{n}": [f"n{x}" for x in random.Random(n).sample(range(n), min(n, 2))]
    for n in range(30)
}
MESSAGE_LOG = [
    (1, 0, "user", 'Plan "it"\n', None, None),
    make_tool_message(1, 1, "b", '{"z": 1.50, "a": [ ]}'),
    make_assistant_message(
        1,
        2,
        make_tool_call("b", "a"),
        make_tool_call("a", name="trip", arguments='{ "note": "é", "days": 2.0 }'),
        text="On it.",
    ),
    (1, 3, "user", "Well?", None, None),
    make_tool_message(1, 4, "a", "42"),
    make_assistant_message(
        2,
        0,
        make_tool_call("x", "y"),
        make_tool_call("y", "x"),
        make_tool_call("z", "x"),
        make_tool_call("early", "late"),
        make_tool_call("lost", "nowhere"),
    ),
    make_assistant_message(
        2,
        1,
        make_tool_call("late", "early"),
        make_tool_call("u", name="nope"),
        make_tool_call("s", name="broken"),
        make_tool_call("j", arguments="{} x"),
    ),
    *[
        make_tool_message(2, 2, call_id)
        for call_id in ("x", "y", "z", "early", "lost", "late", "u", "s")
    ],
    make_tool_message(2, 3, "stray"),
    *[
        row
        for n in range(80)
        for row in (
            make_assistant_message(3, 2 * n, make_tool_call("same")),
            make_tool_message(3, 2 * n + 1, "same", f"{n}"),
        )
    ],
    make_assistant_message(
        4,
        0,
        *(
            make_tool_call(call_id, *DEPENDENCY_GRAPH[call_id])
            for call_id in random.Random(0).sample(
                list(DEPENDENCY_GRAPH), len(DEPENDENCY_GRAPH)
            )
        ),
    ),
    *[(None, None, None, None, None, None)] * 2,
    make_assistant_message(
        None, 1, make_tool_call(None, name=None, arguments=None), None
    ),
    make_tool_message(None, 2, None, None),
    *[
        make_assistant_message(None, 3, make_tool_call("twice")),
        make_tool_message(None, 4, "twice", "long " * 200_000),
    ]
    * 2,
]


@pytest.fixture(scope="module")
def events(spark):
    result = run_link_tool_calls(spark, MESSAGE_LOG)
    assert "Python" not in get_query_plan(result)
    rows = sorted(result.collect(), key=lambda row: row.position)
    return {
        conv_id: [row for row in rows if row.conv_id == conv_id]
        for conv_id in (1, 2, 3, 4, None)
    }


def test_conversation_is_ordered_and_serialised_as_canonical_json(events):
    assert [row.json for row in events[1]] == [
        r'{"content":"Plan \"it\"\n","role":"user","type":"message"}',
        '{"content":"On it.","role":"assistant","type":"message"}',
        '{"arguments":{"days":2,"note":"é"},"id":"a","name":"trip","role":"assistant","type":"tool_call"}',
        '{"content":"42","id":"a","name":"trip","role":"tool","type":"tool_result"}',
        '{"arguments":{"after":[{"$ref":"a"}]},"id":"b","name":"any","role":"assistant","type":"tool_call"}',
        '{"content":{"a":[],"z":1.5},"id":"b","name":"any","role":"tool","type":"tool_result"}',
        '{"content":"Well?","role":"user","type":"message"}',
    ]
    assert not any(row.problems for row in events[1])


def test_positions_have_no_gaps(events):
    assert all(
        [row.position for row in rows] == list(range(len(rows)))
        for rows in events.values()
    )


def test_reports_validation_errors_per_call(events):
    assert {row.call_id: row.problems for row in events[2] if row.problems} == {
        **dict.fromkeys("xyz", ["circular_reference"]),
        **dict.fromkeys(["early", "lost"], ["unresolved_reference"]),
        "u": ["unknown_tool"],
        "s": ["invalid_schema"],
        "j": ["invalid_json", "no_result"],
        "stray": ["no_call"],
    }


def test_reused_call_id_is_linked_by_occurrence(events):
    assert [json.loads(row.json).get("content") for row in events[3]] == [
        x for n in range(80) for x in (None, f"{n}")
    ]


def test_calls_are_topologically_sorted(events):
    positions = {row.call_id: row.position for row in events[4]}
    assert all(
        positions[dependency] < positions[call_id]
        for call_id, dependencies in DEPENDENCY_GRAPH.items()
        for dependency in dependencies
    )


def test_preserves_null_and_duplicate_rows(events):
    assert [(row.type, row.problems) for row in events[None]] == [
        *[("message", [])] * 2,
        *[("tool_call", ["invalid_json", "unknown_tool", "no_result"])] * 2,
        ("tool_result", ["no_call"]),
        *[("tool_call", []), ("tool_result", [])] * 2,
    ]
    assert json.loads(events[None][-1].json)["content"] == "long " * 200_000


def test_accepts_empty_log_without_tool_columns(spark):
    messages = documents(
        spark, [], "conv_id bigint, turn bigint, role string, text string"
    )
    assert (
        link_tool_calls(
            messages, documents(spark, [], "name string, parameters string")
        ).collect()
        == []
    )


def test_arguments_are_validated_at_any_depth(spark):
    expected = {
        '{"days": 9, "by": null, "note": null, "stops": [{"city": "Ur", "more": 1}]}': [],
        '{"days": {"$ref": "a"}, "by": 1.0}': [],
        "{}": ["required:$.days"],
        "[1]": ["type:$"],
        '{"days": "3", "by": "1", "note": 5}': [
            "enum:$.by",
            "type:$.days",
            "type:$.note",
        ],
        '{"days": 0.5, "x.y": true}': [
            "additionalProperties:$.x.y",
            "minimum:$.days",
            "type:$.days",
        ],
        '{"days": true, "stops": {}}': ["type:$.days", "type:$.stops"],
        '{"days": 10, "stops": [{}, {"city": "X"}, null]}': [
            "maxItems:$.stops",
            "maximum:$.days",
            "minLength:$.stops[1].city",
            "required:$.stops[0].city",
            "type:$.stops[2]",
        ],
    }
    violations = find_violations(
        parse_json_strict(col("text")),
        parse_json(lit(json.dumps(TRIP_SCHEMA))),
        r'^\{"\$ref"',
    )
    assert (
        dict(documents(spark, enumerate(expected)).select("text", violations).collect())
        == expected
    )


def test_strict_parser_requires_exactly_one_valid_json_value(spark):
    texts = [
        None,
        "",
        "1 2",
        "1, 2",
        '{"a": 1} x',
        '{"a": 1, "a": 2}',
        "{'a': 1}",
        '{"a": 1',
    ]
    assert (
        documents(spark, enumerate(texts))
        .filter(parse_json_strict(col("text")).isNotNull())
        .collect()
        == []
    )

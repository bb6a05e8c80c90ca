"""Normalise chat logs with tool calls to a canonical form, using only built-in Spark functions.

A message may have ``tool_calls``, each with an ``id``, a tool ``name`` and ``arguments`` as a JSON string. A message
with role ``tool`` holds the result of the call in its ``tool_call_id``. Within arguments, ``{"$ref": "<id>"}``
references the result of another call, which must therefore come first.

Conversations are never collected into a single row, and those too long for one task are numbered in chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    forall,
    inline,
    lit,
    parse_json,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from linepulse.llm.json_schema import json_type_of, parse_json_strict, find_violations
from linepulse.llm.workspace import Materializer, materialize_table, workspace
from linepulse.operators.ordering import PrecedingAggregate, SkewAwareWindow

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"

_REFERENCE_PATTERN = r'\{"\$ref":"([^"]*)"\}'
# An event's position within its conversation. ``message`` is a hash that breaks ties between equal turns.
_POSITION_COLUMNS = ["turn", "message", "step"]
_SORT_COLUMNS = [*_POSITION_COLUMNS, "use", "is_result"]


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row ``(conv_id, position, turn, type, call_id, json, problems)`` per text message, call and result.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text`` and, if any tool is used, ``tool_calls`` and
    ``tool_call_id``. ``tools`` maps each ``name`` to its ``parameters``, a JSON Schema; duplicate names use the maximum
    value. ``position`` is zero-based and follows a topological order: by turn, with a message's text before its calls,
    each call after the calls it references, and each result directly after its call, wherever it was logged.

    Nothing is dropped, regardless of length. Errors are listed in ``problems``: ``invalid_json``, ``unknown_tool``,
    ``invalid_schema``, schema violations as ``keyword:path``, ``unresolved_reference``, ``circular_reference``,
    ``no_result``, and ``no_call`` for an unmatched result, which stays in its original turn.

    Null call ids never match, null turns sort first, and null conversation ids form one conversation. If an id is
    reused, as in duplicate rows, its nth result matches its nth call. Equal turns are ordered by a hash of the message.
    """
    normalised = _normalise_messages(messages)
    is_result = col("role").eqNullSafe("tool")
    has_calls = size("calls") > 0
    with workspace(messages.sparkSession, "calls") as materialize:
        calls = materialize(
            _validate_calls(
                _sort_calls_topologically(normalised.filter(has_calls)),
                materialize(_build_tool_schemas(tools)),
            )
        )
        results = materialize(
            normalised.filter(is_result).select(
                "conv_id", *_POSITION_COLUMNS, "call_id", "text"
            )
        )
        tool_events = materialize_table(
            _join_calls_to_results(_check_references(calls, materialize), results),
            "tool-events",
        )

    text_messages = normalised.filter(~is_result & (~has_calls | (col("text") != "")))
    message_event = _build_event(
        "message", array(), content=col("text"), role=col("role")
    )
    events = text_messages.withColumn("use", lit(0)).select(
        "conv_id", *_POSITION_COLUMNS, "use", message_event.alias("event")
    )
    events = events.select("conv_id", *_POSITION_COLUMNS, "use", "event.*").unionByName(
        tool_events
    )
    numbered = SkewAwareWindow(events, ["conv_id"], _SORT_COLUMNS).scan(
        events, position=PrecedingAggregate.total(lit(1))
    )
    return numbered.select(
        "conv_id", "position", "turn", "type", "call_id", "json", "problems"
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    def column_or_null(name: str, data_type: str) -> Column:
        return col(name) if name in messages.columns else lit(None).cast(data_type)

    def normalise_call(call: Column) -> Column:
        return struct(
            *(
                call[name].cast("string").alias(name)
                for name in ("id", "name", "arguments")
            )
        )

    calls = coalesce(
        transform(column_or_null("tool_calls", TOOL_CALLS_SCHEMA), normalise_call),
        array(),
    )
    call_id = column_or_null("tool_call_id", "string").cast("string")
    normalised = messages.select(
        "conv_id",
        "turn",
        "role",
        "text",
        calls.alias("calls"),
        call_id.alias("call_id"),
    )
    return normalised.withColumns(
        {"message": xxhash64("role", "text", "calls", "call_id"), "step": lit(-1)}
    )


def _build_tool_schemas(tools: DataFrame) -> DataFrame:
    schema = parse_json_strict(coalesce(F.max("parameters"), lit("{}")))
    return tools.groupBy("name").agg(
        to_json(schema).alias("schema"), lit(True).alias("is_known")
    )


def _sort_calls_topologically(messages: DataFrame) -> DataFrame:
    """Return one row per call, with its ``step`` within its message and the ids it references ``outside`` that message.

    Uses Kahn's algorithm level by level: each pass assigns the next level to calls whose dependencies all have one.
    Calls that never get a level are in a cycle or depend on one, and sort last.
    """

    def add_canonical_arguments(call: Column) -> Column:
        return call.withField(
            "canonical", to_json(parse_json_strict(call["arguments"]))
        )

    def add_references(call: Column) -> Column:
        references = regexp_extract_all(
            coalesce(call["canonical"], lit("")), lit(_REFERENCE_PATTERN)
        )
        return call.withField("references", array_distinct(references))

    def find_dependencies(call: Column) -> Column:
        ids = col("calls")["id"]
        return array_remove(
            transform(
                call["references"], lambda ref: array_position(ids, ref).cast("int")
            ),
            0,
        )

    def update_levels(levels: Column, level: Column) -> Column:
        def assign_level(current: Column, deps: Column) -> Column:
            return coalesce(
                current,
                when(
                    forall(deps, lambda pos: element_at(levels, pos).isNotNull()), level
                ),
            )

        return zip_with(levels, "needs", assign_level)

    def add_sort_key(call: Column, index: Column) -> Column:
        level = col("levels")[index].alias("level")
        return struct(
            level.isNull().alias("circular"),
            level,
            index.alias("index"),
            call.alias("call"),
        )

    n_calls = size("calls")
    levels = aggregate(
        sequence(lit(1), n_calls),
        array_repeat(lit(None).cast("int"), n_calls),
        update_levels,
    )
    return (
        messages.withColumn(
            "calls",
            transform(transform("calls", add_canonical_arguments), add_references),
        )
        .withColumn("needs", transform("calls", find_dependencies))
        .withColumns({"levels": levels, "ids": col("calls")["id"]})
        .select(
            "conv_id",
            "turn",
            "message",
            "role",
            "ids",
            posexplode(sort_array(transform("calls", add_sort_key))),
        )
        .select(
            "conv_id",
            "turn",
            "message",
            col("pos").alias("step"),
            "role",
            col("col.call.id").alias("call_id"),
            *(f"col.call.{name}" for name in ("name", "arguments", "canonical")),
            "col.circular",
            array_except("col.call.references", "ids").alias("outside"),
        )
    )


def _validate_calls(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add validation errors as ``problems``. Spark broadcasts the schemas if their materialized size allows it."""
    is_json = col("canonical").isNotNull()
    has_schema = col("schema").isNotNull()
    flags = _problem_flags(
        invalid_json=~is_json,
        unknown_tool=col("is_known").isNull(),
        invalid_schema=col("is_known") & ~has_schema,
        circular_reference=col("circular"),
    )
    violations = find_violations(
        parse_json("canonical"), parse_json("schema"), f"^{_REFERENCE_PATTERN}$"
    )
    problems = concat(flags, when(is_json & has_schema, violations).otherwise(array()))
    return (
        calls.join(schemas, "name", "left")
        .withColumn("problems", problems)
        .drop("schema", "is_known", "circular")
    )


def _check_references(calls: DataFrame, materialize: Materializer) -> DataFrame:
    """Flag calls that reference an id not defined in the same message or an earlier one.

    References are materialized so Spark knows their size. When there are few, the joins avoid shuffling other calls.
    """
    call_key = struct("conv_id", "call_id").alias("call")
    position = struct("conv_id", *_POSITION_COLUMNS).alias("place")
    references = materialize(
        calls.select("conv_id", position, explode("outside").alias("call_id")).select(
            call_key, "place"
        )
    )
    targets = calls.select(call_key, position).join(
        references.select("call"), "call", "left_semi"
    )
    unresolved = materialize(
        references.join(
            materialize(targets.groupBy("call").agg(F.min("place").alias("first"))),
            "call",
            "left",
        )
        .filter(col("first").isNull() | (col("first") > col("place")))
        .select("place", lit(True).alias("unresolved"))
        .distinct()
    )
    problems = concat(
        "problems", _problem_flags(unresolved_reference=col("unresolved"))
    )
    checked = (
        calls.withColumn("place", position)
        .join(unresolved, "place", "left")
        .withColumn("problems", problems)
    )
    return checked.drop("place", "unresolved", "outside")


def _join_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Build call and result events. Numbering each id's occurrences makes the join one-to-one and avoids hot keys."""

    def add_join_key(df: DataFrame, side: str) -> DataFrame:
        numbered = SkewAwareWindow(df, ["conv_id", "call_id"], _POSITION_COLUMNS).scan(
            df, use=PrecedingAggregate.total(lit(1))
        )
        null_id_side = when(col("call_id").isNull(), side).alias("side")
        join_key = struct("conv_id", "call_id", "use", null_id_side)
        return numbered.select(join_key.alias("key"), struct("*").alias(side))

    call, result = col("call"), col("result")
    call_event = _build_event(
        "tool_call",
        concat(call["problems"], _problem_flags(no_result=result.isNull())),
        arguments=coalesce(
            parse_json(call["canonical"]), call["arguments"].cast("variant")
        ),
        id=call["call_id"],
        name=call["name"],
        role=call["role"],
    )
    result_event = _build_event(
        "tool_result",
        _problem_flags(no_call=call.isNull()),
        content=transform(
            array(parse_json_strict(result["text"])),
            lambda value: _result_content(value, result["text"]),
        )[0],
        id=result["call_id"],
        name=call["name"],
        role=lit("tool"),
    )
    pairs = (
        add_join_key(calls, "call")
        .hint("shuffle_hash")
        .join(add_join_key(results, "result"), "key", "full")
    )
    events = array_compact(
        array(
            when(call.isNotNull(), call_event), when(result.isNotNull(), result_event)
        )
    )
    position_columns = (
        when(call.isNull(), result[name]).otherwise(call[name]).alias(name)
        for name in _POSITION_COLUMNS
    )
    return pairs.select("key.conv_id", *position_columns, "key.use", inline(events))


def _result_content(value: Column, text: Column) -> Column:
    """Return the parsed value if the result is a JSON object or array, otherwise the raw text."""
    return when(json_type_of(value).isin("object", "array"), value).otherwise(
        text.cast("variant")
    )


def _build_event(event_type: str, problems: Column, **fields: Column) -> Column:
    """Build a struct of the output columns. Its JSON sorts keys and keeps nulls, so equal events are byte-identical."""
    json_fields = (
        column.alias(name)
        for name, column in sorted((fields | {"type": lit(event_type)}).items())
    )
    return struct(
        lit(event_type == "tool_result").alias("is_result"),
        lit(event_type).alias("type"),
        fields.get("id", lit(None).cast("string")).alias("call_id"),
        to_json(struct(*json_fields), {"ignoreNullFields": "false"}).alias("json"),
        problems.cast("array<string>").alias("problems"),
    )


def _problem_flags(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )

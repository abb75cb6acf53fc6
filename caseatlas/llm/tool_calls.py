"""Convert tool-use conversations to canonical JSON, linking, ordering and validating each call.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``. Calls are embedded in ``assistant``
messages and results in ``tool`` messages, using the markup of open chat templates:

    <tool_call>{"id": "b", "name": "fetch", "arguments": {...}, "depends_on": ["a"]}</tool_call>
    <tool_response>{"id": "b", "content": ...}</tool_response>

Canonical JSON has recursively sorted keys, no whitespace, the shortest escapes, and decimals
without trailing zeros. All logic uses DataFrame expressions, and long conversations are split.
"""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseatlas.llm.frames import (
    left_join_null_safe,
    broadcast_if_small,
    let,
    salted_lookup_join,
    text_or_empty,
    with_exclusive_cumsum,
)
from caseatlas.llm.json_schema import find_schema_violations
from caseatlas.session import materialize

# An unclosed block extends to the end of its message.
_MARKUP_PATTERNS = {
    "assistant": r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)",
    "tool": r"(?s)<tool_response>(.*?)(?:</tool_response>|\z)",
}
# ``origin``, a hash of the message, breaks ties between messages with the same turn.
_ORDER_COLUMNS = ["turn", "origin", "step"]
_CALL_JOIN_KEYS = ["conv_id", "call_id", "use"]


def create_tool_table(spark: SparkSession, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Create a DataFrame of each tool's ``name`` and the JSON ``schema`` for its arguments."""
    json_schemas = [json.dumps(schema) for schema in schemas.values()]
    names, json_schemas = (
        F.lit(values).cast("array<string>") for values in (list(schemas), json_schemas)
    )
    return (
        spark.range(1)
        .select(F.inline(F.arrays_zip(names, json_schemas)))
        .toDF("name", "schema")
    )


def link_tool_calls(
    messages: DataFrame, tools: DataFrame, items_per_part: int = 4096
) -> DataFrame:
    """Return one row per message, call and result with ``kind``, ``json`` and ``problems``.

    ``json`` is canonical. Within a ``conv_id``, the sort key is ``turn``, ``origin`` and ``step``:
    a message's plain text comes first, then its calls, each after its dependencies and directly
    before its result. Each run of ``items_per_part`` items shares a 0-based ``part`` number.

    Invalid items are flagged, never dropped. Calls can be flagged with ``malformed_call``,
    ``unknown_tool``, ``reused_id``, ``dependency_cycle``, ``unknown_dependency``,
    ``missing_result``, ``result_before_call`` and any schema violations. Results can be flagged
    with ``malformed_result`` and ``orphan_result``.

    The n-th call with an id is matched to the n-th result with that id, so duplicates are
    preserved. Null text is treated as empty, null turns sort first, and a null role or ``conv_id``
    is treated as a regular value. Other columns are ignored, and empty input returns no rows.
    """
    origin = F.xxhash64("role", "text").alias("origin")
    messages = messages.select(
        "conv_id", "turn", origin, "role", text_or_empty().alias("text")
    )
    keyed_messages = messages.withColumn("key", F.xxhash64("conv_id"))
    oversized_keys = materialize(
        _find_oversized_conversations(keyed_messages, items_per_part)
    )
    first_part = F.lit(0).cast("long")
    if oversized_keys.isEmpty():
        return _build_items(messages, tools, _number_id_occurrences).withColumn(
            "part", first_part
        )

    oversized_keys = broadcast_if_small(oversized_keys)
    regular, oversized = (
        keyed_messages.join(oversized_keys, "key", how)
        for how in ("left_anti", "left_semi")
    )
    regular_items = _build_items(regular, tools, _number_id_occurrences).withColumn(
        "part", first_part
    )
    oversized_items = _build_items(oversized, tools, _number_id_occurrences_skewed)
    numbered = with_exclusive_cumsum(
        oversized_items, "part", F.lit(1), ["conv_id"], [*_ORDER_COLUMNS, "json"]
    )
    return regular_items.unionByName(
        numbered.withColumn("part", F.floor(F.col("part") / items_per_part))
    )


def build_transcripts(items: DataFrame) -> DataFrame:
    """Serialize each ``part`` of a conversation as one JSON array, with its counts and problems."""

    def count_kind(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    sorted_json = F.sort_array(F.collect_list(F.struct(*_ORDER_COLUMNS, "json")))[
        "json"
    ]
    return items.groupBy("conv_id", "part").agg(
        count_kind("message").alias("n_messages"),
        count_kind("tool_call").alias("n_calls"),
        count_kind("tool_result").alias("n_results"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
            "problems"
        ),
        F.concat(F.lit("["), F.array_join(sorted_json, ","), F.lit("]")).alias("json"),
    )


def _find_oversized_conversations(
    messages: DataFrame, items_per_part: int
) -> DataFrame:
    """Return the ``key`` of each conversation whose messages and blocks may exceed one part."""
    block_counts = (
        F.when(F.col("role") == role, F.size(_extract_markup_blocks(role)))
        for role in _MARKUP_PATTERNS
    )
    item_counts = messages.groupBy("key").agg(
        F.sum(1 + F.coalesce(*block_counts, F.lit(0))).alias("items")
    )
    return item_counts.filter(F.col("items") > items_per_part).select("key")


def _build_items(
    messages: DataFrame,
    tools: DataFrame,
    number_occurrences: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    calls = materialize(number_occurrences(_extract_calls(messages)))
    validated_calls = _validate_calls(
        left_join_null_safe(calls, _find_unknown_dependencies(calls), _CALL_JOIN_KEYS),
        tools,
    )
    return _extract_plain_messages(messages).unionByName(
        _join_calls_and_results(
            validated_calls, number_occurrences(_extract_results(messages))
        )
    )


def _item_columns(kind: str, **fields: Column) -> list[Column]:
    """Build the ``kind`` and ``json`` columns, omitting null fields. Variant keys are presorted."""
    sorted_fields = sorted(
        {**fields, "type": F.lit(kind)}.items(), key=lambda field: field[0]
    )
    record = F.struct(*(value.alias(name) for name, value in sorted_fields))
    record_json = F.to_json(record, {"ignoreNullFields": "true"})
    return [F.lit(kind).alias("kind"), record_json.alias("json")]


def _collect_problems(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _extract_markup_blocks(role: str) -> Column:
    return F.regexp_extract_all("text", F.lit(_MARKUP_PATTERNS[role]), 1)


def _extract_plain_messages(messages: DataFrame) -> DataFrame:
    """Strip tool markup from messages, dropping those that had markup and are blank without it."""
    text = F.col("text")
    stripped_by_role = (
        F.when(F.col("role") == role, F.regexp_replace(text, pattern, ""))
        for role, pattern in _MARKUP_PATTERNS.items()
    )
    plain_messages = messages.withColumn("words", F.coalesce(*stripped_by_role, text))
    return plain_messages.filter(
        (F.col("words") == text) | F.col("words").rlike(r"\S")
    ).select(
        "conv_id",
        "turn",
        "origin",
        F.lit(0).alias("step"),
        *_item_columns("message", role=F.col("role"), content=F.col("words")),
        F.array().cast("array<string>").alias("problems"),
    )


def _extract_calls(messages: DataFrame) -> DataFrame:
    """Extract each message's calls in topological order, reserving even steps for their results."""

    def parse_call(raw: Column) -> Column:
        return let(F.try_parse_json(raw), lambda call: _parse_call_fields(call, raw))

    parsed_calls = F.transform(_extract_markup_blocks("assistant"), parse_call)
    sorted_calls = messages.filter("role = 'assistant'").select(
        "conv_id",
        "turn",
        "origin",
        F.posexplode(let(parsed_calls, _topological_sort)).alias("rank", "entry"),
    )
    step = (2 * F.col("rank") + 1).alias("step")
    return sorted_calls.select(
        "conv_id", "turn", "origin", step, "entry.call.*", "entry.cyclic"
    )


def _parse_call_fields(call: Column, raw: Column) -> Column:
    def get_field(name: str, data_type: str = "string") -> Column:
        return F.try_variant_get(call, f"$.{name}", data_type)

    # Some APIs send the arguments as a JSON-encoded string.
    argument_candidates = F.try_parse_json(get_field("arguments")), get_field(
        "arguments", "variant"
    )
    dependencies = F.coalesce(get_field("depends_on", "array<string>"), F.array())
    return F.struct(
        get_field("id").alias("call_id"),
        get_field("name").alias("name"),
        F.coalesce(F.to_json(F.coalesce(*argument_candidates)), F.lit("{}")).alias(
            "arguments"
        ),
        F.sort_array(F.array_distinct(F.filter(dependencies, F.isnotnull))).alias(
            "needs"
        ),
        F.when(get_field("id").isNull() | get_field("name").isNull(), raw).alias(
            "malformed"
        ),
    )


def _topological_sort(calls: Column) -> Column:
    """Sort one message's calls with Kahn's algorithm, preserving input order within each pass.

    Calls that are part of a cycle, or depend on one, come last and are flagged as ``cyclic``.
    """

    def make_state(done: Column, waiting: Column, made_progress: Column) -> Column:
        return F.struct(
            done.alias("done"), waiting.alias("waiting"), made_progress.alias("moving")
        )

    def run_pass(state: Column, _: Column) -> Column:
        def emit_ready_calls(pending_ids: Column) -> Column:
            ready = F.filter(
                state.waiting, lambda call: ~F.arrays_overlap(call.needs, pending_ids)
            )
            blocked = F.filter(
                state.waiting, lambda call: F.arrays_overlap(call.needs, pending_ids)
            )
            return make_state(F.concat(state.done, ready), blocked, F.size(ready) > 0)

        pending_ids = F.filter(state.waiting.call_id, F.isnotnull)
        return F.when(state.moving, let(pending_ids, emit_ready_calls)).otherwise(state)

    def flag_calls(subset: Column, cyclic: bool) -> Column:
        cyclic_flag = F.lit(cyclic).alias("cyclic")
        return F.transform(
            subset, lambda call: F.struct(call.alias("call"), cyclic_flag)
        )

    def finish(state: Column) -> Column:
        return F.concat(flag_calls(state.done, False), flag_calls(state.waiting, True))

    return F.aggregate(
        calls, make_state(F.slice(calls, 1, 0), calls, F.lit(True)), run_pass, finish
    )


def _extract_results(messages: DataFrame) -> DataFrame:
    blocks = messages.filter("role = 'tool'").select(
        "conv_id",
        "turn",
        "origin",
        F.posexplode(_extract_markup_blocks("tool")).alias("rank", "raw"),
    )
    call_id = F.try_variant_get("result", "$.id", "string")
    return blocks.withColumn("result", F.try_parse_json("raw")).select(
        "conv_id",
        "turn",
        "origin",
        (F.col("rank") + 1).alias("step"),
        call_id.alias("call_id"),
        F.try_variant_get("result", "$.content", "variant").alias("content"),
        F.when(call_id.isNull(), F.col("raw")).alias("malformed"),
    )


def _number_id_occurrences(rows: DataFrame) -> DataFrame:
    """Add ``use``, the 1-based occurrence number of each call id within its conversation."""
    window = Window.partitionBy("conv_id", "call_id").orderBy(*_ORDER_COLUMNS)
    return rows.withColumn("use", F.row_number().over(window))


def _number_id_occurrences_skewed(rows: DataFrame) -> DataFrame:
    """Like ``_number_id_occurrences``, but skew-safe, as some APIs give every call the same id."""
    numbered = with_exclusive_cumsum(
        rows, "use", F.lit(1), ["conv_id", "call_id"], _ORDER_COLUMNS
    )
    return numbered.withColumn("use", F.col("use") + 1)


def _find_unknown_dependencies(calls: DataFrame) -> DataFrame:
    """Find calls that depend on an id not defined in the same or an earlier message."""
    message_position = F.struct("turn", "origin")
    first_occurrences = calls.filter("use = 1").select(
        "conv_id",
        F.col("call_id").alias("needed"),
        message_position.alias("first_used"),
    )
    dependencies = calls.select(
        *_CALL_JOIN_KEYS, "turn", "origin", F.explode("needs").alias("needed")
    )
    joined = left_join_null_safe(dependencies, first_occurrences, ["conv_id", "needed"])
    unresolved = joined.filter(
        F.col("first_used").isNull() | (F.col("first_used") > message_position)
    )
    return unresolved.select(*_CALL_JOIN_KEYS, F.lit(True).alias("unmet")).distinct()


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Add a ``problems`` column listing each call's validation failures.

    A tool without a schema accepts any arguments. If a tool has several schemas, the
    lexicographically greatest is used.
    """
    schemas = tools.groupBy("name").agg(
        F.coalesce(F.max("schema"), F.lit("{}")).alias("schema")
    )
    call_problems = _collect_problems(
        unknown_tool=F.col("schema").isNull(),
        reused_id=F.col("use") > 1,
        dependency_cycle=F.col("cyclic"),
        unknown_dependency=F.col("unmet"),
    )
    problems = F.when(
        F.col("malformed").isNotNull(), F.lit(["malformed_call"])
    ).otherwise(
        F.concat(
            call_problems,
            find_schema_violations(F.try_parse_json("arguments"), F.col("schema")),
        )
    )
    salted_calls = calls.withColumn("spread", F.xxhash64(*_CALL_JOIN_KEYS))
    return salted_lookup_join(salted_calls, schemas, "name", "spread").withColumn(
        "problems", problems
    )


def _join_calls_and_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Hash-join calls to results and emit an item for each. Orphan results keep their position."""
    call, result = F.col("call"), F.col("result")
    call_columns = [
        *_CALL_JOIN_KEYS,
        *_ORDER_COLUMNS,
        "name",
        "arguments",
        "needs",
        "malformed",
        "problems",
    ]
    join_conditions = [
        call.conv_id.eqNullSafe(result.conv_id),
        call.call_id == result.call_id,
        call.use == result.use,
    ]
    result_structs = results.select(F.struct("*").alias("result")).hint("shuffle_hash")
    pairs = calls.select(F.struct(*call_columns).alias("call")).join(
        result_structs, join_conditions, "full"
    )

    def build_row(
        source: Column, step: Column, item: list[Column], problems: Column
    ) -> Column:
        message_keys = (
            source[name].alias(name) for name in ("conv_id", "turn", "origin")
        )
        return F.struct(
            *message_keys, step.alias("step"), *item, problems.alias("problems")
        )

    is_well_formed = call.malformed.isNull()
    call_item = _item_columns(
        "tool_call",
        id=call.call_id,
        name=call["name"],
        arguments=F.when(is_well_formed, F.try_parse_json(call.arguments)),
        depends_on=F.when(F.size(call.needs) > 0, call.needs),
        malformed=call.malformed,
    )
    result_item = _item_columns(
        "tool_result",
        id=result.call_id,
        content=result.content,
        malformed=result.malformed,
    )
    pairing_problems = _collect_problems(
        missing_result=is_well_formed & result.isNull(),
        result_before_call=result.turn < call.turn,
    )
    unmatched_problems = _collect_problems(
        malformed_result=result.malformed.isNotNull(),
        orphan_result=result.malformed.isNull(),
    )
    items = F.array(
        F.when(
            call.isNotNull(),
            build_row(
                call, call.step, call_item, F.concat(call.problems, pairing_problems)
            ),
        ),
        F.when(
            call.isNull(),
            build_row(result, result.step, result_item, unmatched_problems),
        ).when(
            result.isNotNull(),
            build_row(
                call, call.step + 1, result_item, F.array().cast("array<string>")
            ),
        ),
    )
    return pairs.select(F.inline(F.array_compact(items)))

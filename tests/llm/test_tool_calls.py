"""Tests for tool call linking and validation. All chat turns are synthetic test data."""

import json
import random

import pytest
from pyspark.sql import functions as F

from caseatlas.llm.json_schema import find_schema_violations
from caseatlas.llm.tool_calls import (
    link_tool_calls,
    create_tool_table,
    build_transcripts,
)
from tests.llm.corpus import with_conflicting_columns

MESSAGES = "conv_id long, turn long, role string, text string"
TOOLS = {"add": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def call(call_id, *depends_on, name="add", arguments=None) -> str:
    fields = {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments or {},
    }
    return f"<tool_call>\n{json.dumps(fields, indent=1)}\n</tool_call>"


def result(call_id, content=1) -> str:
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"


def random_dependencies() -> dict[str, list[str]]:
    rng = random.Random(1)
    deps_by_id = {
        f"c{i}": [f"c{j}" for j in rng.sample(range(i), min(i, 2))] for i in range(40)
    }
    return dict(rng.sample(list(deps_by_id.items()), len(deps_by_id)))


NESTED = {"z": [1.5, None, {"b": 'q"\n', "a": True}], "n": 2, "é": {}}
CHATS = {
    "linked": [
        ("user", "Add <tool_call> up"),
        (
            "assistant",
            "Sure."
            + call("b", "a", arguments=NESTED)
            + call("a", arguments='{"n": 1.0}'),
        ),
        ("tool", f"{result('b', NESTED)}\n{result('a')}"),
        ("assistant", call("c", "a")),
        ("tool", result("c")),
    ],
    "tangled": [
        (
            "assistant",
            "".join(
                call(call_id, *deps) for call_id, deps in random_dependencies().items()
            ),
        )
    ],
    "$.n: type": [
        ("assistant", call("a", arguments={"n": "1"})),
        ("tool", result("a")),
    ],
    "unknown_tool": [("assistant", call("a", name="other")), ("tool", result("a"))],
    "malformed_call": [("assistant", '<tool_call>{"id": "a", "na')],
    "malformed_result": [("tool", "<tool_response>[]</tool_response>")],
    "missing_result": [("assistant", call("a"))],
    "orphan_result": [("tool", result("a"))],
    "result_before_call": [("tool", result("a")), ("assistant", call("a"))],
    "reused_id": [
        ("assistant", call("a")),
        ("tool", result("a", "first")),
        ("assistant", call("a")),
        ("tool", result("a", "second")),
    ],
    "dependency_cycle": [
        ("assistant", call("a", "b") + call("b", "a")),
        ("tool", result("a") + result("b")),
    ],
    "unknown_dependency": [
        ("assistant", call("a", "later")),
        ("assistant", call("later")),
        ("tool", result("a") + result("later")),
    ],
}


def formatted(spark, rows, **options):
    messages_df = with_conflicting_columns(
        spark.createDataFrame(rows, MESSAGES), "origin", "step", "json"
    )
    return build_transcripts(
        link_tool_calls(messages_df, create_tool_table(spark, TOOLS), **options)
    ).collect()


@pytest.fixture(scope="module")
def chats(spark):
    rows = [
        (conv_id, *turn)
        for conv_id, chat in enumerate(CHATS.values())
        for turn in enumerate(chat)
    ]
    transcripts = formatted(
        spark, [(conv_id, turn, *message) for conv_id, turn, message in reversed(rows)]
    )
    return {list(CHATS)[row.conv_id]: row for row in transcripts}


def test_calls_are_ordered_and_followed_by_their_results_in_canonical_json(chats):
    base_call = {"type": "tool_call", "name": "add"}
    base_result = {"type": "tool_result"}
    expected = [
        {"type": "message", "role": "user", "content": "Add <tool_call> up"},
        {"type": "message", "role": "assistant", "content": "Sure."},
        {**base_call, "id": "a", "arguments": {"n": 1}},
        {**base_result, "id": "a", "content": 1},
        {**base_call, "id": "b", "arguments": NESTED, "depends_on": ["a"]},
        {**base_result, "id": "b", "content": NESTED},
        {**base_call, "id": "c", "arguments": {}, "depends_on": ["a"]},
        {**base_result, "id": "c", "content": 1},
    ]
    chat = chats["linked"]
    canonical_options = {
        "sort_keys": True,
        "separators": (",", ":"),
        "ensure_ascii": False,
    }
    assert chat.json == json.dumps(expected, **canonical_options)
    assert (chat.n_messages, chat.n_calls, chat.n_results, chat.problems) == (
        2,
        3,
        3,
        [],
    )


def test_calls_are_topologically_sorted(chats):
    order = [item["id"] for item in json.loads(chats["tangled"].json)]
    assert sorted(order) == sorted(random_dependencies())
    for call_id, deps in random_dependencies().items():
        assert all(order.index(dep) < order.index(call_id) for dep in deps)


@pytest.mark.parametrize("problem", list(CHATS)[2:])
def test_reports_each_problem_without_dropping_calls_or_results(chats, problem):
    chat = chats[problem]
    text = "".join(text for _, text in CHATS[problem])
    assert chat.problems == [problem]
    assert chat.n_calls == text.count("<tool_call>")
    assert chat.n_results == text.count("<tool_response>")


def test_reused_call_id_is_matched_to_results_in_order(chats):
    contents = [item.get("content") for item in json.loads(chats["reused_id"].json)]
    assert contents == [None, "first", None, "second"]


def test_handles_nulls_ties_and_long_conversations(spark):
    rows = [
        (None,) * 4,
        (None, 0, "assistant", call("a")),
        (None, 1, "tool", result("a")),
    ]
    rows += [(1, 0, "user", "same")] * 2 + [
        (1, 0, "user", "tie"),
        (1, 9, "tool", "x" * 2_000_000),
    ]
    parts = {
        (row.conv_id, row.part): row for row in formatted(spark, rows, items_per_part=3)
    }
    message_counts = {key: row.n_messages for key, row in parts.items()}
    assert message_counts == {(None, 0): 1, (1, 0): 3, (1, 1): 1}
    assert json.loads(parts[None, 0].json)[0] == {"content": "", "type": "message"}
    assert parts[None, 0].problems == []
    reordered = formatted(spark, rows[::-1], items_per_part=3)
    assert {(row.conv_id, row.part): row for row in reordered} == parts
    assert formatted(spark, []) == []


def test_splitting_conversations_does_not_affect_linking(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    exchanges = (
        [("assistant", call("a")), ("tool", result("a", i))] for i in range(300)
    )
    conversations = [
        *CHATS.values(),
        [message for exchange in exchanges for message in exchange],
    ]
    rows = [
        (i, turn, *message)
        for i, chat in enumerate(conversations)
        for turn, message in enumerate(chat)
    ]

    def merge_parts(parts) -> tuple[list, set]:
        items = [
            (row.conv_id, item)
            for row in sorted(parts)
            for item in json.loads(row.json)
        ]
        return items, {
            (row.conv_id, problem) for row in parts for problem in row.problems
        }

    parts = formatted(spark, rows, items_per_part=1)
    items, problems = merge_parts(parts)
    assert (items, problems) == merge_parts(formatted(spark, rows))
    assert len(parts) == len(items)
    assert [item["content"] for _, item in items[-599::2]] == list(range(300))


def test_schema_violations_are_detected_at_any_depth(spark):
    item = {"required": ["b"], "properties": {"b": {"maximum": 1}}}
    nested = {"properties": {"a": {"items": item}}}
    int_array = {"items": {"type": "integer"}}
    strict = {"properties": {"a": {}}, "additionalProperties": False}
    cases = [
        (
            {"a": [{"b": 1}, {"b": 2}, {}]},
            nested,
            ["$.a[2].b: required", "$.a[1].b: maximum"],
        ),
        ({"a": "no array"}, nested, []),
        ({"a": 1, "b": None}, strict, ["$.b: not allowed"]),
        ({"a": None}, {"additionalProperties": {"type": "string"}}, ["$.a: type"]),
        ([None, "x", 1], {"items": {"type": ["string", "null"]}}, ["$[2]: type"]),
        ([2.0, 2.5, True, "2"], int_array, ["$[1]: type", "$[2]: type", "$[3]: type"]),
        (3, {"type": "number", "minimum": 3.5}, ["$: minimum"]),
        ("1", {"enum": [1, "one"]}, ["$: enum"]),
        ({"b": 1, "a": 2}, {"enum": [{"a": 2, "b": 1}]}, []),
        ("\U0001f600", {"minLength": 2, "maxLength": 1}, ["$: minLength"]),
        ([], {"minItems": 1, "required": ["a"]}, ["$: minItems"]),
    ]
    df = spark.createDataFrame(
        [(json.dumps(v), json.dumps(s)) for v, s, _ in cases], ["v", "s"]
    )
    violations = df.select(
        find_schema_violations(F.parse_json("v"), F.col("s"))
    ).collect()
    assert [row[0] for row in violations] == [expected for _, _, expected in cases]


def test_validation_keywords_are_enforced_or_reported_as_unsupported(spark):
    string_type = {"type": "string"}
    max_five = {"maximum": 5}
    recursive = {
        "properties": {
            "n": max_five,
            "next": {"anyOf": [{"type": "null"}, {"$ref": "#"}]},
        }
    }
    ref_schema = {"$defs": {"a/b": [max_five]}, "items": {"$ref": "#/$defs/a~1b/0"}}
    exclusive_range = {"items": {"exclusiveMinimum": 0, "exclusiveMaximum": 2}}
    cases = [
        ([1, 9], ref_schema, ["$[1]: maximum"]),
        (
            {"next": {"next": {"next": {"next": {"n": 9}}}}},
            recursive,
            ["$.next: anyOf"],
        ),
        ({"next": {"next": {"n": 1, "next": None}}}, recursive, []),
        (
            ["x", 1, 9],
            {"items": {"oneOf": [string_type, max_five]}},
            ["$[0]: oneOf", "$[2]: oneOf"],
        ),
        (9, {"allOf": [string_type, max_five]}, ["$: type", "$: maximum"]),
        ([1, 9], {"items": {"not": {"anyOf": [string_type, max_five]}}}, ["$[0]: not"]),
        ([1.0, "1", None], {"items": {"const": 1}}, ["$[1]: const", "$[2]: const"]),
        ([None, 0], {"items": {"const": None}}, ["$[1]: const"]),
        (["xab", "b", 1], {"items": {"pattern": "a+b"}}, ["$[1]: pattern"]),
        (
            [0, 1, 2],
            exclusive_range,
            ["$[0]: exclusiveMinimum", "$[2]: exclusiveMaximum"],
        ),
        (1, {"anyOf": [max_five, {"multipleOf": 2}]}, ["$: unsupported multipleOf"]),
        (1, {"exclusiveMinimum": True}, ["$: unsupported exclusiveMinimum"]),
        (1, {"$ref": "other.json"}, ["$: unsupported $ref"]),
        (1, {"$ref": "#"}, ["$: unsupported $ref"]),
        ("x", {"pattern": "("}, ["$: unsupported pattern"]),
        ([1], {"items": [string_type]}, ["$: unsupported items"]),
        ({"if": 1}, {"title": "t", "properties": {"if": {"format": "int32"}}}, []),
    ]
    df = spark.createDataFrame(
        [(json.dumps(v), json.dumps(s)) for v, s, _ in cases], ["v", "s"]
    )
    violations = df.select(
        find_schema_violations(F.parse_json("v"), F.col("s"))
    ).collect()
    assert [row[0] for row in violations] == [expected for _, _, expected in cases]

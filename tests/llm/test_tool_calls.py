"""Tests for linking, ordering and validating tool calls. The chats are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import array_join, lit, parse_json

from fleetlife.llm import tool_calls
from fleetlife.llm.json_schema import find_violations
from fleetlife.llm.tool_calls import link_tool_calls
from fleetlife.runtime import SLICE_ROWS, create_local_df
from tests.llm import plain_chats
from tests.llm.corpora import to_multiset
from tests.settings import override_spark_conf

MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, tool_calls string, "
    "tool_call_id string, step string, key string"
)
TOOL_SCHEMA = {
    "type": "object",
    "required": ["n"],
    "additionalProperties": False,
    "properties": {
        "n": {"type": "integer", "minimum": 1, "maximum": 9},
        "mode": {"enum": ["a", 2]},
        "rows": {
            "items": {
                "properties": {"x": {"type": ["string", "null"]}},
                "required": ["x"],
            }
        },
    },
}


def make_tool_call_message(conv_id, turn, *calls, text=None) -> tuple:
    entries = [dict(zip(("id", "name", "arguments"), call)) for call in calls]
    return conv_id, turn, "assistant", text, json.dumps(entries), None


def result(conv_id, turn, call_id, text="ok") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def run_link_tool_calls(spark, rows, *extra_tools):
    tools = [
        ("f", json.dumps(TOOL_SCHEMA)),
        ("any", None),
        ("any", None),
        (None, "{}"),
        *extra_tools,
    ]
    messages = create_local_df(
        spark, [(*row, "x", "x") for row in rows], MESSAGES_SCHEMA
    )
    return link_tool_calls(
        messages, create_local_df(spark, tools, "name string, parameters string")
    )


def collect_violations(spark, texts, schema: dict) -> dict[str, str]:
    texts_df = create_local_df(spark, [(text,) for text in texts], "text string")
    violations = find_violations(
        parse_json("text"), parse_json(lit(json.dumps(schema)))
    )
    return dict(texts_df.select("text", array_join(violations, " ")).collect())


def test_calls_are_in_dependency_order_and_followed_by_results(spark):
    calls = ("b", "f", {"n": {"$ref": "a"}}), ("a", "f", '{ "n": 2, "mode": "a" }')
    rows = [
        (1, 0, "user", 'Say "é"\n', None, None),
        make_tool_call_message(1, 1, *calls, text="Hm"),
        result(1, 2, "b", "B"),
        result(1, 3, "a", "A"),
        make_tool_call_message(
            1, 4, ("c", "any", {"z": {"y": 1, "x": [{"$ref": "b"}]}})
        ),
        result(1, 5, "c", None),
    ]
    actual = sorted(run_link_tool_calls(spark, rows).collect())
    assert not any(row.problems for row in actual)

    def make_expected_call(call_id, name, arguments):
        entry = {"id": call_id, "name": name, "arguments": arguments}
        return {"role": "assistant", "tool_calls": [entry]}

    expected = [
        {"role": "user", "content": 'Say "é"\n'},
        {"role": "assistant", "content": "Hm"},
        make_expected_call("a", "f", {"n": 2, "mode": "a"}),
        {"role": "tool", "tool_call_id": "a", "content": "A"},
        make_expected_call("b", "f", {"n": {"$ref": "a"}}),
        {"role": "tool", "tool_call_id": "b", "content": "B"},
        make_expected_call("c", "any", {"z": {"y": 1, "x": [{"$ref": "b"}]}}),
        {"role": "tool", "tool_call_id": "c", "content": ""},
    ]
    canonical_encoder = json.JSONEncoder(
        sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert [row.message for row in actual] == list(
        map(canonical_encoder.encode, expected)
    )


def test_reports_all_validation_errors_without_dropping_rows(spark):
    cyclic_calls = (
        ("a", "any", {"x": {"$ref": "b"}}),
        ("b", "any", {"x": {"$ref": "a"}}),
        ("c", "any"),
    )
    rows = [
        make_tool_call_message(1, 1, *cyclic_calls),
        *(result(1, 0, "a"), result(1, 2, "b"), result(1, 2, "b"), result(2, 2, "c")),
        make_tool_call_message(
            None, None, ("a", "g", "{"), (None, "f", {"n": {"$ref": "c"}, "m": 1})
        ),
        *(result(None, None, "a"), result(None, 1, None)),
        *[make_tool_call_message(3, 1, ("a", "any"))] * 2,
        (3, 2, "assistant", "long " * 300_000, "[{", None),
        (3, 3, None, None, None, None),
        (
            4,
            0,
            "user",
            None,
            '{"id": "a", "function": {"name": "bad", "arguments": "{}"}}',
            None,
        ),
        (4, 0, "tool", None, "[1]", "a"),
    ]
    linked_df = run_link_tool_calls(spark, rows, ("bad", '{"type":'))
    assert to_multiset(
        linked_df.select("conv_id", "turn", "step", array_join("problems", " "))
    ) == to_multiset(
        [
            *((1, 1, 0, "no_result"), (1, 1, 1, "cycle")),
            *((1, 1, 2, "before_call"), (1, 1, 3, "cycle")),
            *((1, 1, step, "duplicate_result") for step in (4, 5)),
            *((3, 1, step, "duplicate_id no_result") for step in (0, 1)),
            *((2, 2, 0, "no_call"), (None, 1, 0, "no_call"), (None, None, 1, "")),
            (None, None, 0, "malformed_arguments unknown_tool"),
            (None, None, 2, "missing_id no_result unexpected:$.m unresolved_reference"),
            *((3, 2, 0, "malformed_calls"), (3, 3, 0, "missing_role")),
            *((4, 0, 0, "malformed_schema wrong_role"), (4, 0, 1, "malformed_calls")),
        ]
    )
    messages = {row[:3]: json.loads(row.message) for row in linked_df.collect()}
    assert (messages[3, 2, 0]["tool_calls"], messages[4, 0, 1]["tool_calls"]) == (
        "[{",
        "[1]",
    )
    flattened_call = {"arguments": {}, "id": "a", "name": "bad"}
    assert messages[4, 0, 0] == {"role": "user", "tool_calls": [flattened_call]}


@pytest.mark.parametrize("slice_rows", [100, 10])
def test_random_chats_match_reference_implementation(spark, slice_rows):
    rng = random.Random(0)
    schemas = {
        f"tool{i}": plain_chats.random_schema(rng, 3)
        | {"$defs": {"part": plain_chats.random_schema(rng, 2, may_refer=False)}}
        for i in range(40)
    }
    rows = plain_chats.random_messages(rng, [*schemas, "unknown"], 400)
    with override_spark_conf(spark, {SLICE_ROWS.setting: slice_rows}):
        linked_df = run_link_tool_calls(
            spark,
            rows,
            *((name, json.dumps(schema)) for name, schema in schemas.items()),
        )
    assert sorted(
        map(tuple, linked_df.collect())
    ) == plain_chats.link_tool_calls_reference(rows, schemas)


def test_only_oversized_turns_are_sliced(spark, monkeypatch):
    row_counts = []
    original_numbered = tool_calls.numbered

    def spy_numbered(df, *args):
        row_counts.append(df.count())
        return original_numbered(df, *args)

    monkeypatch.setattr(tool_calls, "numbered", spy_numbered)
    tool_results = [result(None, turn, "a", f"{turn:02}") for turn in range(30)]
    rows = [
        make_tool_call_message(None, None, ("a", "any")),
        *tool_results,
        (1, 0, "user", "Hi", None, None),
    ]
    with override_spark_conf(spark, {SLICE_ROWS.setting: 10}):
        linked_df = run_link_tool_calls(spark, rows).select("conv_id", "turn", "step")
    assert to_multiset(linked_df) == to_multiset(
        [(1, 0, 0), *((None, None, step) for step in range(31))]
    )
    assert row_counts == [31]


def test_empty_table(spark):
    assert run_link_tool_calls(spark, []).count() == 0


def test_schema_keywords(spark):
    cases = {
        '{"n": 3.0, "mode": 2, "rows": [{"x": null}, {"x": "", "y": 1}]}': "",
        '{"n": "3"}': "type:$.n",
        '{"n": 0.5}': "type:$.n minimum:$.n",
        '{"n": 10, "mode": "2"}': "enum:$.mode maximum:$.n",
        '{"n": null, "rows": [{}, {"x": true}]}': "type:$.n required:$.rows.0.x type:$.rows.1.x",
        '{"m": 1}': "required:$.n unexpected:$.m",
        "[]": "type:$",
    }
    assert collect_violations(spark, cases, TOOL_SCHEMA) == cases


def test_bounds_apply_only_to_matching_types(spark):
    bounds = {
        "exclusiveMinimum": 0,
        "exclusiveMaximum": 9,
        "minLength": 1,
        "maxLength": 2,
    }
    bounds |= {"minItems": 1, "maxItems": 2, "uniqueItems": True}
    schema = bounds | {"properties": {"version": {"const": {"a": 1, "b": None}}}}
    cases = {
        **dict.fromkeys(["0.5", '"漢\\n"', '[1, "1"]', "null", "true", "{}"], ""),
        '{"version": {"b": null, "a": 1.0}}': "",
        '{"version": null}': "const:$.version",
        "0": "exclusiveMinimum:$",
        "9": "exclusiveMaximum:$",
        '""': "minLength:$",
        '"100"': "maxLength:$",
        "[]": "minItems:$",
        '[{"a": 1, "b": 2}, 3, {"b": 2, "a": 1}]': "maxItems:$ uniqueItems:$",
    }
    assert collect_violations(spark, cases, schema) == cases


def test_reports_malformed_and_unsupported_schemas(spark):
    properties = {
        "tree": {"anyOf": [{"type": "null"}, {"$ref": "#", "required": ["tree"]}]},
        "pointer": {"$ref": "#/properties/tree/anyOf/0"},
        "circle": {"$ref": "#/properties/circle"},
        "remote": {"$ref": "other.json"},
        "regex": {"not": {"pattern": "(["}},
        "list": [],
        "step": {"multipleOf": 2, "description": "even"},
    }
    cases = {
        '{"tree": {"tree": {"tree": null}}}': "",
        '{"tree": {"tree": {}}}': "anyOf:$.tree",
        '{"pointer": 1}': "type:$.pointer",
        '{"regex": "a"}': "malformed_schema:$.regex not:$.regex",
        '{"step": 3}': "unsupported:multipleOf",
        **{
            f'{{"{key}": 1}}': f"malformed_schema:$.{key}"
            for key in ("circle", "remote", "list")
        },
    }
    assert collect_violations(spark, cases, {"properties": properties}) == cases

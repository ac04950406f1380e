"""Pure-Python reference JSON Schema validator and tool call linker, with random input generators."""

import json
import operator
import random
import re
from collections import defaultdict
from itertools import count

to_canonical_json = json.JSONEncoder(
    sort_keys=True, separators=(",", ":"), ensure_ascii=False
).encode

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
BOUND_CHECKS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}


def find_schema_violations(value, schema, root_schema, path: str = "$") -> set[str]:
    json_type = JSON_TYPES.get(type(value), "number")
    if schema is True or (json_type == "object" and list(value) == ["$ref"]):
        return set()
    if schema is False:
        return {f"unexpected:{path}"}

    def count_valid(options) -> int:
        return sum(
            not find_schema_violations(value, option, root_schema, path)
            for option in options
        )

    checks = {
        "type": lambda name: name
        in (json_type, json_type == "number" and value % 1 == 0 and "integer"),
        "enum": lambda options: to_canonical_json(value)
        in map(to_canonical_json, options),
        "anyOf": lambda options: count_valid(options) > 0,
        "oneOf": lambda options: count_valid(options) == 1,
        "not": lambda option: count_valid([option]) == 0,
    }
    violations = {
        f"{rule}:{path}"
        for rule in schema
        if rule in checks and not checks[rule](schema[rule])
    }
    for rule, (target_type, check) in BOUND_CHECKS.items():
        if (
            rule in schema
            and json_type == target_type
            and not check(value, schema[rule])
        ):
            violations.add(f"{rule}:{path}")
    children = [(value, subschema, path) for subschema in schema.get("allOf", [])]
    if "$ref" in schema:
        children.append(
            (value, root_schema["$defs"][schema["$ref"].split("/")[-1]], path)
        )
    if json_type == "array":
        children += [
            (item, schema.get("items", True), f"{path}.{i}")
            for i, item in enumerate(value)
        ]
    if json_type == "object":
        violations |= {
            f"required:{path}.{key}"
            for key in schema.get("required", []) - value.keys()
        }
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        children += [
            (value[key], properties.get(key, additional), f"{path}.{key}")
            for key in value
        ]
    return violations.union(
        *(
            find_schema_violations(child, subschema, root_schema, subpath)
            for child, subschema, subpath in children
        )
    )


def link_tool_calls_reference(
    messages: list[tuple], schemas: dict[str, dict]
) -> list[tuple]:
    """Return the expected output rows of `link_tool_calls`. Assumes message keys are non-null."""
    turns = defaultdict(list)
    calls = defaultdict(list)
    results = defaultdict(list)
    for conv_id, turn, role, text, payload, tool_call_id in messages:
        if role == "tool":
            results[conv_id, tool_call_id].append((turn, text))
            continue
        if text or not payload:
            turns[conv_id, turn].append(
                ((-1, 0, ""), "text", {"content": text, "role": role}, [])
            )
        for position, call in enumerate(json.loads(payload or "[]")):
            call = {"id": call["id"]} | call.get("function", call)
            dependencies = set(
                re.findall(r'\{"\$ref":"(\w*)"\}', to_canonical_json(call["arguments"]))
            )
            calls[conv_id, turn].append(
                dict(role=role, position=position, needs=dependencies, call=call)
            )

    call_locations = defaultdict(list)
    for (conv_id, turn), pending in calls.items():
        for level in count():
            pending_ids = {entry["call"]["id"] for entry in pending}
            for entry in [
                entry for entry in pending if not entry["needs"] & pending_ids
            ]:
                entry["level"] = level
            if pending == (
                pending := [entry for entry in pending if "level" not in entry]
            ):
                break
        for entry in calls[conv_id, turn]:
            entry["order"] = (
                entry.get("level", 10**9),
                entry["position"],
                entry["call"]["id"],
            )
            call_locations[conv_id, entry["call"]["id"]].append((turn, entry["order"]))

    for (conv_id, turn), entries in calls.items():
        for entry in entries:
            call = entry["call"]
            schema = schemas.get(entry["call"]["name"], True)
            error_flags = {
                "duplicate_id": len(call_locations[conv_id, call["id"]]) > 1,
                "wrong_role": entry["role"] != "assistant",
                "no_result": (conv_id, call["id"]) not in results,
                "unknown_tool": call["name"] not in schemas,
                "unresolved_reference": any(
                    all(
                        call_turn > turn
                        for call_turn, _ in call_locations[conv_id, ref_id]
                    )
                    for ref_id in entry["needs"]
                ),
                "cycle": "level" not in entry,
            }
            problems = [
                *filter(error_flags.get, error_flags),
                *find_schema_violations(call["arguments"], schema, schema),
            ]
            message = {"role": entry["role"], "tool_calls": [call]}
            turns[conv_id, turn].append((entry["order"], "call", message, problems))

    for (conv_id, tool_call_id), call_results in results.items():
        for result_turn, text in call_results:
            turn, order = min(
                call_locations[conv_id, tool_call_id],
                default=(result_turn, (-1, 1, tool_call_id)),
            )
            error_flags = {"no_call": order[0] < 0, "before_call": result_turn < turn}
            error_flags["duplicate_result"] = len(call_results) > 1
            message = {"content": text, "role": "tool", "tool_call_id": tool_call_id}
            turns[conv_id, turn].append(
                (order, "result", message, list(filter(error_flags.get, error_flags)))
            )

    return [
        (*turn_key, step, kind, order[2] or None, problems, message)
        for turn_key, rows in sorted(turns.items())
        for step, (order, kind, message, problems) in enumerate(
            sorted(
                (order, kind, to_canonical_json(message), sorted(p))
                for order, kind, message, p in rows
            )
        )
    ]


def random_value(rng: random.Random, depth: int):
    if depth == 0 or rng.random() < 0.5:
        reference = {"$ref": rng.choice("pqrstuvw")}
        return rng.choice([0, 3, 2.5, "", "ab", "b1", True, None, reference])
    children = [random_value(rng, depth - 1) for _ in range(rng.randint(0, 3))]
    return rng.choice([children, dict(zip(rng.sample("abc", 3), children))])


def random_schema(rng: random.Random, depth: int, may_refer: bool = True):
    """A `$ref` leads to `#/$defs/part`, which may itself refer only from a field or an item."""
    leaf_keywords = {
        "type": rng.choice(["object", "array", "string", "integer", "number", "null"]),
        "enum": [0, "ab", None, []],
        "minimum": 1,
        "maximum": 2.5,
        "minLength": 1,
        "pattern": rng.choice(["^a", r"\d$"]),
        "maxItems": 1,
        "required": [rng.choice("abc")],
    } | ({"$ref": "#/$defs/part"} if may_refer else {})
    schema = dict(rng.sample(list(leaf_keywords.items()), rng.randint(0, 2)))
    nested_keywords = [
        "allOf",
        "anyOf",
        "oneOf",
        "not",
        "items",
        "properties",
        "additionalProperties",
    ]
    for keyword in rng.sample(nested_keywords, 3) if depth else []:
        applies_to_children = nested_keywords.index(keyword) > 3
        subschemas = [
            random_schema(rng, depth - 1, may_refer or applies_to_children)
            for _ in range(2)
        ]
        keyword_values = {"properties": dict(zip("ab", subschemas))} | dict.fromkeys(
            nested_keywords[:3], subschemas
        )
        schema[keyword] = keyword_values.get(keyword, rng.choice([*subschemas, False]))
    return schema


def random_messages(
    rng: random.Random, tools: list[str], n_messages: int
) -> list[tuple]:
    def make_call() -> dict:
        arguments = {key: random_value(rng, 2) for key in rng.sample("abc", 2)}
        body = {"name": rng.choice(tools), "arguments": arguments}
        return {"id": rng.choice("pqrstuvw")} | rng.choice([body, {"function": body}])

    def make_message() -> tuple:
        role = rng.choice(["user", "assistant", "assistant", "tool", "tool"])
        calls = [make_call() for _ in range(rng.randint(0, 3) * (role != "tool"))]
        turn_key = rng.randrange(n_messages // 10), rng.randrange(3)
        text = rng.choice(["", "é", "x"])
        return (
            *turn_key,
            role,
            text,
            json.dumps(calls) if calls else None,
            rng.choice("pqrstuvw"),
        )

    messages = [make_message() for _ in range(n_messages)]
    return messages + messages[:10]

"""Validate JSON values against JSON Schemas using a column expression over variants.

These keywords are validated at any depth:

- any value: `type`, `enum`, `const`, `allOf`, `anyOf`, `oneOf`, `not`, `$ref` within the schema
- numbers: `minimum`, `maximum`, `exclusiveMinimum`, `exclusiveMaximum`
- strings: `minLength`, `maxLength`, `pattern`
- arrays: `items`, `minItems`, `maxItems`, `uniqueItems`
- objects: `properties`, `additionalProperties`, `required`

Column expressions can't recurse, so (value, schema) pairs, called *nodes*, are traversed
breadth-first. `anyOf`, `oneOf` and `not` are *choices*: violations under one are tagged with their
branch. After the traversal, the choices are evaluated from the innermost outwards.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    floor,
    get,
    least,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    reverse,
    sequence,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    try_reflect,
    try_variant_get,
    when,
)

from fleetlife.llm.frames import let

# Matches a canonical JSON object that references the result of another call.
REF_PATTERN = r'\{"\$ref":"([^"\\]*)"\}'

# JSON type by the first character of the serialized value. Anything else is a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# Validated keywords, followed by those that impose no constraints.
_SUPPORTED_KEYWORDS = """
    type enum const allOf anyOf oneOf not $ref minimum maximum exclusiveMinimum exclusiveMaximum
    minLength maxLength pattern items minItems maxItems uniqueItems
    properties additionalProperties required
    $comment $defs $id $schema default definitions deprecated description examples format
    readOnly title writeOnly
""".split()

# Spark can't parse JSON nested deeper than this.
_MAX_DEPTH = 1001
_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_BRANCH_TYPE = "struct<choice: string, option: int>"
_VIOLATIONS_TYPE = f"array<struct<branch: {_BRANCH_TYPE}, text: string>>"
_CHOICES_TYPE = f"array<struct<id: string, branch: {_BRANCH_TYPE}, rule: string, path: string, size: int>>"


def find_violations(value: Column, schema: Column) -> Column:
    """Return the distinct schema violations of a value, as strings such as `type:$.limit`.

    Nothing is silently skipped. An unsupported keyword is reported as `unsupported:` plus its name.
    An invalid pattern, an invalid subschema, or an unresolvable or circular `$ref` is reported as
    `malformed_schema:` plus the path of the value.

    A reference to another call's result matches any schema. A null value or schema has no
    violations.
    """

    def visit_level(state: Column, level: tuple[Column, ...]) -> Column:
        def merge_results(results: Column) -> Column:
            accumulated = (
                concat(state[k], flatten(results[k])) for k in ("found", "choices")
            )
            return _make_state(flatten(results["nodes"]), *accumulated)

        def visit(node: Column, index: Column) -> Column:
            with_keywords = node.withField(
                "keywords", _try_cast_variant(node["schema"], _OBJECT)
            )
            return let(
                with_keywords,
                lambda bound_node: _visit_node(
                    bound_node, schema, concat_ws(".", *level, index)
                ),
            )

        nodes = F.filter(state.nodes, lambda node: ~_is_reference(node["value"]))
        return let(transform(nodes, visit), merge_results)

    def traverse(
        state: Column, loop_ranges: list[Column], level: tuple[Column, ...] = ()
    ) -> Column:
        """Visit levels in nested folds, skipping the inner folds once no nodes remain.

        A single fold can't exit early and copies its state at every step.
        """

        def step(acc: Column, index: Column) -> Column:
            next_state = traverse(acc, loop_ranges[1:], (*level, index))
            return when(size(acc.nodes) > 0, next_state).otherwise(acc)

        return (
            aggregate(loop_ranges[0], state, step)
            if loop_ranges
            else visit_level(state, level)
        )

    def collect_violations(state: Column) -> Column:
        violations = aggregate(reverse(state.choices), state.found, _evaluate_choice)
        return array_distinct(
            F.filter(violations, lambda entry: entry.branch == _root_branch())["text"]
        )

    # Each subschema is visited at most twice per nesting level of the value.
    max_subschemas, max_depth = (
        regexp_count(to_json(variant), lit(r"[\[{]")) + 1 for variant in (schema, value)
    )
    n_levels = 2 * max_subschemas * least(max_depth, lit(_MAX_DEPTH))
    loop_ranges = [sequence(lit(0), floor(n_levels / 4**3)), *[lit(list(range(4)))] * 3]
    root = _make_node(lit("$"), value, schema, _root_branch(), _empty_refs())
    initial_state = _make_state(
        array(root), array().cast(_VIOLATIONS_TYPE), array().cast(_CHOICES_TYPE)
    )
    has_inputs = value.isNotNull() & schema.isNotNull()
    return when(
        has_inputs, let(traverse(initial_state, loop_ranges), collect_violations)
    ).otherwise(array())


def _make_state(nodes: Column, found: Column, choices: Column) -> Column:
    return struct(nodes.alias("nodes"), found.alias("found"), choices.alias("choices"))


def _make_struct(**fields: Column) -> Column:
    return struct(*(field.alias(name) for name, field in fields.items()))


def _make_node(
    path: Column, value: Column, schema: Column, branch: Column, refs: Column
) -> Column:
    """Build a node. `refs` holds the pointers already followed for this value, to detect cycles."""
    return _make_struct(path=path, value=value, schema=schema, branch=branch, refs=refs)


def _root_branch() -> Column:
    """Return the branch used for nodes outside any choice."""
    return _make_struct(choice=lit(""), option=lit(0))


def _empty_refs() -> Column:
    return array().cast("array<string>")


def _is_reference(value: Column) -> Column:
    has_key = try_variant_get(value, "$['$ref']", "string").isNotNull()
    return has_key & to_json(value).rlike(f"^{REF_PATTERN}$")


def _get_keyword(node: Column, name: str, data_type: str) -> Column:
    entry = node.keywords[name]
    return entry if data_type == "variant" else _try_cast_variant(entry, data_type)


def _try_cast_variant(variant: Column, data_type: str) -> Column:
    return try_variant_get(variant, "$", data_type)


def _texts(values: Column) -> Column:
    return transform(values, lambda value: to_json(value))


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays, skipping any that are null."""
    return flatten(array_compact(array(*arrays)))


def _visit_node(node: Column, root_schema: Column, node_id: Column) -> Column:
    """Validate one node and return its child nodes, violations and choices."""

    def visit(context: Column) -> Column:
        def tag_with_branch(branch: Column, messages: Column) -> Column:
            return transform(
                messages, lambda text: _make_struct(branch=branch, text=text)
            )

        def make_choice_record(choice: Column) -> Column:
            choice_fields = {
                "rule": choice.rule,
                "path": node.path,
                "size": size(choice.options),
            }
            return _make_struct(
                id=concat(node_id, choice.rule), branch=node.branch, **choice_fields
            )

        def expand_choice(choice: Column) -> Column:
            def make_branch_node(schema: Column, option_index: Column) -> Column:
                branch_id = _make_struct(
                    choice=concat(node_id, choice.rule), option=option_index
                )
                return _make_node(
                    node.path, node["value"], schema, branch_id, node.refs
                )

            return transform(choice.options, make_branch_node)

        def make_subschema_node(schema: Column, refs: Column) -> Column:
            return _make_node(node.path, node["value"], schema, node.branch, refs)

        visited_refs = array_append(node.refs, _get_keyword(node, "$ref", "string"))
        nodes = _concat_arrays(
            _get_child_nodes(node, context),
            transform(
                _get_keyword(node, "allOf", _ARRAY),
                lambda s: make_subschema_node(s, node.refs),
            ),
            when(
                context.target.isNotNull(),
                array(make_subschema_node(context.target, visited_refs)),
            ),
            flatten(transform(context.choices, expand_choice)),
        )
        node_violations = _find_node_violations(node, context)
        schema_errors = _find_schema_errors(node, context)
        violations = concat(
            tag_with_branch(node.branch, node_violations),
            tag_with_branch(_root_branch(), schema_errors),
        )
        return _make_state(
            nodes, violations, transform(context.choices, make_choice_record)
        )

    return let(_build_node_context(node, root_schema), visit)


def _build_node_context(node: Column, root_schema: Column) -> Column:
    """Compute the values shared by a node's checks. `pattern` and `target` are null unless valid."""
    pattern, pointer = (
        _get_keyword(node, name, "string") for name in ("pattern", "$ref")
    )
    # An invalid regex would fail the job, and the only way to detect one is to compile it.
    compiled_pattern = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), pattern
    )
    negated_schema = _get_keyword(node, "not", "variant")
    options = {rule: _get_keyword(node, rule, _ARRAY) for rule in ("anyOf", "oneOf")}
    options["not"] = when(negated_schema.isNotNull(), array(negated_schema))
    choices = array(
        *(
            _make_struct(rule=lit(rule), options=subschemas)
            for rule, subschemas in options.items()
        )
    )
    is_unvisited_local_ref = pointer.rlike("^#(/|$)") & ~array_contains(
        node.refs, pointer
    )
    return _make_struct(
        value=let(to_json(node["value"]), _parse_typed_value),
        keywords=map_keys(node.keywords),
        properties=_get_keyword(node, "properties", _OBJECT),
        pattern=when(pattern.isNotNull(), compiled_pattern),
        target=when(is_unvisited_local_ref, _resolve_pointer(root_schema, pointer)),
        choices=F.filter(choices, lambda choice: choice.options.isNotNull()),
    )


def _resolve_pointer(root_schema: Column, pointer: Column) -> Column:
    """Resolve a JSON Pointer such as `#/$defs/name` to its subschema, or null if there is none."""

    def resolve_token(current: Column, escaped_token: Column) -> Column:
        key = regexp_replace(regexp_replace(escaped_token, "~1", "/"), "~0", "~")
        item = get(_try_cast_variant(current, _ARRAY), key.try_cast("int"))
        return coalesce(try_element_at(_try_cast_variant(current, _OBJECT), key), item)

    return aggregate(
        regexp_extract_all(pointer, lit("/([^/]*)")), root_schema, resolve_token
    )


def _find_schema_errors(node: Column, context: Column) -> Column:
    def is_invalid(keyword: str, parsed_value: Column) -> Column:
        return array_contains(context.keywords, keyword) & parsed_value.isNull()

    is_malformed = context.keywords.isNull() & ~to_json(node["schema"]).isin(
        "true", "false"
    )
    is_malformed |= is_invalid("pattern", context.pattern) | is_invalid(
        "$ref", context.target
    )
    for keyword in ("allOf", "anyOf", "oneOf", "enum", "required"):
        is_malformed |= is_invalid(keyword, _get_keyword(node, keyword, _ARRAY))
    unsupported = F.filter(
        context.keywords, lambda keyword: ~keyword.isin(_SUPPORTED_KEYWORDS)
    )
    return _concat_arrays(
        when(is_malformed, array(_format_violation("malformed_schema", node.path))),
        transform(
            unsupported, lambda keyword: _format_violation("unsupported", keyword)
        ),
    )


def _find_node_violations(node: Column, context: Column) -> Column:
    text, json_type, number = (
        context["value"][name] for name in ("text", "kind", "number")
    )
    actual_types = array(
        json_type, when(number % 1 == 0, "integer").otherwise(json_type)
    )
    single_type = array(_get_keyword(node, "type", "string"))
    allowed_types = coalesce(_get_keyword(node, "type", "array<string>"), single_type)
    string = when(json_type == "string", node["value"].cast("string"))
    items = when(json_type == "array", _try_cast_variant(node["value"], _ARRAY))
    has_duplicates = size(array_distinct(_texts(items))) < size(items)
    violation_conditions = {
        "unexpected": context.keywords.isNull() & (to_json(node["schema"]) == "false"),
        "type": ~arrays_overlap(allowed_types, actual_types),
        "enum": ~array_contains(_texts(_get_keyword(node, "enum", _ARRAY)), text),
        "const": text != to_json(_get_keyword(node, "const", "variant")),
        "minimum": number < _get_keyword(node, "minimum", "double"),
        "maximum": number > _get_keyword(node, "maximum", "double"),
        "exclusiveMinimum": number <= _get_keyword(node, "exclusiveMinimum", "double"),
        "exclusiveMaximum": number >= _get_keyword(node, "exclusiveMaximum", "double"),
        "minLength": length(string) < _get_keyword(node, "minLength", "bigint"),
        "maxLength": length(string) > _get_keyword(node, "maxLength", "bigint"),
        "pattern": ~regexp_like(string, context.pattern),
        "minItems": array_size(items) < _get_keyword(node, "minItems", "bigint"),
        "maxItems": array_size(items) > _get_keyword(node, "maxItems", "bigint"),
        "uniqueItems": when(
            _get_keyword(node, "uniqueItems", "boolean"), has_duplicates
        ),
    }
    violations = array(
        *(
            when(is_violated, _format_violation(rule, node.path))
            for rule, is_violated in violation_conditions.items()
        )
    )
    required_keys = _get_keyword(node, "required", "array<string>")
    missing_keys = array_except(
        required_keys, map_keys(_try_cast_variant(node["value"], _OBJECT))
    )
    required_violations = transform(
        missing_keys, lambda key: _format_violation("required", _child_path(node, key))
    )
    return _concat_arrays(array_compact(violations), required_violations)


def _parse_typed_value(text: Column) -> Column:
    """Return a struct of the JSON `text`, its type (`kind`) and, if numeric, its `number` value."""
    type_map = create_map(
        *(lit(part) for pair in _TYPE_BY_FIRST_CHAR.items() for part in pair)
    )
    json_type = coalesce(try_element_at(type_map, text.substr(1, 1)), lit("number"))
    # A failed cast throws an exception internally, which is slow, so only cast numbers.
    return _make_struct(
        text=text,
        kind=json_type,
        number=when(json_type == "number", text.try_cast("double")),
    )


def _get_child_nodes(node: Column, context: Column) -> Column:
    """Return a node for each object property or array item that has a schema."""

    def make_child_node(key: Column, value: Column, schema: Column) -> Column:
        return _make_node(
            _child_path(node, key), value, schema, node.branch, _empty_refs()
        )

    def make_property_node(entry: Column) -> Column:
        declared_schema = try_element_at(context.properties, entry.key)
        schema = coalesce(
            declared_schema, _get_keyword(node, "additionalProperties", "variant")
        )
        return make_child_node(entry.key, entry["value"], schema)

    def make_item_node(value: Column, index: Column) -> Column:
        return make_child_node(index, value, _get_keyword(node, "items", "variant"))

    property_nodes = transform(
        map_entries(_try_cast_variant(node["value"], _OBJECT)), make_property_node
    )
    item_nodes = transform(_try_cast_variant(node["value"], _ARRAY), make_item_node)
    json_type = context["value"].kind
    children = when(json_type == "object", property_nodes).when(
        json_type == "array", item_nodes
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _evaluate_choice(found: Column, choice: Column) -> Column:
    """Append a violation if the number of valid branches does not satisfy the choice's rule."""
    failed_options = F.filter(found, lambda entry: entry.branch.choice == choice.id)[
        "branch"
    ]["option"]
    n_valid = choice["size"] - size(array_distinct(failed_options))
    is_satisfied = when(choice.rule == "anyOf", n_valid > 0).when(
        choice.rule == "oneOf", n_valid == 1
    )
    violation = _make_struct(
        branch=choice.branch, text=concat_ws(":", choice.rule, choice.path)
    )
    return when(is_satisfied.otherwise(n_valid == 0), found).otherwise(
        array_append(found, violation)
    )


def _child_path(node: Column, key: Column) -> Column:
    return concat_ws(".", node.path, key)


def _format_violation(rule: str, path: Column) -> Column:
    return concat(lit(f"{rule}:"), path)

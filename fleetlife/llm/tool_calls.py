"""Format chats with tool calls for training, using only DataFrame operations.

Each message has `conv_id`, `turn`, `role` and `text`. A message that calls tools also has
`tool_calls`, a JSON array of `{"id", "name", "arguments"}`; the last two may be nested under
`"function"`. Arguments are a JSON object or a string containing one. An argument `{"$ref": id}`
references the result of another call. A result has the role `tool` and identifies its call by
`tool_call_id`. Results can arrive in any order.

Calls and results are joined on conversation and call id. Conversations and turns are never
collected into a single row, so their sizes can be arbitrarily skewed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_repeat,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
    zip_with,
)

from fleetlife.llm.frames import let, text_or_empty
from fleetlife.llm.json_schema import REF_PATTERN, find_violations
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.ordering import numbered
from fleetlife.runtime import SLICE_ROWS, checkpoint, union_all

# A call's level is the length of its longest dependency chain within its turn.
# Text rows sort before all levels, and calls blocked by a dependency cycle sort after them.
_TEXT_LEVEL = -1
_CYCLIC_LEVEL = 2**31 - 1


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link tool calls to their results, then order, validate and serialise the messages.

    `tools` has a `name` column and a `parameters` column with the JSON Schema of the arguments.

    Returns one row per text, call and result: `conv_id`, `turn`, `step`, `kind`, `call_id`, the
    sorted `problems`, and `message` as canonical JSON (sorted keys, no whitespace). `step` is the
    0-based row number within a turn. Texts come first, each call follows the calls it references,
    even across messages, and each result directly follows its call. Calls are otherwise ordered by
    position within their message, with remaining ties broken by id and content.

    No message, role or payload is dropped. Validation errors are reported in `problems`:

    - texts: `missing_role`, `malformed_calls` (the payload is kept as a string in `tool_calls`)
    - calls: `missing_id`, `duplicate_id`, `wrong_role` (not from the assistant), `no_result`,
      `unknown_tool`, `malformed_arguments`, `malformed_schema`, `unresolved_reference` (no such
      call in this or an earlier turn), `cycle` (part of or dependent on a cycle; these sort last),
      and any schema violations
    - results: `no_call` (the result stays in its own turn), `before_call`, `duplicate_result`,
      `malformed_calls` (the result has a `tool_calls` payload, which is kept as for texts)

    Duplicate rows are retained, and flagged if they have an id; results link to the first call with
    a matching id. A null text is treated as empty, texts are never truncated, and null `conv_id`s
    form one conversation. If a tool has several schemas, the lexicographically smallest is used.
    Empty input produces an empty result, and other columns are ignored.
    """
    is_result = col("role").eqNullSafe("tool")
    payload = when(~trim("tool_calls").isin("", "null", "[]"), col("tool_calls"))
    common_cols = (
        "turn",
        "role",
        text_or_empty().alias("text"),
        payload.alias("payload"),
    )
    chat_messages = (
        messages.filter(~is_result)
        .select("conv_id", *common_cols)
        .withColumn("calls", _parse_calls())
    )
    results = messages.filter(is_result).select(
        _call_key(col("tool_call_id")), *common_cols
    )
    calls = _resolve_cross_message_levels(
        checkpoint(_explode_calls_with_levels(chat_messages))
    )
    call_stats = checkpoint(_summarize_call_ids(calls, results))
    hinted_stats = call_stats.hint("shuffle_hash")
    rows = (
        _texts(chat_messages)
        .union(_build_call_rows(calls, hinted_stats, tools))
        .union(_build_result_rows(results, hinted_stats))
    )
    return _with_step_numbers(
        rows, _find_skewed_turns(messages, calls, call_stats)
    ).select(
        "slot.*",
        (col("step") - 1).alias("step"),
        "kind",
        "order.call_id",
        "problems",
        "message",
    )


def _call_key(call_id: Column, conv_id_col: str = "conv_id") -> Column:
    return struct(col(conv_id_col).alias("conv_id"), call_id.alias("call_id")).alias(
        "key"
    )


def _turn_join_key() -> Column:
    """Return a null-safe join key for a row's conversation and turn."""
    return struct("key.conv_id", "turn").alias("slot")


def _parse_calls() -> Column:
    """Parse `payload` into an array of calls; null unless it is a JSON object or array of them."""

    def to_object_array(parsed: Column) -> Column:
        entries = coalesce(
            try_variant_get(parsed, "$", "array<variant>"), array(parsed)
        )
        return when(forall(entries, lambda e: to_json(e).startswith("{")), entries)

    return let(try_parse_json("payload"), to_object_array)


def _explode_calls_with_levels(chat_messages: DataFrame) -> DataFrame:
    """Return one row per call, with its `position` and dependency `level` within its message."""

    def parse_call(call: Column) -> Column:
        def get_field(*paths: str) -> Column:
            return coalesce(
                *(try_variant_get(call, f"$.{path}", "string") for path in paths)
            )

        def build_struct(canonical_args: Column) -> Column:
            dependencies = regexp_extract_all(
                coalesce(canonical_args, lit("")), lit(REF_PATTERN), 1
            )
            return struct(
                get_field("id").alias("id"),
                get_field("name", "function.name").alias("name"),
                coalesce(canonical_args, arguments).alias("arguments"),
                array_distinct(dependencies).alias("needs"),
            )

        arguments = coalesce(get_field("arguments", "function.arguments"), lit("{}"))
        return let(to_json(try_parse_json(arguments)), build_struct)

    exploded = posexplode(let(transform("calls", parse_call), _with_topological_levels))
    calls = chat_messages.select(
        "conv_id", "turn", "role", exploded.alias("position", "call")
    )
    call_no = monotonically_increasing_id().alias("call_no")
    return calls.select(
        _call_key(col("call.id")), "turn", "role", "position", "call.*", call_no
    )


def _with_topological_levels(calls: Column) -> Column:
    """Add a `level` to each call in an array: the round of Kahn's algorithm that unblocks it."""

    def run_round(levels: Column, round_no: Column) -> Column:
        def assign_levels(pending_ids: Column) -> Column:
            def update_level(call: Column, level: Column) -> Column:
                is_ready = (level == _CYCLIC_LEVEL) & ~arrays_overlap(
                    call.needs, pending_ids
                )
                return when(is_ready, round_no).otherwise(level)

            return zip_with(calls, levels, update_level)

        ids = zip_with(
            calls, levels, lambda call, level: when(level == _CYCLIC_LEVEL, call.id)
        )
        has_pending = array_contains(levels, _CYCLIC_LEVEL)
        return when(has_pending, let(array_compact(ids), assign_levels)).otherwise(
            levels
        )

    initial_levels = array_repeat(lit(_CYCLIC_LEVEL), size(calls))
    levels = aggregate(
        transform(calls, lambda _, index: index), initial_levels, run_round
    )
    return zip_with(calls, levels, lambda call, level: call.withField("level", level))


def _resolve_cross_message_levels(calls: DataFrame) -> DataFrame:
    """Recompute levels in turns with calls in several messages, one round of joins per level."""
    keyed_calls = calls.withColumn("slot", _turn_join_key())
    multi_message_turns = checkpoint(
        keyed_calls.filter("position = 0").groupBy("slot").count().filter("count > 1")
    )
    if multi_message_turns.count() == 0:
        return calls
    resolved = []
    pending = keyed_calls.join(multi_message_turns, "slot", "left_semi")
    while True:
        dependencies = pending.select("call_no", "slot", explode("needs").alias("id"))
        blocked = (
            dependencies.join(pending, ["slot", "id"], "left_semi")
            .groupBy("call_no")
            .count()
        )
        flagged = checkpoint(pending.join(blocked, "call_no", "left"))
        ready, pending = (
            flagged.filter(f"count IS {n} NULL").drop("count") for n in ("", "NOT")
        )
        if ready.count() == 0:
            break
        resolved.append(ready.withColumn("level", lit(len(resolved))))
    cyclic = pending.withColumn("level", lit(_CYCLIC_LEVEL))
    unchanged = keyed_calls.join(multi_message_turns, "slot", "left_anti")
    return checkpoint(union_all([unchanged, *resolved, cyclic]).drop("slot"))


def _summarize_call_ids(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the location of the first call and the call and result counts for each call id."""
    occurrences = calls.select(
        "key", struct("turn", "level", "position").alias("place")
    ).unionByName(results.select("key"), allowMissingColumns=True)
    return (
        occurrences.filter(col("key.call_id").isNotNull())
        .groupBy("key")
        .agg(
            F.min("place").alias("first_call"),
            count("place").alias("n_calls"),
            count_if(col("place").isNull()).alias("n_results"),
        )
    )


def _find_skewed_turns(
    messages: DataFrame, calls: DataFrame, call_stats: DataFrame
) -> Lookup:
    """Find turns that may have too many rows for one task, estimating sizes from keys alone."""
    message_counts = messages.select(
        _call_key(lit(None).cast("string")), "turn", lit(1).alias("n_rows")
    )
    result_counts = call_stats.filter("n_calls > 0").select(
        "key", "first_call.turn", "n_results"
    )
    row_counts = message_counts.union(calls.select("key", "turn", lit(1))).union(
        result_counts
    )
    turn_sizes = row_counts.groupBy(_turn_join_key()).agg(
        F.sum("n_rows").alias("n_rows")
    )
    skewed_turns = turn_sizes.filter(
        col("n_rows") > SLICE_ROWS.of(messages.sparkSession)
    )
    return Lookup.of(skewed_turns.select("slot"), ["slot"])


def _with_step_numbers(rows: DataFrame, skewed_turns: Lookup) -> DataFrame:
    """Number the rows of each turn from 1. Only skewed turns are materialised and sliced."""
    order_cols = ["order", "message", "problems"]
    step = (
        row_number().over(Window.partitionBy("slot").orderBy(*order_cols)).cast("long")
    )
    if skewed_turns.table.isEmpty():
        return rows.withColumn("step", step)
    non_skewed_rows = skewed_turns.join(rows, "left_anti").withColumn("step", step)
    return non_skewed_rows.unionByName(
        numbered(skewed_turns.join(rows, "left_semi"), ["slot"], order_cols, "step")
    )


def _texts(chat_messages: DataFrame) -> DataFrame:
    rows = chat_messages.filter(
        (col("text") != "") | (zeroifnull(array_size("calls")) == 0)
    )
    rows = rows.withColumns(
        {
            "key": _call_key(lit(None).cast("string")),
            "payload": when(isnull("calls"), col("payload")),
            "level": lit(_TEXT_LEVEL),
            "position": lit(0),
        }
    )
    problems = _collect_problems(
        malformed_calls=isnotnull("payload"), missing_role=isnull("role")
    )
    return _format_output_rows(
        rows,
        "text",
        problems,
        _to_json_with_payload(col("text").alias("content"), "role"),
    )


def _build_call_rows(
    calls: DataFrame, call_stats: DataFrame, tools: DataFrame
) -> DataFrame:
    unresolved = (
        calls.select("call_no", "turn", "key.conv_id", explode("needs").alias("needed"))
        .select("call_no", "turn", _call_key(col("needed")))
        .join(call_stats, "key", "left")
        .filter(col("first_call").isNull() | (col("first_call.turn") > col("turn")))
        .select("call_no", lit(True).alias("is_unresolved"))
        .distinct()
    )
    schemas = tools.groupBy("name").agg(
        F.min(coalesce("parameters", lit("{}"))).alias("parameters")
    )
    is_object = col("arguments").startswith("{")
    rows = (
        calls.join(call_stats, "key", "left")
        .join(unresolved, "call_no", "left")
        .join(
            schemas.withColumn("schema", try_parse_json("parameters")), "name", "left"
        )
        .withColumn("value", when(is_object, try_parse_json("arguments")))
    )
    problems = _collect_problems(
        missing_id=col("id").isNull(),
        duplicate_id=col("n_calls") > 1,
        wrong_role=~col("role").eqNullSafe("assistant"),
        no_result=zeroifnull("n_results") == 0,
        unknown_tool=col("parameters").isNull(),
        malformed_arguments=col("value").isNull(),
        malformed_schema=col("parameters").isNotNull() & col("schema").isNull(),
        unresolved_reference=col("is_unresolved"),
        cycle=col("level") == _CYCLIC_LEVEL,
    )
    arguments = coalesce("value", col("arguments").cast("variant")).alias("arguments")
    tool_calls = array(struct(arguments, "id", "name")).alias("tool_calls")
    problems = concat(problems, find_violations(col("value"), col("schema")))
    return _format_output_rows(
        rows, "call", problems, _to_canonical_json("role", tool_calls)
    )


def _build_result_rows(results: DataFrame, call_stats: DataFrame) -> DataFrame:
    problems = _collect_problems(
        no_call=col("first_call").isNull(),
        before_call=col("own_turn") < col("first_call.turn"),
        duplicate_result=col("n_results") > 1,
        malformed_calls=isnotnull("payload"),
    )
    fallback_location = expr(
        f"struct(own_turn AS turn, {_TEXT_LEVEL} AS level, 1 AS position)"
    )
    rows = results.withColumnRenamed("turn", "own_turn").join(call_stats, "key", "left")
    rows = rows.withColumn("place", coalesce("first_call", fallback_location)).select(
        "*", "place.*"
    )
    content = col("text").alias("content")
    call_id = col("key.call_id").alias("tool_call_id")
    return _format_output_rows(
        rows, "result", problems, _to_json_with_payload(content, "role", call_id)
    )


def _collect_problems(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _to_canonical_json(*fields: Column | str) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _to_json_with_payload(*fields: Column | str) -> Column:
    with_payload = _to_canonical_json(*fields, col("payload").alias("tool_calls"))
    return when(isnull("payload"), _to_canonical_json(*fields)).otherwise(with_payload)


def _format_output_rows(
    rows: DataFrame, kind: str, problems: Column, message: Column
) -> DataFrame:
    is_result = lit(kind == "result").alias("is_result")
    return rows.select(
        _turn_join_key(),
        struct("level", "position", "key.call_id", is_result).alias("order"),
        lit(kind).alias("kind"),
        sort_array(problems).alias("problems"),
        message.alias("message"),
    )

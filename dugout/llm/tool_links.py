"""Tool calls of chats: linked to their results, ordered, validated and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.packing import checkpointed

#: JSON schema types, and how the type of a parsed value of each reads.
_KINDS = {
    "integer": r"^(BIGINT|DECIMAL\(\d+,0\))$",
    "number": r"^(BIGINT|DECIMAL.*|DOUBLE|FLOAT)$",
    "string": "^STRING$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY",
    "object": "^OBJECT",
    "null": "^VOID$",
}


def _same(conv: str, call: str) -> Column:
    """Whether two columns name the same call as ``conv_id, call_id``; a missing conversation equals another."""
    return F.col("conv_id").eqNullSafe(F.col(conv)) & (F.col("call_id") == F.col(call))


def _steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, step``: how many calls must come before each; null inside or behind a cycle.

    Each pass doubles the distance to the ancestor that a call knows, so the passes needed grow
    with the logarithm of the longest chain.
    """
    own = calls.select("conv_id", "call_id", F.col("after").alias("up"))
    exists = calls.select(F.col("conv_id").alias("up_conv"), F.col("call_id").alias("up_id"), F.lit(True).alias("known"))
    above_own = F.col("conv_id").eqNullSafe(F.col("up_conv")) & (F.col("up") == F.col("up_id"))
    linked = own.join(exists, above_own, "left").select(
        "conv_id", "call_id", F.when(F.col("known"), F.col("up")).alias("up"), F.when(F.col("known"), 1).otherwise(0).alias("step")
    )
    linked = checkpointed(linked)
    limit = linked.count()
    reach = 1
    while reach <= limit and not linked.filter("up is not null").isEmpty():
        above = linked.select(
            F.col("conv_id").alias("up_conv"), F.col("call_id").alias("up_id"), F.col("up").alias("next"), F.col("step").alias("more")
        )
        linked = linked.join(above, above_own, "left").select(
            "conv_id", "call_id", F.col("next").alias("up"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")
        )
        linked = checkpointed(linked)
        reach *= 2
    return linked.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def _problems(arguments: Column) -> Column:
    """What a call's arguments break of ``parameters`` (name to type) and ``required``."""
    given = F.map_keys(arguments)
    pattern = F.create_map(*(F.lit(x) for pair in _KINDS.items() for x in pair))
    fits = lambda name: F.regexp_like(F.schema_of_variant(arguments[name]), pattern[F.col("parameters")[name]])
    wrong = F.filter(given, lambda name: ~F.coalesce(fits(name), F.lit(True)))
    named = lambda text, names: F.transform(names, lambda x: F.concat(F.lit(text), x))
    return (
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(arguments.isNull(), F.array(F.lit("arguments are not an object")))
        .otherwise(
            F.concat(
                named("missing ", F.array_except("required", given)),
                named("unexpected ", F.array_except(given, F.map_keys("parameters"))),
                named("wrong type ", wrong),
            )
        )
    )


def _first_of_each(rows: DataFrame, *columns: str) -> DataFrame:
    """The first row of each call of a conversation by the given columns, and all rows without a ``call_id``."""
    key = ["conv_id", "call_id"]
    one = rows.filter("call_id is not null").groupBy(*key).agg(F.min(F.struct(*columns)).alias("row"))
    return one.select(*key, "row.*").unionByName(rows.filter("call_id is null").select(*key, *columns))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """``conv_id, step, turn, call_id, answered, problems, message`` for every call and stray result.

    ``calls(conv_id, turn, call_id, name, arguments, after)`` holds arguments as JSON text and in
    ``after`` the id of the call whose result they use, if any; ``results(conv_id, turn, call_id,
    content)`` answers calls; ``tools(name, parameters, required)`` gives each tool's parameters as a
    map from name to JSON schema type, and the names of those that it needs. Names are unique.

    Sorting a conversation by ``step, turn, call_id`` puts each call behind the one that it uses.
    ``message`` is the linked exchange as canonical JSON: sorted keys, no spaces, plain numbers.
    ``problems`` lists what is wrong, and is empty for a valid exchange. Ids hold within their
    conversation; rows without a ``conv_id`` form one. Of calls or results of a conversation that
    share an id, the first by turn counts. A call without an id, or whose ``after`` names no call, is
    at step 0; one in or behind a cycle has no step. Other columns are ignored.
    """
    calls = checkpointed(_first_of_each(calls, "turn", "name", "arguments", "after"))
    results = _first_of_each(results, "turn", "content")
    results = results.select(
        F.col("call_id").alias("answer_id"),
        F.col("turn").alias("answer_turn"),
        F.col("conv_id").alias("answer_conv"),
        "content",
        F.lit(True).alias("found"),
    )
    tools = tools.select(F.col("name").alias("tool"), "parameters", F.coalesce("required", F.array()).alias("required"))
    steps = _steps(calls.filter("call_id is not null").select("conv_id", "call_id", "after"))
    steps = steps.select(F.col("conv_id").alias("step_conv"), F.col("call_id").alias("step_id"), "step")

    linked = (
        calls.withColumn("called", F.lit(True))
        .join(steps, _same("step_conv", "step_id"), "left")
        .withColumn("step", F.when(F.col("call_id").isNull(), 0).otherwise(F.col("step")))
        .join(tools, F.col("name") == F.col("tool"), "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("given", F.try_variant_get("parsed", "$", "map<string,variant>"))
        .withColumn("broken", _problems(F.col("given")))
        .drop("given", "parameters", "required")
        .join(results, _same("answer_conv", "answer_id"), "full")
    )
    called, answered = F.col("called").isNotNull(), F.col("found").isNotNull()
    also = lambda text, when: F.when(when, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    problems = F.concat(
        F.coalesce("broken", F.array().cast("array<string>")),
        also("no id", F.coalesce("call_id", "answer_id").isNull()),
        also("no result", called & ~answered),
        also("result without a call", ~called),
        also("result before its call", F.coalesce(F.col("answer_turn") < F.col("turn"), F.lit(False))),
        also("uses itself", called & F.col("step").isNull()),
    )
    message = F.struct(
        F.col("parsed").alias("arguments"), F.coalesce("call_id", "answer_id").alias("id"), "name", F.col("content").alias("result")
    )
    return linked.select(
        F.coalesce("conv_id", "answer_conv").alias("conv_id"),
        "step",
        F.coalesce("turn", "answer_turn").alias("turn"),
        F.coalesce("call_id", "answer_id").alias("call_id"),
        answered.alias("answered"),
        problems.alias("problems"),
        F.to_json(message, {"ignoreNullFields": "false"}).alias("message"),
    )

"""Messages and tool calls of chats, linked to their results and written as canonical JSON.

A call and its result carry the same identifier, on which they are joined. An
argument ``{"result_of": "<identifier>"}`` hands one call the result of another,
so calls are also put into topological order. Arguments are checked against the
schema of their tool. Canonical JSON has sorted keys and no white space, so equal
records are equal strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import remove_intermediates, write_intermediate

#: How an argument refers to the result of another call.
REFERENCE = r'"result_of"\s*:\s*"((?:[^"\\]|\\.)*)"'

#: JSON types by the name that Spark gives to a value's type.
_KIND = {"string": "^STRING", "integer": r"^(BIGINT|DECIMAL\(\d+,0\))", "object": "^OBJECT",
         "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)", "boolean": "^BOOLEAN", "array": "^ARRAY"}


def canonical_json(text: Column) -> Column:
    """JSON text with sorted keys and no white space; null when it can't be read."""
    return F.to_json(F.try_parse_json(text))


def _value(text: Column) -> Column:
    """The value of JSON text, or the text itself when it can't be read."""
    return F.coalesce(F.try_parse_json(text), text.cast("variant"))


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, sorted; empty when nothing is.

    ``parameters`` maps names to ``struct<type: string, required: boolean>``. It is
    null for unknown tools.
    """
    values = F.try_variant_get(F.try_parse_json(arguments), "$", "map<string,variant>")
    kinds = F.transform_values(values, lambda _, v: F.schema_of_variant(v))

    def fits(kind: Column, wanted: Column) -> Column:
        return F.coalesce(*[F.when(wanted == name, kind.rlike(sign)) for name, sign in _KIND.items()],
                          F.lit(True))

    def named(prefix: str, names: Column) -> Column:
        return F.transform(names, lambda n: F.concat(F.lit(prefix), n))

    entries = F.map_entries(parameters)
    missing = F.transform(F.filter(entries, lambda p: p["value"]["required"] & ~F.map_contains_key(
        kinds, p["key"])), lambda p: p["key"])
    unknown = F.filter(F.map_keys(kinds), lambda n: ~F.map_contains_key(parameters, n))
    wrong = F.filter(F.map_keys(kinds), lambda n: F.map_contains_key(parameters, n) & ~fits(
        kinds[n], parameters[n]["type"]) & ~F.coalesce(
        F.try_variant_get(values[n], "$.result_of", "string").isNotNull(), F.lit(False)))
    return (F.when(values.isNull(), F.array(F.lit("arguments are not a JSON object")))
             .when(parameters.isNull(), F.array(F.lit("unknown tool")))
             .otherwise(F.array_sort(F.concat(named("missing: ", missing), named("unknown: ", unknown),
                                              named("wrong type: ", wrong)))))


def dependency_levels(waits: DataFrame) -> DataFrame:
    """``conv_id, call, level``: the longest chain of calls that a call waits for.

    Each row of ``waits`` has ``conv_id, call, need``: a call, and one whose result
    it uses. Every call named there gets a row. Calls in a circle, and calls that
    wait for one, have a null level.

    A wait for a call that itself waits for at most one other is replaced by a wait
    for that other, as many steps longer. So each round halves the chains, and a
    chain of a thousand calls takes ten rounds. Calls that use several results
    are passed once their own waits have shrunk to one.
    """
    named = waits.select("conv_id", "call").union(waits.select("conv_id", "need"))
    longest = F.max("steps").alias("steps")
    key = ["conv_id", "call", "need"]
    # A row without a need is a level that the call has at least.
    steps, folder = write_intermediate(
        waits.select(*key, F.lit(1).cast("long").alias("steps"))
             .union(named.select("conv_id", "call", F.lit(None).cast("long"), F.lit(0).cast("long")))
             .groupBy(*key).agg(longest, F.lit(True).alias("moved")), "call_steps")
    circle = steps.count() + 1  # more steps than there are waits
    while all(steps.agg(F.max("moved"), F.count("need")).first()):
        known = steps.groupBy("conv_id", "call").agg(
            F.count("need").alias("needs"), F.max("need").alias("next"),
            F.max(F.when(F.col("need").isNotNull(), F.col("steps"))).alias("further"),
            F.max(F.when(F.col("need").isNull(), F.col("steps"))).alias("least"))
        none = F.lit(None).cast("long")
        onward = F.struct(F.col("next").alias("need"), (F.col("steps") + F.col("further")).alias("steps"),
                          F.lit(True).alias("moved"))
        ends = F.struct(none.alias("need"), (F.col("steps") + F.col("least")).alias("steps"), F.lit(True).alias("moved"))
        stays = F.struct("need", "steps", F.lit(False).alias("moved"))
        joined = steps.drop("moved").join(known.withColumnRenamed("call", "needed").withColumnRenamed("conv_id", "chat"),
                                          (F.col("conv_id") == F.col("chat")) & (F.col("need") == F.col("needed")), "left")
        put = joined.select("conv_id", "call", F.explode(
            F.when(F.col("needs") == 0, F.array(ends)).when(F.col("needs") == 1, F.array(onward, ends))
             .otherwise(F.array(stays))).alias("put")).select("conv_id", "call", "put.*")
        endless = F.col("steps") >= circle
        after, made = write_intermediate(
            put.select("conv_id", "call", F.when(~endless, F.col("need")).alias("need"),
                       F.least("steps", F.lit(circle)).alias("steps"), "moved")
               .groupBy(*key).agg(longest, F.max("moved").alias("moved")), "call_steps")
        remove_intermediates(folder)
        steps, folder = after, made
    return steps.groupBy("conv_id", "call").agg(
        F.when((F.count("need") == 0) & (F.max("steps") < circle), F.max("steps")).cast("int").alias("level"))


def _calls(messages: DataFrame) -> DataFrame:
    """Every call as a row; ``call`` tells the calls of a conversation apart, except for equal copies."""
    calls = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("position", "made")).select(
        "conv_id", "turn", "position", F.col("made.id").alias("call_id"), "made.name", "made.arguments")
    own = F.to_json(F.struct("turn", "position", "call_id", "name", F.xxhash64("arguments").alias("arguments")))
    return calls.withColumn("call", F.xxhash64(own))


def _waits(calls: DataFrame) -> DataFrame:
    """``conv_id, call, need`` for each reference of a call to the result of another.

    A reference means the latest call with its identifier up to the turn it is made
    in, or else the first one after. A call that names its own identifier means an
    earlier call, if there is one.
    """
    calls = calls.where("conv_id is not null")
    none = F.lit(None).cast("long")
    asked = calls.select("conv_id", "turn", "call_id", "call", F.explode(F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("id"))
    events = calls.where("call_id is not null").select(
        "conv_id", F.col("call_id").alias("id"), "turn", F.lit(1).alias("step"), "position", "call",
        none.alias("asks")).union(asked.select(
            "conv_id", "id", "turn", F.when(F.col("id") == F.col("call_id"), 0).otherwise(2),
            F.lit(None).cast("int"), none, "call"))
    order = Window.partitionBy("conv_id", "id").orderBy(F.col("turn").asc_nulls_last(), "step", "position", "call")
    before = F.last("call", True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("call", True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return events.select("conv_id", F.col("asks").alias("call"), F.coalesce(before, first).alias("need")).where(
        "call is not null and need is not null")


def _linked(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Calls with the text of their first result, and results with the place of their call.

    A result belongs to the latest call with its identifier in an earlier turn. Rows
    without a turn come last. Rows without a conversation or an identifier have no partner.
    """
    rows = calls.withColumn("is_call", F.lit(True)).unionByName(
        results.withColumn("is_call", F.lit(False)), allowMissingColumns=True)
    alone = F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(),
                   F.xxhash64("is_call", "turn", "position", "arguments", "text"))
    order = Window.partitionBy("conv_id", "call_id", alone).orderBy(
        F.col("turn").asc_nulls_last(), "is_call", "position", "name", "arguments", "text")
    after = F.lead(F.struct("is_call", "text")).over(order)
    made = F.last(F.when(F.col("is_call"), F.struct("turn", "position")), True).over(
        order.rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("after", after).withColumn("result_of", F.when(~F.col("is_call"), made))
                .withColumn("result", F.when(F.col("is_call") & ~F.col("after.is_call"), F.col("after.text")))
                .drop("after"))


def _message_record(tool_call_id: Column) -> Column:
    """Canonical JSON of a message with its role, text and calls; what it lacks is left out."""
    calls = F.transform("tool_calls", lambda c: F.struct(
        _value(c["arguments"]).alias("arguments"), c["id"].alias("id"), c["name"].alias("name")))
    return F.to_json(F.struct(F.col("text").alias("content"), "role", tool_call_id.alias("tool_call_id"),
                              calls.alias("tool_calls")))


def formatted_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each message and one for each tool call, with its canonical JSON.

    ``messages`` has ``conv_id, turn, role, text, tool_calls, tool_call_id``. The calls
    are an array of ``struct<id, name, arguments>``, and a message with a
    ``tool_call_id`` is the result of that call. ``tools`` has ``name, parameter,
    type, required``.

    Sorted by ``conv_id, turn, position``, each message is followed by its calls;
    messages have no position. The record of a call holds its result, and
    ``result_of`` is the turn and position of the call that a message answers.
    Sorted by ``level, turn, position``, every call of a conversation comes after
    those whose results it uses; ``level`` is null for calls in a circle.

    Identifiers may be used again: a result belongs to the latest call before it,
    and of several results the first one is in the call's record. Calls without an
    identifier have no result.
    """
    calls = _calls(messages)
    answers = messages.where("tool_call_id is not null").withColumnRenamed("tool_call_id", "call_id")
    levels = dependency_levels(_waits(calls)).withColumn("waits", F.lit(True))
    schemas = tools.where("name is not null and parameter is not null").groupBy("name", "parameter").agg(
        F.min(F.struct("type", "required")).alias("rule")).groupBy("name").agg(
        F.map_from_entries(F.collect_list(F.struct("parameter", "rule"))).alias("parameters"))
    # Their written size lets Spark broadcast them if they are small; many calls share a name.
    schemas, _ = write_intermediate(schemas, "tool_schemas")
    rows = _linked(calls, answers).join(levels, ["conv_id", "call"], "left").join(
        schemas, "name", "left").withColumn("problems", F.when(
            F.col("is_call"), argument_problems(F.col("arguments"), F.col("parameters"))))
    record = F.to_json(F.struct(_value(F.col("arguments")).alias("arguments"), F.col("call_id").alias("id"),
                                "name", F.coalesce(F.try_parse_json("result"), F.to_variant_object(
                                    F.struct(F.col("result").alias("text")))).alias("result")))
    linked = rows.select(
        "conv_id", "turn", "position", "role", "call_id", "name", "result_of",
        F.when(F.col("waits"), F.col("level")).when(F.col("is_call"), 0).alias("level"),
        F.when(F.col("is_call"), F.size("problems") == 0).alias("valid"), "problems",
        F.when(F.col("is_call"), record).otherwise(_message_record(F.col("call_id"))).alias("record"))
    others = messages.where("tool_call_id is null").select(
        "conv_id", "turn", "role", _message_record(F.col("tool_call_id")).alias("record"))
    return linked.unionByName(others, allowMissingColumns=True)


def linked_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Only the calls of ``formatted_chats``; messages need no ``role``, and results without a call are left out."""
    return formatted_chats(messages.withColumn("role", F.lit(None).cast("string")), tools).where(
        "position is not null").select("conv_id", "level", "turn", "position", "call_id", "name",
                                       "valid", "problems", "record")

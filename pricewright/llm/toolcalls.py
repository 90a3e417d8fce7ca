"""Link the tool calls of chat logs with their results.

Calls and results meet by conversation and call identifier; where an identifier
is used again, also by turn.  Calls are ordered so that each comes after the
calls whose results its arguments cite, as ``{"$from": "<call id>"}``; arguments
are checked against the tools' parameters; and each linked call is written as
canonical JSON, with sorted keys, no white space and one form per number.  No
step gathers a conversation, so its length does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.shared import stored

#: JSON types that parameters can have, by the SQL types that parsed values report.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)",
              "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


#: Turns whose calls with one identifier are put in order together.
TURNS_TOGETHER = 1000
#: Position of rows without a turn: before all others.
NO_TURN = -(1 << 40)

#: JSON strings, numbers, and what lies between them.
JSON_TOKENS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.E-]*|[^"0-9-]+'


def with_use(points: DataFrame, asked: DataFrame) -> DataFrame:
    """Add to each point the turn of the call that its identifier means there, as ``use``.

    That is the last call with this identifier up to the point, or else the
    first one after it; null if there is none.  Points have ``conv_id, call_id,
    at`` and ``step``, which is 0 for points before the calls of their turn and
    2 for points after them.  Turns are ordered in ranges, so an identifier that
    a long conversation uses in every turn is spread over tasks.
    """
    key = ["conv_id", "call_id"]
    calls = asked.select(*key, "at", F.lit(1).alias("step"), F.col("at").alias("use")).distinct()
    rows = calls.unionByName(points, allowMissingColumns=True).withColumn("range", F.floor(F.col("at") / TURNS_TOGETHER))
    near = Window.partitionBy(*key, "range").orderBy("at", "step")
    one = Window.partitionBy(*key)
    # One row per identifier and range of turns.
    ranges = rows.groupBy(*key, "range").agg(F.max("use").alias("last"), F.min("use").alias("first")).select(
        *key, "range", F.min("first").over(one).alias("first"), F.last("last", ignorenulls=True).over(
            one.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    return (rows.withColumn("use", F.last("use", ignorenulls=True).over(near)).where("step <> 1")
            .join(ranges, [*key, "range"]).withColumn("use", F.coalesce("use", "before", "first"))
            .drop("range", "first", "before", "step"))


def turn_levels(citations: DataFrame) -> DataFrame:
    """``(conv_id, call_id, at, level)``: how many turns of the conversation have cited calls so far.

    This numbers calls in an order that is right when all citations point to
    earlier turns, without a look at the citations themselves.
    """
    place = ["conv_id", "range"]
    turns = citations.select("conv_id", "at", F.floor(F.col("at") / TURNS_TOGETHER).alias("range")).distinct()
    before = turns.groupBy(*place).count().select(*place, F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    number = F.row_number().over(Window.partitionBy(*place).orderBy("at")) + F.coalesce("before", F.lit(0))
    levels = turns.join(before, place).select("conv_id", "at", number.cast("int").alias("level"))
    return citations.select("conv_id", "call_id", "at").distinct().join(levels, ["conv_id", "at"])


def call_levels(asked: DataFrame) -> DataFrame:
    """``(conv_id, call_id, at, level)`` of the calls that cite other calls.

    A call that cites nothing, or only identifiers that are not calls, has
    level 0 and no row here.  Where all citations of a conversation point to
    earlier turns, the turns give the order.  In the other conversations each
    round settles the calls whose cited calls are all settled; calls left over
    by a round without progress cite each other in a circle and get level -1.
    """
    key = ["conv_id", "call_id", "at"]
    cited = F.explode(F.array_distinct(F.regexp_extract_all(
        "arguments", F.lit(r'"\$from"\s*:\s*"([^"]+)"'), F.lit(1))))
    points = asked.select("conv_id", F.col("call_id").alias("citing"), "at", cited.alias("call_id")).distinct()
    # A call that cites its own identifier means an earlier use of it.
    points = points.withColumn("step", F.when(F.col("citing") == F.col("call_id"), 0).otherwise(2))
    citations = stored(with_use(points, asked).where("use is not null").select(
        "conv_id", F.col("citing").alias("call_id"), "at", F.col("call_id").alias("cited"), "use"), "citations")
    unordered = citations.where("use >= at").select("conv_id").distinct()
    settled = turn_levels(citations.join(unordered, "conv_id", "left_anti"))
    waiting = stored(citations.join(unordered, "conv_id", "left_semi"), "citations")
    level, left = 0, waiting.count()
    while left:
        level += 1
        open_ = waiting.select("conv_id", F.col("call_id").alias("cited"), F.col("at").alias("use")).distinct()
        blocked = stored(waiting.join(open_, ["conv_id", "cited", "use"], "left_semi").select(*key).distinct(),
                         "blocked-calls")
        ready = waiting.join(blocked, key, "left_anti").select(*key, F.lit(level).alias("level")).distinct()
        waiting = stored(waiting.join(blocked, key, "left_semi"), "citations")
        now = waiting.count()
        if now == left:
            ready = waiting.select(*key, F.lit(-1).alias("level")).distinct()
        settled = settled.unionByName(ready)
        if now == left:
            break
        left = now
    return settled


def plain_number(number: Column) -> Column:
    """A number such as ``1.5E-7`` or ``100.0`` without exponent and trailing zeros."""
    part = [F.regexp_extract(number, r"^(-?)([0-9]+)\.?([0-9]*)E?(-?[0-9]*)$", i) for i in range(1, 5)]
    digits = F.concat(part[1], part[2])
    point = F.length(part[1]) + F.coalesce(part[3].try_cast("int"), F.lit(0))
    whole = F.when(point > 0, F.rpad(digits, point, "0")).otherwise("0")
    rest = F.when(point > 0, F.substring(digits, point + 1, F.length(digits))).otherwise(
        F.concat(F.repeat(F.lit("0"), -point), digits))
    plain = F.regexp_replace(F.concat(part[0], whole, F.lit("."), rest), r"\.?0*$", "")
    return F.when(plain.isin("-0", "-", ""), "0").otherwise(plain)


def canonical_json(text: Column) -> Column:
    """JSON with sorted keys, no white space, and equal numbers in equal form; null if not valid."""
    sorted_ = F.to_json(F.try_parse_json(text))
    tokens = F.regexp_extract_all(sorted_, F.lit(JSON_TOKENS), F.lit(0))
    plain = F.array_join(F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9].*[.E]"), plain_number(t)).otherwise(t)), "")
    # Only numbers that were read as floating point have these forms.
    return F.when(sorted_.rlike(r"[0-9]\.0(?![0-9])|[0-9]E-?[0-9]"), plain).otherwise(sorted_)


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments; an empty array if nothing is.

    ``parameters`` is an array of ``name, type, required``, null for an unknown tool.
    """
    given = F.from_json(arguments, "map<string,variant>")
    # A citation stands for a value that is not known yet, so it fits every type.
    type_of = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    none = F.array().cast("array<string>")

    def fits(p: Column) -> Column:
        kind = F.schema_of_variant(F.element_at(given, p["name"]))
        return F.rlike(kind, F.concat(F.lit("^("), F.element_at(type_of, p["type"]),
                                      F.lit(r"|OBJECT<`?\$from`?: STRING>)$")))

    names = F.transform(parameters, lambda p: p["name"])
    missing = F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(given, p["name"]))
    wrong = F.filter(parameters, lambda p: F.map_contains_key(given, p["name"]) & ~F.coalesce(fits(p), F.lit(True)))
    extra = F.filter(F.map_keys(given), lambda k: ~F.array_contains(names, k))
    said = F.concat(
        F.transform(missing, lambda p: F.concat(F.lit("missing "), p["name"])),
        F.transform(wrong, lambda p: F.concat(F.lit("type of "), p["name"])),
        F.transform(extra, lambda k: F.concat(F.lit("unknown "), k)))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .when(F.expr("try_parse_json(arguments)").isNull() | given.isNull(), F.array(F.lit("not a JSON object")))
            .otherwise(F.coalesce(F.array_sort(said), none)))


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per tool call with its result, order, problems and JSON form.

    ``calls`` has ``conv_id, turn, call_id, tool, arguments`` (JSON text),
    ``results`` has ``conv_id, turn, call_id, content`` and ``parameters`` has
    ``tool, name, type, required``; other columns are ignored.  Returns
    ``conv_id, call_id, level, turn, tool, status, problems, message``:
    sorting a conversation by ``level, turn, call_id`` puts every call after
    those it cites.

    ``status`` is ``linked``, ``unanswered`` (no result) or ``orphan`` (a
    result without a call, which has no tool or problems).  An identifier can be
    used again in a later turn: results and citations then mean its last call
    before them, or its first call if none is before them.  Exact repeats count
    once; a call with several different results has a row for each.  Calls in a
    circle of citations have level -1.  Rows without turn come before all
    others.  Rows without conversation or identifier cannot be linked and are
    left out.  Empty tables are valid.
    """
    key = ["conv_id", "call_id", "at"]
    at = F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("at")
    asked = stored(calls.where("conv_id is not null and call_id is not null")
                   .select(*key[:2], at, "turn", "tool", "arguments").distinct(), "calls")
    answered = (results.where("conv_id is not null and call_id is not null")
                .select(*key[:2], at, F.struct(F.col("turn").alias("result_turn"), "content").alias("result")).distinct()
                .withColumn("step", F.lit(2)))
    answered = with_use(answered, asked).select(*key[:2], F.col("use").alias("at"), "result")
    # One row per tool, of the size of its schema.
    tools = parameters.where("tool is not null and name is not null").groupBy("tool").agg(F.collect_set(F.struct(
        "name", F.coalesce("type", F.lit("string")).alias("type"),
        F.coalesce("required", F.lit(False)).alias("required"))).alias("parameters"))
    linked = (asked.withColumn("asked", F.lit(True)).join(answered, key, "full")
              .join(call_levels(asked), key, "left").join(tools, "tool", "left"))
    status = (F.when(F.col("asked").isNull(), "orphan").when(F.col("result").isNull(), "unanswered")
              .otherwise("linked"))
    rest = F.to_json(F.struct(F.col("call_id").alias("id"), F.col("tool").alias("name"),
                              F.col("result.content").alias("result")))
    given = canonical_json(F.col("arguments"))
    message = F.when(given.isNull(), rest).otherwise(
        F.concat(F.lit('{"arguments":'), given, F.lit(","), F.substring(rest, 2, 1 << 30)))
    return linked.select(
        *key[:2], F.coalesce("level", F.lit(0)).alias("level"),
        F.when(F.col("asked"), F.col("turn")).otherwise(F.col("result.result_turn")).alias("turn"), "tool",
        status.alias("status"),
        F.when(F.col("asked"), argument_problems(F.col("arguments"), F.col("parameters")))
        .otherwise(F.array().cast("array<string>")).alias("problems"), message.alias("message"))

"""Chat formatting of tool calls: linked to their results, ordered, validated and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.llm.common import save

#: An argument that stands for the result of another call: {"$result": "<call_id>"}.
REFERENCE = r'"\$result"\s*:\s*("(?:[^"\\]|\\.)+")'
#: A JSON string, a number with an exponent, or what lies between them.
JSON_PIECE = r'"(?:[^"\\]|\\.)*"|-?[0-9]+(?:\.[0-9]+)?[eE][+-]?[0-9]+|-?[0-9.]+|[^"0-9-]+|.'
ID = ["conv_id", "call_id"]
#: A conversation may use an id again in a later turn.
KEY = [*ID, "turn"]
#: More steps than there are calls; links of calls that wait for each other grow up to this.
ENDLESS = 1 << 40
#: How the type names of schemas match the types of JSON values.
JSON_TYPES = {"string": "STRING%", "integer": "BIGINT", "number": "BIGINT|DECIMAL%|DOUBLE", "boolean": "BOOLEAN", "object": "OBJECT%", "array": "ARRAY%"}


def calls_meant(calls: DataFrame, uses: DataFrame, own_turn: bool) -> DataFrame:
    """``uses`` of call ids (``conv_id, call_id, turn`` and any others) with the turn ``of`` the call each means.

    That is the latest call with the id before the use, or in its turn too if ``own_turn``;
    if there is none, the first call with it. ``of`` is null for an id that no call has.
    """
    others = [c for c in uses.columns if c not in KEY]
    marked = calls.select(*KEY, F.col("turn").alias("called"), F.lit(0 if own_turn else 2).alias("order"))
    both = marked.unionByName(uses.withColumn("order", F.lit(1)), allowMissingColumns=True)
    whole = Window.partitionBy(*ID)
    before = whole.orderBy("turn", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of = F.coalesce(F.last("called", ignorenulls=True).over(before), F.min("called").over(whole))
    return both.withColumn("of", of).where("order = 1").select(*KEY, *others, "of")


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, turn, step``: the earliest step at which each call can run.

    A call without references runs at step 0, any other after the last call it refers to.
    Calls that wait for each other, or for a call that isn't there, get no row.

    Each call has links to what it waits for, with the number of steps between; a link to
    nothing says at which step it can run. In every round, links to calls that have a single
    link themselves go on to where that one leads. So they double in length, and a chain of
    references takes a logarithmic number of rounds.
    """
    calls = calls.where("call_id IS NOT NULL").withColumn("call_id", F.col("call_id").cast("string"))
    named = F.transform(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1), lambda c: F.try_variant_get(F.try_parse_json(c), "$", "string"))
    references = calls.select(F.struct(*KEY).alias("call"), "conv_id", "turn", F.explode(named).alias("call_id"))
    meant = calls_meant(calls, references, own_turn=False).select("call", F.struct("conv_id", "call_id", F.col("of").alias("turn")).alias("needs"))
    alone = calls.where(~F.coalesce(F.col("arguments").rlike(REFERENCE), F.lit(False))).select(F.struct(*KEY).alias("call"), F.lit(None).cast(meant.schema["needs"].dataType).alias("needs"))
    links = save(meant.distinct().withColumn("steps", F.lit(1).cast("bigint")).unionByName(alone.withColumn("steps", F.lit(0).cast("bigint"))))
    waiting, before = links.where("needs IS NOT NULL").count(), None
    while waiting and waiting != before:
        single = links.groupBy(F.col("call").alias("needs")).agg(F.count("*").alias("n"), F.first("needs").alias("next"), F.first("steps").alias("more")).where("n = 1")
        # Links to nothing lead nowhere else; joined, they would all meet in one task.
        onward = links.where("needs IS NOT NULL").join(single, "needs", "left").select("call", F.when(F.col("n").isNull(), F.col("needs")).otherwise(F.col("next")).alias("needs"), F.least(F.col("steps") + F.coalesce("more", F.lit(0)), F.lit(ENDLESS)).alias("steps"))
        onward = onward.unionByName(links.where("needs IS NULL"))
        links = save(onward.groupBy("call", "needs").agg(F.max("steps").alias("steps")))
        before, waiting = waiting, links.where("needs IS NOT NULL").select("call").distinct().count()
    placed = links.groupBy("call").agg(F.max("steps").alias("step"), F.count("needs").alias("open")).where("open = 0")
    return placed.select("call.*", F.col("step").cast("int").alias("step"))


def canonical_json(text: Column) -> Column:
    """JSON text with sorted keys, no white space, and equal numbers written alike; null if it is no JSON.

    Numbers with an exponent are written out where that is exact.
    """

    def written_out(piece: Column) -> Column:
        plain = F.regexp_replace(piece.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
        exact = ~piece.startswith('"') & piece.rlike("[eE]") & (plain.try_cast("double") == piece.try_cast("double"))
        return F.when(exact, plain).otherwise(piece)

    pieces = F.transform(F.regexp_extract_all(text, F.lit(JSON_PIECE), 0), written_out)
    return F.to_json(F.try_parse_json(F.when(text.rlike("[0-9][eE][+-]?[0-9]"), F.array_join(pieces, "")).otherwise(text)))


def argument_errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``conv_id, call_id, turn, errors``: what is wrong with the arguments of each call that has an error."""
    parsed = calls.select(*KEY, "name", F.try_parse_json("arguments").alias("args"), "arguments")
    is_object = F.coalesce(F.schema_of_variant("args").startswith("OBJECT"), F.lit(False))
    known = schemas.select("name").distinct().withColumn("known", F.lit(True))
    whole = parsed.join(known, "name", "left").select(*KEY, F.when(F.col("known").isNull(), "unknown tool").when(~is_object, "arguments are no JSON object").alias("error"))

    objects = parsed.where(is_object)
    given = calls.sparkSession.sql("SELECT conv_id, call_id, turn, name, key AS argument, schema_of_variant(value) AS kind FROM {objects}, LATERAL variant_explode(args)", objects=objects)
    fits = F.lit(False)
    for kind, patterns in JSON_TYPES.items():
        fits |= (F.col("type") == kind) & F.expr(" OR ".join(f"kind LIKE '{p}'" for p in patterns.split("|")))
    refers = F.col("kind").startswith("OBJECT<`$result`") | F.col("kind").startswith("OBJECT<$result")
    typed = given.join(schemas, ["name", "argument"], "left").join(known, "name")
    typed = typed.select(*KEY, F.when(F.col("type").isNull(), F.concat(F.lit("unexpected: "), "argument")).when(~fits & ~refers, F.concat(F.lit("wrong type: "), "argument")).alias("error"))

    required = objects.join(schemas.where("required"), "name").select(*KEY, "name", "argument")
    missing = required.join(given, [*KEY, "name", "argument"], "left_anti").select(*KEY, F.concat(F.lit("missing: "), "argument").alias("error"))
    errors = whole.unionByName(typed).unionByName(missing).where("error IS NOT NULL")
    return errors.groupBy(*KEY).agg(F.sort_array(F.collect_set("error")).alias("errors"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """``conv_id, call_id, step, answered, errors, message`` for each call, ready for chat training.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` (JSON text), ``results`` has
    ``conv_id, turn, call_id, content``, ``schemas`` one row ``name, argument, type,
    required`` per argument of a tool. ``message`` is canonical JSON: sorted keys, no white
    space, nulls left out. ``step`` orders calls after those whose results they use and is
    null if that can't be met. A call without conv_id or call_id is left out. A conversation
    may use an id again in a later turn: a result, and a reference, then means the latest
    call with the id so far. Of several results of a call the first by turn counts, of calls
    that share id and turn the first by name and arguments. No calls give no rows.
    """
    placed = lambda df, *columns: df.dropna(subset=ID).select(*ID, F.coalesce("turn", F.lit(2**31 - 1)).alias("turn"), *columns)
    calls = save(placed(calls, "name", "arguments").groupBy(*KEY).agg(F.min(F.struct("name", "arguments")).alias("it")).select(*KEY, "it.*"))
    answers = calls_meant(calls, placed(results, "content"), own_turn=True).groupBy(*ID, F.col("of").alias("turn")).agg(F.min(F.struct(F.col("turn").alias("at"), "content"))["content"].alias("content"), F.lit(True).alias("answered"))
    linked = calls.join(answers, KEY, "left").join(call_steps(calls), KEY, "left").join(argument_errors(calls, schemas), KEY, "left")
    canonical = canonical_json(F.col("arguments"))
    pair = lambda key, value: F.concat(F.lit(f'"{key}":'), value)
    quoted = lambda c: F.expr(f"substring(to_json(array({c})), 2, length(to_json(array({c}))) - 2)")
    parts = F.array(pair("arguments", canonical), pair("id", quoted("cast(call_id AS string)")), pair("name", F.when(F.col("name").isNotNull(), quoted("name"))), pair("result", F.when(F.col("content").isNotNull(), quoted("content"))))
    message = F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))
    return linked.select(*KEY, "step", F.coalesce("answered", F.lit(False)).alias("answered"), F.coalesce("errors", F.array().cast("array<string>")).alias("errors"), message.alias("message"))

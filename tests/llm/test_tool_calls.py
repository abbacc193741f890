"""Tool calls of made-up conversations."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from txnwatch.llm.tool_calls import call_steps, canonical_json, link_tool_calls

SCHEMAS = [("search", "query", "string", True), ("search", "limit", "integer", False), ("sum", "values", "array", True)]
CALLS = [
    (1, 1, "a", "search", '{ "query": "x \\" y", "limit": 3 }'),
    (1, 3, "b", "sum", '{"values": {"$result": "a"}}'),
    (1, 2, "c", "sum", '{"values": [{"$result": "b"}, {"$result": "a"}]}'),
    (1, 5, "a", "sum", "{}"),
    (2, 1, "a", "search", '{"limit": "3", "color": {"b": 1, "a": 2.5}}'),
    (2, 1, "p", "sum", '{"values": {"$result": "q"}}'),
    (2, 2, "q", "sum", '{"values": {"$result": "p"}}'),
    (2, 3, "r", "sum", '{"values": {"$result": "gone"}}'),
    (3, None, "x", "draw", "{}"),
    (3, 1, "y", "sum", "not JSON"),
    (3, 1, "z", None, None),
    (None, 1, "n", "sum", "{}"),
    (3, 1, None, "sum", "{}"),
]


def test_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame([(*c, 0) for c in CALLS], "conv_id bigint, turn int, call_id string, name string, arguments string, step int")
    results = spark.createDataFrame([(1, 2, "a", "first"), (1, 4, "a", "second"), (2, 4, "b", "other"), (1, 9, "c", None)], "conv_id bigint, turn int, call_id string, content string")
    schemas = spark.createDataFrame(SCHEMAS, "name string, argument string, type string, required boolean")
    linked = sorted(link_tool_calls(calls, results, schemas).collect(), key=lambda r: -r.turn)
    rows = {(r.conv_id, r.call_id): r for r in linked}
    assert len(rows) == 10 and len(linked) == 11
    assert [rows[1, c].step for c in "abc"] == [0, 1, 2]
    assert [rows[2, c].step for c in "apqr"] == [0, None, None, None]
    assert rows[1, "a"].answered and rows[1, "c"].answered and not rows[2, "a"].answered
    assert rows[1, "a"].message == '{"arguments":{"limit":3,"query":"x \\" y"},"id":"a","name":"search","result":"first"}'
    assert rows[2, "a"].errors == ["missing: query", "unexpected: color", "wrong type: limit"]
    assert rows[1, "b"].errors == rows[1, "c"].errors == []
    assert rows[3, "x"].errors == ["unknown tool"] and rows[3, "y"].errors == ["arguments are no JSON object"]
    assert all(json.loads(r.message)["id"] == key[1] for key, r in rows.items())
    assert link_tool_calls(calls.limit(0), results, schemas).count() == 0


def test_an_id_used_again_gets_the_next_result(spark):
    # Made-up calls: "a" is used in three turns, and "b" needs the second of them.
    arguments = ['{"query": "x"}', '{"query": {"$result": "a"}}', '{"query": {"$result": "a"}}', '{"query": "y"}']
    calls = spark.createDataFrame([(1, t, c, "search", a) for t, c, a in zip([1, 3, 5, 7], "aaba", arguments, strict=True)], "conv_id bigint, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 2, "a", "first"), (1, 4, "a", "second"), (1, 5, "a", "late"), (1, 6, "b", "third")], "conv_id bigint, turn int, call_id string, content string")
    rows = sorted(link_tool_calls(calls, results, spark.createDataFrame(SCHEMAS, "name string, argument string, type string, required boolean")).collect(), key=lambda r: r.turn)
    assert [(r.turn, r.call_id, r.step, r.answered, json.loads(r.message).get("result")) for r in rows] == [(1, "a", 0, True, "first"), (3, "a", 1, True, "second"), (5, "b", 2, True, "third"), (7, "a", 0, False, None)]


def test_equal_numbers_are_written_alike(spark):
    texts = {
        '{"b": 1e2, "a": [100, 100.0, 1.0E+2, 10000e-2]}': '{"a":[100,100,100,100],"b":100}',
        '{"x": 1e7, "y": "1e2 \\" 1e2", "z": -2.5e-1}': '{"x":10000000,"y":"1e2 \\" 1e2","z":-0.25}',
        '{"x": 0e5, "y": 12e0, "é": "no. 5"}': '{"x":0,"y":12,"é":"no. 5"}',
        "1e": None,
        None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", canonical_json(F.col("text")).alias("json")).collect()
    assert {r.text: r.json for r in rows} == texts


def test_long_chains_forks_and_odd_ids(spark):
    """Made-up calls: a chain of 300 with forks, ids with quotes and backslashes, a loop and what waits for it."""
    ids = [f'q"{i}\\' for i in range(300)]
    needs = {i: {i - 1} | ({i // 2} if i % 60 == 0 else set()) for i in range(1, 300)} | {0: set(), 300: {301}, 301: {300}, 302: {5, 301}}
    ids += ["loop", "pool", "after"]
    text = lambda i: json.dumps({"values": [{"$result": ids[n]} for n in sorted(needs[i])]})
    calls = spark.createDataFrame([(1, i, ids[i], text(i)) for i in needs], "conv_id int, turn int, call_id string, arguments string")
    assert {r.call_id: r.step for r in call_steps(calls).collect()} == {ids[i]: i for i in range(300)}

"""Tool calls on small chats made up for the test."""

import json

from pyspark.sql import functions as F

from dugout.llm.tool_links import link_tool_calls

CALLS = "conv_id long, turn long, call_id string, name string, arguments string, after string, message string"
RESULTS = "conv_id long, turn long, call_id string, content string, name string"
TOOLS = "name string, parameters map<string,string>, required array<string>, call_id string"


def linked(spark, calls, results):
    tools = [
        ("search", {"query": "string", "limit": "integer", "near": "object"}, ["query"], "x"),
        ("stop", {}, None, "x"),
    ]
    found = link_tool_calls(
        spark.createDataFrame([(*c, "x") for c in calls], CALLS),
        spark.createDataFrame([(*r, "x") for r in results], RESULTS),
        spark.createDataFrame(tools, TOOLS),
    )
    return found.collect()


def test_links_orders_and_validates(spark):
    calls = [
        (1, 1, "a", "search", '{"query": "x", "limit": 2.0, "near": {"z": 1, "b": [1.50]}}', None),
        (1, 3, "b", "search", '{"limit": "two", "far": 1}', "a"),
        (1, 5, "c", "stop", "{}", "b"),
        (1, 5, "c", "stop", "{}", "b"),
        (1, 7, "d", "stop", "[1]", "gone"),
        (1, 8, "e", "none", "{", None),
        (1, 9, "f", "stop", "{}", "g"),
        (1, 9, "g", "stop", "{}", "f"),
        (1, 9, "h", "stop", "{}", "g"),
        (2, None, None, "stop", None, None),
    ]
    results = [(1, 2, "a", "found \"it\""), (1, 4, "b", ""), (1, 6, "b", "late"), (1, 1, "c", "early"), (1, 9, "stray", "?"), (3, None, None, None)]
    found = {(r.conv_id, r.call_id): r for r in linked(spark, calls, results)}
    assert len(found) == 11
    assert {k[1]: r.step for k, r in found.items() if k[0] == 1} == {
        "a": 0, "b": 1, "c": 2, "d": 0, "e": 0, "f": None, "g": None, "h": None, "stray": None
    }
    problems = {k: r.problems for k, r in found.items()}
    assert problems[1, "a"] == []
    assert problems[1, "b"] == ["missing query", "unexpected far", "wrong type limit"]
    assert problems[1, "c"] == ["result before its call"]
    assert problems[1, "d"] == ["arguments are not an object", "no result"]
    assert problems[1, "e"] == ["unknown tool", "no result"]
    assert problems[1, "h"] == ["no result", "uses itself"]
    assert problems[1, "stray"] == ["result without a call"]
    assert problems[2, None] == ["arguments are not an object", "no id", "no result"]
    assert problems[3, None] == ["no id", "result without a call"]
    assert found[1, "a"].message == (
        '{"arguments":{"limit":2,"near":{"b":[1.5],"z":1},"query":"x"},"id":"a","name":"search","result":"found \\"it\\""}'
    )
    assert all(json.loads(r.message)["id"] == k[1] for k, r in found.items())


def test_steps_of_a_long_chain_and_no_calls(spark):
    chain = [(1, 0, str(i), "stop", "{}", str(i - 1)) for i in range(70)]
    found = linked(spark, chain, [(1, 1, str(i), "ok") for i in range(70)])
    assert {r.call_id: r.step for r in found} == {str(i): i for i in range(70)}
    assert linked(spark, [], []) == []


def test_conversations_that_number_their_calls_alike(spark):
    convs = (1, 2, None)
    calls = [(c, turn, f"call_{k}", "stop", "{}", after) for c in convs for turn, k, after in ((1, 0, None), (3, 1, "call_0"))]
    calls.append((3, 1, "call_1", "stop", "{}", "call_0"))
    results = [(c, 2 + 2 * k, f"call_{k}", f"{c} {k}") for c in convs for k in (0, 1)]
    found = {(r.conv_id, r.call_id): r for r in linked(spark, calls, results)}
    assert len(found) == 7
    for c in convs:
        for k in (0, 1):
            row = found[c, f"call_{k}"]
            assert (row.step, row.problems, json.loads(row.message)["result"]) == (k, [], f"{c} {k}")
    assert (found[3, "call_1"].step, found[3, "call_1"].problems) == (0, ["no result"])

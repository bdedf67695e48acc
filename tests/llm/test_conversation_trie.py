"""The conversation trie against plain dictionaries, on conversations made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from dugout.llm import conversation_trie as module
from dugout.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, shard int, depth string"


def openings(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = {}
    for path in sorted(members, key=len, reverse=True):
        children = [rows[x] for x in members if len(x) == len(path) + 1 and x[:-1] == path]
        ends = ",".join(str(i) for i in members[path] if len(conversations[i]) == len(path))
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        rows[path] = (
            members[path][0],
            len(path),
            members[path[:-1]][0] if path else None,
            len(members[path]),
            len(children),
            sum(x[5] for x in children) or 1,
            own + sum(x[6] for x in children),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return ordered(rows.values())


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=str)


def frame(spark, conversations):
    rows = [(c, n, *turn, 1, "d") for c, turns in conversations.items() for n, turn in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("shard", [3, 4096])
def test_matches_dictionaries(spark, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD_CONVERSATIONS", shard)
    rng = random.Random(3)
    turns = [("user", "hi"), ("user", ""), ("", "user"), ("assistant", "é漢🙂"), ("assistant", "hi")]
    made = {i * 5 - 40: [rng.choice(turns[: 1 + n * 2]) for n in range(rng.randint(1, 7))] for i in range(200)}
    made[7] = [("user", "hi")] * 300
    made[8] = []
    ids = spark.createDataFrame([(i,) for i in [*made, None]], "conv_id long")
    assert ordered(conversation_trie(frame(spark, made), ids).collect()) == openings(made)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, -5, "", ""), (2, 3, "user", "a"), (None, 0, "user", "a")]
    turns = spark.createDataFrame([(*r, 1, "d") for r in rows], SCHEMA)
    expected = openings({1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "a")]})
    assert ordered(conversation_trie(turns).collect()) == expected
    assert conversation_trie(turns.filter(F.lit(False))).count() == 0

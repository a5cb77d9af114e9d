"""The conversation trie against plain Python. All chat turns here are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from hirescope.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, a long, depth int"


def by_hand(conversations: dict[int, tuple]) -> list[tuple]:
    """The rows that ``prefix_trie`` promises for each conversation's (role, text) pairs."""
    members, children, totals = {}, {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        own = children.get(node, [])
        repeated = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = sum(totals[x][0] for x in own) or 1, sum(totals[x][1] for x in own) + repeated
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if conversations[c] == node).encode()).hexdigest()
    return sorted(((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children.get(n, [])), *totals[n], digest(n))
                   for n, m in members.items()), key=repr)


@pytest.mark.parametrize("shard, queue", [(4096, 1 << 17), (3, 2), (0, 1)])
def test_trie_matches_plain_python(spark, shard, queue):
    rng = random.Random(shard)
    texts = [None, "", "hello", "héllo 🙂", "x" * 50_000]
    talks = {c: tuple((rng.choice(["user", "assistant", None]), rng.choice(texts)) for _ in range(rng.randint(1, 5))) for c in range(-5, 60)}
    talks |= {c: (("user", "hello"),) * 3 for c in range(100_000, 500_000, 9_000)}
    rows = [(c, None if t == 0 else t, *x, "clash", 7, 8) for c, turns in talks.items() for t, x in enumerate(turns)] + [(None, 0, "user", "no id", "", 1, 1)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*talks, 77, 78, 77, None]], "conv_id long")
    want = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in talks.items()}
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), ids, shard, queue)
    assert sorted(map(tuple, got.collect()), key=repr) == by_hand(want | {77: (), 78: ()})
    assert sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA), None, shard, queue).collect()), key=repr) == by_hand(want)


def test_repeated_rows_are_turns_and_no_rows_have_no_trie(spark):
    row = (1, 0, "user", "again", "", 1, 1)
    talk = spark.createDataFrame([row, row], SCHEMA)
    assert sorted(map(tuple, prefix_trie(talk).collect()), key=repr) == by_hand({1: (("user", "again"),) * 2})
    assert prefix_trie(talk.limit(0)).count() == 0
    assert prefix_trie(talk.limit(0), talk.select("conv_id").where(F.lit(False))).count() == 0


def test_queue_returns_what_it_spilled_in_order():
    queue, rng = SpillingQueue(4), random.Random(1)
    items = [(rng.randint(0, 5), k) for k in range(100)]
    for item in items:
        queue.push(item)
    assert [sorted(queue.pop_for((k,))) for k in range(6)] == [sorted(i for i in items if i[0] == k) for k in range(6)]

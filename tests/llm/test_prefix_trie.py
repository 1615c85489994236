import hashlib
import random

import pytest

from voltlake.llm.prefix_trie import TotalsQueue, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, said in sorted(conversations.items()):
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    out = set()
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in members)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        children = sum(len(x) == len(node) + 1 for x in below)
        out.add((ids[0], len(node), parent, len(ids), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("least_shard, queue_entries", [(2_000, 1_000_000), (3, 2)])
def test_equal_to_plain_tree(spark, least_shard, queue_entries):
    # made-up chat turns: few distinct texts, so that beginnings are shared, and ids far apart
    rng = random.Random(3)
    conversations = {}
    for k in range(160):
        said = [(rng.choice(["user", ""]), rng.choice(["hi", "été", "", "a\nb"])) for _ in range(rng.choice([0, 1, 2, 4, 7]))]
        conversations[k * 30_000] = [("user", "hello")] * (k % 3 > 0 and len(said) > 0) + said
    rows = [(c, None if k == 0 else k, r or None, t or None, "x", 1) for c, said in conversations.items() for k, (r, t) in enumerate(said)]
    rows.append((None, 0, "user", "lost", "x", 1))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    found = [tuple(r) for r in prefix_trie(turns, ids, least_shard, queue_entries).collect()]
    expected = plain_trie(conversations)
    assert len(found) == len(expected) and set(found) == expected


def test_no_conversations_and_repeated_turns(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(5, 1, "user", "same", "", 0)] * 2 + [(6, 1, "user", "long " * 50_000, "", 0)], SCHEMA)
    assert {tuple(r) for r in prefix_trie(twice).collect()} == plain_trie({5: [("user", "same")] * 2, 6: [("user", "long " * 50_000)]})


def test_queue_returns_sums_in_key_order():
    rng, queue, sent = random.Random(1), TotalsQueue(5), {}
    for level in range(-20, 0):
        for key in range(6):
            taken = queue.take((level, (key, 0)))
            assert taken == sent.pop((level, (key, 0)), (0, 0, 0))
            for _ in range(rng.randrange(4)):
                target = (level + 1, (rng.randrange(6), 0))
                queue.push(target, (1, key, level))
                sent[target] = tuple(a + b for a, b in zip(sent.get(target, (0, 0, 0)), (1, key, level)))
    assert queue.runs

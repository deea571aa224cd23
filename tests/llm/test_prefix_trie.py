import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from quarry.llm import prefix_trie
from quarry.llm.parentheses import Parentheses
from quarry.llm.prefix_trie import shared_openings_trie

DDL = "conv_id long, turn long, role string, text string"


def _nodes_by_prefix(turns: list) -> set:
    """The same rows from a dictionary of all first turns."""
    own = defaultdict(list)
    for conv_id, turn, role, text in sorted((t for t in turns if t[0] is not None),
                                            key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "")):
        own[conv_id].append((role or "", text or ""))
    built = {}
    for c in own:
        h = crc32(str(c).encode()) % 6
        built[c] = tuple(own.get(c - c % 100, [])[:h] + own[c][h:])
    members, children = defaultdict(list), defaultdict(set)
    for c, path in built.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[:d - 1]].add(path[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(built[c]) == len(node))
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), leaves[node],
             saved[node], sha256(ends(node).encode()).hexdigest()) for node, own in members.items()}


# Chat turns made up for the test.
def _turns() -> list:
    rng, said = random.Random(4), ["hello", "yes", "", None, "ñandú 👩‍👧", "tell me more", "x" * 2000]
    turns = [(c, None if k == 2 else k, ("user", "assistant", None)[k % 2 if c % 9 else 2], rng.choice(said))
             for c in list(range(0, 340)) + [900, 1201, 2 ** 40] for k in range(rng.randrange(1, 9))]
    turns += [(c, k, "user", "the same opening") for c in range(1000, 1090) for k in range(7)]  # equal conversations
    turns += [(5000, k, "user", "on and on") for k in range(300)] + [(5001 + j, k, "user", "on and on") for j in (0, 1) for k in range(299)]
    return turns + [turns[3]] * 2 + [(None, 1, "user", "lost"), (7001, 1, "user", "one turn that its family's opening replaces")]


@pytest.mark.parametrize("shard_turns", [1 << 20, 150, 1])
def test_trie_matches_a_dictionary_of_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    turns = _turns()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10000 if shard_turns > 200 else 20)
    got = list(map(tuple, shared_openings_trie(spark.createDataFrame(turns, DDL).selectExpr("*", "1 AS depth")).collect()))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(set(got)) and set(got) == _nodes_by_prefix(turns)


def test_given_conversations(spark, data_root):
    turns = spark.read.parquet(f"{data_root}/sf0.1/conversations.parquet")
    got = list(map(tuple, shared_openings_trie(turns).collect()))
    assert len(got) == len(set(got)) and set(got) == _nodes_by_prefix(list(map(tuple, turns.select("conv_id", "turn", "role", "text").collect())))


def test_no_conversations(spark):
    assert shared_openings_trie(spark.createDataFrame([], DDL)).count() == 0


def test_parentheses_close_where_a_stack_says():
    rng = np.random.default_rng(2)
    for size in (1, 5, 40, 3000):
        steps, depth = [1], 1
        while len(steps) < size or depth:
            steps.append(1 if len(steps) < size and (depth == 1 or rng.random() < 0.6) else -1)
            depth += steps[-1]
        stack, closes = [], {}
        for k, step in enumerate(steps):
            if step > 0:
                stack.append(k)
            else:
                closes[stack.pop()] = k
        tree = Parentheses(np.array(steps, np.int8))
        assert dict(zip(tree.opens.tolist(), tree.closes().tolist(), strict=True)) == closes

"""The trie of conversation openings against a plain search. All turns are made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from loanrisk.llm import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, path string, size string"


def _expected(conversations):
    """Nodes by brute force; ``conversations`` maps an id to its list of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = defaultdict(list)
    for node in members:
        for d in range(len(node) + 1):
            below[node[:d]].append(node)
    children = {n: sum(len(m) == len(n) + 1 for m in below[n]) for n in members}
    saved = {n: (len(m) - 1) * len(n[-1][1].encode()) if n else 0 for n, m in members.items()}
    rows = []
    for node, of in members.items():
        ends = ",".join(str(c) for c in sorted(of) if len(conversations[c]) == len(node))
        rows.append((
            min(of), len(node), min(members[node[:-1]]) if node else None, len(of), children[node],
            sum(children[m] == 0 for m in below[node]), sum(saved[m] for m in below[node]), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def _trie(spark, rows, block):
    sequences = conversation_trie.turn_sequences(spark.createDataFrame(rows, TURNS))
    return sorted((tuple(r) for r in conversation_trie.prefix_trie(sequences, block).collect()), key=str)


@pytest.mark.parametrize("block", [1, 7, 50_000])
def test_nodes_match_brute_force_in_blocks_of_any_size(spark, block):
    rng = random.Random(5)
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "é", "yes"])) for _ in range(rng.choice([1, 2, 3, 6]))] for c in range(70)}
    conversations |= {c: [("u", "same"), ("a", "answer")] for c in range(100, 160)}
    conversations[200] = [("u", "é")] * 400
    rows = [(c, t, role or None, text or None, "x", "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert _trie(spark, rows, block) == _expected(conversations)


def test_null_and_repeated_turns_have_a_fixed_order(spark):
    rows = [(1, 2, "a", "c", "x", "x"), (1, None, "u", "z", "x", "x"), (1, 2, "a", "b", "x", "x"), (1, 2, "a", "b", "x", "x"), (None, 1, "u", "z", "x", "x")]
    assert _trie(spark, rows, 10) == _expected({1: [("u", "z"), ("a", "b"), ("a", "b"), ("a", "c")]})


def test_conversations_without_turns_end_at_the_root(spark):
    sequences = spark.createDataFrame([(4, []), (3, []), (9, [("0" * 32, 5)])], "conv_id long, turns array<struct<digest: string, size: int>>")
    root = conversation_trie.prefix_trie(sequences).where("depth = 0").first()
    assert (root.conv_id, root.n_convs, root.n_children, root.n_leaves) == (3, 3, 1, 1)
    assert root.ends_sha256 == hashlib.sha256(b"3,4").hexdigest()
    assert conversation_trie.prefix_trie(sequences.limit(0)).count() == 0

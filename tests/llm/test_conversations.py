import hashlib
import random
from collections import defaultdict

from stockweave.llm.conversations import tree_report

SCHEMA = "conv_id long, turn int, role string, text string, node int"


def slow_tree(conversations):
    """All nodes with their figures, by walking the tree from every node."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])

    def below(node):
        return [node, *(x for child in children[node] for x in below(child))]
    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
             sum(not children[x] for x in below(node)), sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below(node) if x),
             hashlib.sha256(",".join(str(c) for c in sorted(convs) if conversations[c] == node).encode()).hexdigest())
            for node, convs in members.items()}


def test_nodes_equal_those_of_a_walk(spark):
    rng = random.Random(4)  # made-up turns
    conversations = {c: tuple((rng.choice(["user", ""]), rng.choice(["", "é", "hello"])) for _ in range(rng.choice([0, 1, 2, 2, 3, 6])))
                     for c in rng.sample(range(1000), 150)}
    rows = [(c, i, role or None, text or None, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    named = spark.createDataFrame([(c,) for c in [*conversations, *conversations]], "conv_id long")
    got = tree_report(spark.createDataFrame(rows, SCHEMA).repartition(7), named).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == slow_tree(conversations)


def test_places_may_be_null_or_repeated(spark):
    rows = [(1, 1, "a", "x", 0), (1, None, "a", "y", 0), (1, 1, "a", "x", 0), (2, 5, "a", "y", 0), (None, 1, "a", "x", 0)]  # made-up turns
    got = {tuple(r) for r in tree_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    x, y = ("a", "x"), ("a", "y")
    assert {r[:4] for r in got} == {r[:4] for r in slow_tree({1: tuple(sorted([y, x, x], key=lambda t: t != y)), 2: (y,)})}


def test_no_conversations(spark):
    assert tree_report(spark.createDataFrame([], SCHEMA)).count() == 0

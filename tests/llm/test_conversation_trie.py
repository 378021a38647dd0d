import hashlib
import random

from franchise.llm.conversation_trie import prefix_trie, trie_report


def brute(conversations):
    """Nodes and ends from plain tuples of turns."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    known = {prefix: (min(m), len(prefix)) for prefix, m in members.items()}
    children = {prefix: [p for p in members if len(p) == len(prefix) + 1 and p[:-1] == prefix] for prefix in members}

    def totals(prefix):
        below = [totals(p) for p in children[prefix]]
        own = (len(members[prefix]) - 1) * (len(prefix[-1][1].encode()) if prefix else 0)
        return sum(n for n, _ in below) or 1, own + sum(s for _, s in below)

    nodes = {known[p]: (known[p[:-1]][0] if p else None, len(members[p]), len(children[p]), *totals(p)) for p in members}
    return nodes, {conv: known[tuple(turns)] for conv, turns in conversations.items()}


def built(spark, conversations, shuffle=True):
    rows = [(conv, i if i else None, role or None, text or None, 7)
            for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    if shuffle:
        random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    nodes, ends = prefix_trie(turns, ids)
    rows = nodes.collect()
    assert len({(r.conv_id, r.depth) for r in rows}) == len(rows)
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}, {r.member: (r.conv_id, r.depth) for r in ends.collect()}


def test_equals_brute_force(spark):
    # Made-up turns of few kinds, so that many conversations begin alike.
    rng = random.Random(1)
    turn = lambda: (rng.choice(["user", "user", "assistant", ""]), rng.choice(["a", "a", "é", "", "user"]))
    conversations = {c: [turn() for _ in range(rng.randint(0, 6))] for c in range(5, 150)}
    conversations |= {c: [("user", "again")] * n for c, n in ((300, 19), (301, 19), (302, 16), (303, 17), (2, 1))}
    assert built(spark, conversations) == brute(conversations)


def test_without_turns(spark):
    assert built(spark, {}) == ({}, {})
    assert built(spark, {4: [], 3: []}) == ({(3, 0): (None, 2, 0, 1, 0)}, {3: (3, 0), 4: (3, 0)})


def test_repeated_rows_are_turns(spark):
    rows = [(1, 0, "user", "x")] * 3 + [(2, 0, "user", "x"), (None, 0, "user", "x")]
    nodes, ends = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {(r.depth, r.n_convs) for r in nodes.collect()} == {(0, 2), (1, 2), (2, 1), (3, 1)}
    assert {(r.member, r.depth) for r in ends.collect()} == {(1, 3), (2, 1)}


def test_digests_name_the_conversations_that_end(spark):
    rows = [(c, 0, "user", "x") for c in (12, 9, 100, 3)] + [(3, 1, "user", "y")]
    found = trie_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    digest = lambda ids: hashlib.sha256(ids.encode()).hexdigest()
    assert {(r.conv_id, r.depth): r.ends_sha256 for r in found.collect()} == {
        (3, 0): digest(""), (3, 1): digest("9,12,100"), (3, 2): digest("3")}

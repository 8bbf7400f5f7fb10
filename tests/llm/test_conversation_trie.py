"""The conversation trie against a plain walk over all prefixes; the conversations are made up for the test."""

import hashlib
import random

import pytest

from apptrail.llm import conversation_trie as T
from apptrail.llm.radix_tree import RadixTree, shared_length


def by_hand(conversations):
    """Expected nodes of {conv_id: [(role, text), ...]}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:len(p)] == p] for p in members}
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in children[p]) or 1
        saved[p] = sum(saved[q] for q in children[p]) + (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0)
    for p, held in members.items():
        ends = ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(p))
        yield (min(held), len(p), min(members[p[:-1]]) if p else None, len(held), len(children[p]), leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest())


def made_up(seed, n):
    rng, out = random.Random(seed), {}
    for c in range(n):
        if c % 3 == 0 and out:
            start = rng.choice(list(out.values()))
            out[c * 977] = start[:rng.randrange(len(start) + 1)]
        else:
            out[c * 977] = []
        out[c * 977] = out[c * 977] + [(rng.choice(["user", ""]), rng.choice(["a", "é", "", "hello there"])) for _ in range(rng.randrange(5))]
    return out


def frame(spark, conversations):
    rows = [(c, None, None, None) for c in conversations] + [(c, i, r or None, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")


@pytest.mark.parametrize("batch", ["3", "10000"])
def test_equals_a_walk_over_all_prefixes(spark, batch):
    conversations = made_up(4, 400)
    conversations |= {10**7 + i: [("user", "same")] * 3 for i in range(5000)} | {10**8: [("user", str(i % 7)) for i in range(3000)]}
    want = sorted(map(repr, by_hand({c: t for c, t in conversations.items() if len(t) < 100})))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = T.build_trie(frame(spark, conversations).withColumn("key", T.F.lit(1)).repartition(3)).collect()
        short = T.build_trie(frame(spark, {c: t for c, t in conversations.items() if len(t) < 100})).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert max(r.depth for r in rows) == 3000 and len({(r.conv_id, r.depth, r.n_convs) for r in rows}) == len(rows)
    assert sorted(repr(tuple(r)) for r in short) == want


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_batches_add_up(size):
    """Counts of parts sum to those of a single batch, wherever the paths are cut."""
    rng = random.Random(size)
    paths = sorted({b"".join(bytes([rng.randrange(3)]) * T.WIDTH for _ in range(rng.randrange(6))) for _ in range(200)})
    rows = {"path": paths, "sizes": [[b % 7 + 1 for b in p[::T.WIDTH]] for p in paths], "n": [1 + i % 3 for i in range(len(paths))], "conv_id": list(range(len(paths))), "ends": ["x"] * len(paths)}
    total = {}
    for i in range(0, len(paths), size):
        part = {c: v[i:i + size] for c, v in rows.items()}
        for node in T.trie_nodes(part, paths[i - 1] if i else None, paths[i + size] if i + size < len(paths) else None):
            key = (node["depth"], paths[node["conv_id"]][:node["depth"] * T.WIDTH])
            total[key] = [a + node[c] for a, c in zip(total.get(key, [0] * 4), ("n_convs", "n_children", "n_leaves", "saved_tokens"))]
    whole = {(n["depth"], paths[n["conv_id"]][:n["depth"] * T.WIDTH]): [n[c] for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")] for n in T.trie_nodes(rows, None, None)}
    assert total == whole


def test_radix_tree_keeps_strings_in_order():
    rng = random.Random(2)
    strings = list({bytes(rng.randrange(256) for _ in range(rng.randrange(4))) for _ in range(3000)} | {b"long" + bytes([i]) for i in range(30)})
    tree = RadixTree(strings)
    kinds = {type(n.children).__name__ for n in tree.bottom_up()}
    held = [n.held for n in tree.bottom_up() if n.held >= 0]
    assert kinds == {"Sorted", "Indexed", "Direct"} and sorted(held) == list(range(len(strings)))
    firsts = [strings[n.held] for n in tree.bottom_up() if n.held >= 0 and not list(n.children)]
    assert firsts == sorted(firsts)
    assert shared_length(b"abcd", b"abxy") == 2 and shared_length(b"", b"a") == 0


def test_empty_table(spark):
    assert T.build_trie(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0

import random
import re

import numpy as np
import pytest

from apptrail.llm import jaccard_join as jj


def brute_force(rows, words, percent):
    sets = []
    for _, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return {i: (len(s), min(rows[j][0] for j in range(len(rows)) if root[j] == root[k])) for k, ((i, _), s) in enumerate(zip(rows, sets, strict=True))}


@pytest.mark.parametrize("words, percent, group", [(3, 90, 256), (3, 90, 7), (5, 80, 256)])
def test_classes_equal_brute_force(spark, monkeypatch, words, percent, group):
    rng = random.Random(words)
    some = lambda n: rng.choices(["the", "of", "and", "É", "onion", "Thursday", "x."] + [str(i) for i in range(40)], k=n)
    line = some(12)
    texts = [None, "", " \n", "one", "One", "one two", "one two three"]
    # Texts made up for the test: chains of near copies, a line that most share, exact copies.
    for n in (8, 12, 30, 60, 200):
        base = some(n)
        for _ in range(14):
            base = list(base)
            for _ in range(rng.randrange(3)):
                base[rng.randrange(len(base))] = rng.choice(some(3))
            texts.append(rng.choice([" ", "\n"]).join(base))
        texts += [" ".join([*line, *some(n)]), texts[-1]]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    monkeypatch.setattr(jj, "GROUP", group)
    monkeypatch.setattr(jj, "FREQUENT", 9)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, print string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jj.link_similar(docs, words, percent).collect()}
    assert got == brute_force(rows, words, percent)


def test_derived_overlaps_find_all_links():
    rng = np.random.default_rng(3)
    base = np.arange(60, dtype=np.uint64)
    sets = [np.unique(np.where(rng.random(60) < 0.03, rng.integers(0, 90, 60), base).astype(np.uint64)) for _ in range(40)]
    root = list(range(40))
    for i, j in jj.linked_pairs(sets, 90):
        root = [root[i] if r == root[j] else r for r in root]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            both = len(np.intersect1d(a, b))
            assert root[i] == root[j] or 100 * both < 90 * (len(a) + len(b) - both)


def test_rows_that_repeat_a_doc_id_count_by_their_text(spark):
    # Texts made up for the test: two unlike ones share number 1, and each has a near copy.
    a, b = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    rows = [(1, a), (1, b), (1, a), (2, a + " more"), (3, b + " more"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted((r.doc_id, r.component_id) for r in jj.link_similar(docs).collect()) == [(1, 1)] * 3 + [(2, 1), (3, 1), (4, 4), (4, 4)]
    kept = [tuple(r) for r in jj.without_similar(docs).collect()]
    assert sorted(kept, key=str) == [(1, a), (1, b), (4, None), (4, None)]


def test_no_rows(spark):
    assert jj.link_similar(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0

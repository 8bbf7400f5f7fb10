import hashlib
import random
import re

from apptrail.llm import benchmark_search as bs


def brute_force(text, items, window=10):
    def words(t):
        t = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t)

    doc, hit, names = words(text), set(), set()
    for name, item in items:
        own = words(item)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(doc) - size + 1):
                if doc[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    names.add(str(name))
    joined = ",".join(sorted(names))
    return len(doc), len(hit), len(names), hashlib.sha256(joined.encode()).hexdigest(), bool(hit)


def made_up_tables():
    """Texts made up for the test from few words, so that items and parts of them recur."""
    rng = random.Random(5)
    some = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choice(["the", "of", "Été", "x1", "and", "A", "straße", "on"]) for _ in range(n))
    items = [(i, some(rng.choice([1, 3, 9, 10, 11, 40]) + 2 * (i % 2))) for i in range(12)] + [(50, None), (51, " .,; "), (52, ""), (3, "on on")]
    docs = [None, "", "...", "the"] + [some(rng.randrange(60)) for _ in range(60)]
    docs += [some(15) + "; " + (items[i][1] or "").upper() + "! " + some(15) for i in range(12)] + [some(9000) + " " + items[11][1]]
    return [*docs, docs[-2], docs[-2]], items


def test_hits_equal_brute_force(spark, monkeypatch):
    docs, items = made_up_tables()
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")
    listed = spark.createDataFrame(items, "item_id int, text string")
    for size in (bs.BLOCK_BYTES, 400):
        monkeypatch.setattr(bs, "BLOCK_BYTES", size)
        got = {r.doc_id: tuple(r)[1:] for r in bs.contamination_report(frame, listed).collect()}
        assert got == {i: brute_force(t, items) for i, t in enumerate(docs)}


def test_clean_documents_stay_whole(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, "a " + item, "x"), (2, item[:40], "y"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, passages string")
    items = spark.createDataFrame([("q", item)], "item_id string, text string")
    assert sorted(map(tuple, bs.without_passages(docs, items).collect())) == rows[1:]
    assert bs.without_passages(docs, items.limit(0)).count() == 3
    assert bs.without_passages(docs.limit(0), items).count() == 0

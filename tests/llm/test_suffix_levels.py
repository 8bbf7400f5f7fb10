import hashlib
import random
from collections import Counter

from apptrail.llm.suffix_levels import remove_recurring


def brute_force(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest(), kept))
    return out


def test_removed_bytes_equal_brute_force(spark):
    rng = random.Random(6)
    some = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [some(n) for n in (25, 40, 60, 90, 200)]
    # Texts made up for the test: shared passages of many lengths, near copies, periods, copies, odd rows.
    texts = [None, "", "a", "a" * 150, "ab" * 60, some(3000)]
    texts += [some(rng.randrange(80)) + "".join(rng.choice(passages) + some(rng.randrange(30)) for _ in range(rng.randrange(4))) for _ in range(60)]
    for _ in range(25):
        t = list(passages[4] + passages[3])
        for _ in range(rng.randrange(4)):
            t[rng.randrange(len(t))] = "X"
        texts.append("".join(t))
    texts += [texts[5][700:760] + "Q", texts[10], some(30)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_bytes int")
    got = {r.doc_id: r for r in remove_recurring(docs, length=40, seed=20, with_text=True).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(brute_force(texts, 40)):
        assert (*tuple(got[i])[1:5], bytes(got[i].kept)) == want, i


def test_repeated_rows_and_no_rows(spark):
    text = "".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "short"), (2, None)], "doc_id int, text string")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans) for r in remove_recurring(docs).collect())
    assert got == [(1, 5, 0, 0), (1, 490, 490, 1), (1, 490, 490, 1), (2, 0, 0, 0)]
    assert remove_recurring(docs.limit(0)).count() == 0

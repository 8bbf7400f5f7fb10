import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from apptrail.llm import entropy_model as em


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


def test_counts_and_base_score_equal_brute_force(spark):
    rng = random.Random(8)
    pairs = {"tick": "tock", "ping": "pong", "left": "right"}
    # Texts made up for the test: each first word of a pair is always followed by its second.
    texts = [" ".join(f"{a} {pairs[a]}" for a in rng.choices(list(pairs), k=rng.randrange(1, 60))) for _ in range(120)]
    texts += [None, "", " ", "Tick É x\x0by unseen" + str(rng.random()), "tick " * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, score int")
    got = {r.doc_id: r for r in em.score_texts(docs, F.col("doc_id") % 4 != 3, rounds=2).collect()}
    assert len(got) == len(texts)
    counts = Counter(w for i, t in enumerate(texts) if i % 4 != 3 for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        words, r = tokens(t), got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 4 == 3, len(words), sum(counts[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0
    held_out = [got[i] for i in range(3, 120, 4)]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    row = em.score_texts(docs, F.lit(False)).first()
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (True, 3, 0, 0, 0.0)
    assert em.score_texts(docs.limit(0), F.lit(True)).count() == 0


def invented_languages(rng, n):
    """Texts made up for the test, each in one of two invented languages whose words share no syllables."""
    syllables = [["ka", "to", "mi", "ru"], ["bel", "gor", "vun", "dax"]]
    return [" ".join("".join(rng.choices(syllables[i % 2], k=rng.randrange(1, 6))) for _ in range(60)) for i in range(n)]


def test_context_tells_words_apart_within_their_class(spark):
    texts = invented_languages(random.Random(3), 400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = em.score_texts(docs, F.col("doc_id") % 8 < 6, rounds=6).where("held_out").selectExpr("sum(score - base_score) / sum(n_tokens) gain").first()
    # Knowing the language would gain log10(2) for every token; a few thousand tokens teach over half of that.
    assert got.gain > math.log10(2) / 2


def test_chances_of_all_tokens_add_up_to_one(spark):
    texts = invented_languages(random.Random(4), 200)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    model = em.fit_counts(em.token_counts(docs))
    model.weights = em.train_round(docs, model)
    counts = Counter(w for t in texts for w in tokens(t))
    for context in ("kato", "belgor", "unseen"):
        # Each text holds the context and one word that may follow; the last one ends after the context.
        follow = [w for w in counts if w] + [""]
        data = [f"{context} {w}".encode() for w in follow]
        t = em.Tokens.of(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
        second = np.flatnonzero(np.diff(t.text, prepend=-1)) + 1
        chance = 10 ** model.rest(t)[second] * [counts[w or None] + 1 for w in follow]
        # Every group keeps a little for tokens never seen.
        assert 0.95 < chance.sum() < 1.0001


def test_buckets_follow_the_distinct_tokens(spark):
    counts = spark.range(40 * em.LEAST_BUCKETS).selectExpr("id * 7919 token", "1L n", "id % 500 kind")
    assert len(em.fit_counts(counts).weights) == 2 * em.LEAST_BUCKETS
    assert len(em.fit_counts(counts.limit(10)).weights) == em.LEAST_BUCKETS

import random

import numpy as np
from pyspark.sql import functions as F

from apptrail.llm import language_network as ln


def made_up(rng, letters, n):
    """Words made up for the test from a language's own letters."""
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(n))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, ["aeiou", "bcdfg"][i % 2], rng.randrange(3, 80)), ["xx", "yy"][i % 2]) for i in range(160)]
    rows += [(1000, None, "xx"), (1001, "", "yy"), (1002, "12 !?", "xx"), (1003, "aei", None), (1004, "bcd" * 20_000, None), (1004, "bcd" * 20_000, None)]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id int, text string, lang string, language string")
    network = ln.train_network(docs, F.col("doc_id") % 2 + F.col("doc_id") % 3 != 1, per_language=40)
    got = ln.identify_language(docs, network, keep=["doc_id"]).select("doc_id", "language.*").collect()
    assert len(got) == len(rows)
    answers = {r.doc_id: r for r in got}
    assert np.mean([answers[i].lang == lang for i, _, lang in rows[:160]]) > 0.95
    assert all(answers[i].lang == "und" and answers[i].score == 0 for i in (1000, 1001, 1002))
    assert answers[1003].lang == "xx" and answers[1004].lang == "yy" and 0.5 < answers[1004].score <= 1
    nothing = ln.train_network(docs.limit(0), F.lit(True))
    assert {r.language.lang for r in ln.identify_language(docs, nothing, keep=["doc_id"]).collect()} == {"und"}


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    network = ln.LanguageNetwork(["a", "b", "c"])
    network.w = {k: v.astype(np.float64) for k, v in network.w.items()}
    steps, labels = rng.integers(0, 256, (5, 6)).astype(np.uint8), rng.integers(0, 3, 6)
    _, grads = network.gradients(steps, labels)
    for name, w in network.w.items():
        at = (int(steps[2, 3]), 4) if name.startswith("in") else tuple(rng.integers(0, s) for s in w.shape)
        losses = []
        for move in (1e-3, -2e-3):
            w[at] += move
            losses.append(network.gradients(steps, labels)[0])
        w[at] += 1e-3
        assert abs((losses[0] - losses[1]) / 2e-3 - grads[name][at]) < 1e-5, name

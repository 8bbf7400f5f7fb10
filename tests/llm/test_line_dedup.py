import random
import re

import pytest

from apptrail.llm import line_dedup
from apptrail.llm.line_dedup import without_repeated_lines


def brute_force(rows):
    seen, out = [], {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        kept, n, removed = [], 0, 0
        for line in text.split("\n") if text is not None else []:
            words = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            again = bool(words) and any(10 * len(words & s) >= 8 * len(words | s) for s in seen)
            n, removed = n + bool(words), removed + again
            if words:
                seen.append(words)
            if not again:
                kept.append(line)
        out[i] = (None if text is None else "\n".join(kept), n, removed)
    return out


@pytest.mark.parametrize("few", [1, 6, 1000])
def test_lines_equal_brute_force(spark, monkeypatch, few):
    monkeypatch.setattr(line_dedup, "FEW", few)
    rng = random.Random(9)
    some = lambda n: rng.choices(["the", "of", "and", "É"] + [f"w{i}" for i in range(60)], k=n)
    families = [some(n) for n in (1, 2, 4, 5, 9, 20, 40)]
    # Texts made up for the test: lines near to a few originals and to each other, blank lines, odd rows.
    def line():
        words = list(rng.choice(families))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(some(1))
        return rng.choice([" ", "\t "]).join(words if rng.random() < 0.8 else some(rng.randrange(12)))
    rows = [(i, "\n".join(line() for _ in range(rng.randrange(1, 9)))) for i in range(70)]
    rows += [(100, None), (101, ""), (102, "\n \n"), (103, rows[5][1]), (-5, rows[5][1]), (104, "a\n" * 3000)]
    docs = spark.createDataFrame([(i, 3, t) for i, t in rows], "doc_id bigint, n_lines int, text string")
    got = without_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_removed"]
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == brute_force(rows)
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_one_changed_word_does_not_hide_a_copy(spark):
    # Lines made up for the test.
    words = [f"word{i}" for i in range(12)]
    copy = [*words[:6], "other", *words[7:]]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy) + "\nanother line")], "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in without_repeated_lines(docs).collect()}
    assert got == {1: (" ".join(words), 0), 2: ("another line", 1)}


def test_work_on_a_template_grows_with_its_lines(spark, monkeypatch):
    """Lines made up from a few variants of a template: pairs compared stay a small multiple of the lines."""
    compared, similar = {}, line_dedup._similar

    def counted(pairs, docs):
        compared[n] = compared.get(n, 0) + pairs.count()
        return similar(pairs, docs)

    monkeypatch.setattr(line_dedup, "_similar", counted)
    monkeypatch.setattr(line_dedup, "FEW", 32)
    rng = random.Random(4)
    for n in (1000, 2000):
        line = lambda: " ".join([f"t{i}" for i in range(10)] + [rng.choice("abcd") * 3 + str(i) for i in range(3)] + [f"x{rng.randrange(10**6)}"])
        docs = spark.createDataFrame([(i, "\n".join(line() for _ in range(20))) for i in range(n // 20)], "doc_id bigint, text string")
        assert without_repeated_lines(docs).selectExpr("sum(n_removed)").first()[0] > n * 0.8
    assert compared[2000] < 3 * compared[1000] and compared[2000] < 40 * 2000


def test_near_copies_are_not_all_paired(spark, monkeypatch):
    pairs, candidates = [], line_dedup._candidates

    def counted(later, earlier):
        found = candidates(later, earlier)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(line_dedup, "_candidates", counted)
    # Lines made up for the test: one with many near copies, each of which differs in its last word.
    rows = [(i, " ".join([f"w{k}" for k in range(30)] + [f"x{i % 200}y"])) for i in range(400)]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert got.selectExpr("sum(n_removed)").first()[0] == 399
    assert sum(pairs) < 400

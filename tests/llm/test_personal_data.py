"""Personal data: patterns against plain regular expressions, message passing against all labellings.

All names, numbers and tokens are made up for the test.
"""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from apptrail.llm import personal_data as P

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == P.IP and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == P.CARD:
                total = sum(int(d) if i % 2 == 0 else (2 * int(d) - 9 if int(d) > 4 else 2 * int(d)) for i, d in enumerate(reversed(digits)))
                if not 13 <= len(digits) <= 19 or total % 10:
                    continue
            if kind == P.PHONE and not 9 <= len(digits) <= 15:
                continue
            yield kind, *m.span()


@pytest.mark.parametrize("seed", range(4))
def test_patterns_equal_plain_ones(seed):
    rng = random.Random(seed)
    bits = ["@", ".", "+", "-", " ", "(", ")", "1", "25", "7", "300", "a", "é", "x.y", "a@b.c", "10.0.0.1", "+1 (555) 010-9999", "4111111111111111", "\n", "٣"]
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randrange(25)))
        assert P.pattern_spans(text) == list(plain_spans(text)), text


def test_long_texts_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "@" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "+1" * 100_000):
        P.pattern_spans(text)
        assert len(list(P._WORD.finditer(text))) <= 1


def test_messages_give_exact_chances_without_loops():
    rng = np.random.default_rng(1)
    scores, bonds = rng.normal(size=(4, P.LABELS)), rng.normal(size=(3, P.LABELS, P.LABELS))
    tied = np.array([[0, 0, 1], [1, 1, 2], [2, 1, 3]])
    want = np.zeros_like(scores)
    for labels in itertools.product(range(P.LABELS), repeat=4):
        weight = np.exp(sum(scores[i, y] for i, y in enumerate(labels)) + sum(bonds[k, labels[a], labels[b]] for k, a, b in tied))
        want[range(4), labels] += weight
    assert np.allclose(P.label_words(scores, tied, bonds), want / want.sum(axis=1, keepdims=True), atol=5e-3)


@pytest.fixture(scope="module")
def corpus():
    rng, words = random.Random(8), "some words of a plain text about version 3.0 and 12 more".split()
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    filler = lambda: " ".join(rng.choices(words, k=rng.randrange(3, 12)))
    found = lambda: rng.choice([f"u{rng.randrange(99)}@mail.test", f"10.{rng.randrange(255)}.0.7", "4111111111111111", f"+1 (555) 01{rng.randrange(10)}-4477", f'token = "{secret()}"'])
    return [f"{filler()} {found()} {filler()} {rng.choice(['1234567890123456', found()])} {filler()}" for _ in range(400)]


def test_field_finds_what_patterns_miss(corpus):
    field = P.learn_field(corpus)
    more = lambda text: {(P.KINDS[k], text[a:b]) for k, a, b in P.added_spans(text, P.pattern_spans(text), field)}
    secret = "0f3c" * 10
    assert more(f'we set key = "{secret}" here and later {secret} alone') == {("secret", secret)}
    assert more("call +1 (555) 010-4477 10.0.0.8 now") == {("phone", "+1 (555) 010-4477")}
    assert more("version 3.0 of 12 plain words, number 1234567890123456 and 7") == set()


def test_whole_table(spark, corpus):
    texts = [None, "", "no digits", "é a@b.co, +1 555 010 9999", "é a@b.co, +1 555 010 9999", *corpus[:50]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 as spans", "2 as n_ip")
    got = {r.doc_id: r for r in P.find_personal_data(rows).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        base = list(plain_spans(text or ""))
        line = P.written(base)
        assert got[i].base_sha256 == hashlib.sha256(line.encode()).hexdigest()
        assert [got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone] == [sum(k == kind for k, _, _ in base) for kind in range(4)]
        assert set(filter(None, line.split(","))) <= set(got[i].spans.split(","))
    assert got[3].spans == "email:2:8,phone:10:25" and got[0].spans == ""


def test_nothing_to_learn(spark):
    for rows in ([], [(1, "abc"), (None, None)]):
        out = P.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
        assert [r.spans for r in out] == [""] * len(rows)

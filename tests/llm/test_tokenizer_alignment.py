"""Token alignment against a plain walk over byte offsets with the public libraries."""

import hashlib
import json
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
import sentencepiece
from tokenizers import Tokenizer

from apptrail.llm import tokenizer_alignment as T

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def by_hand(texts):
    """Groups of each text and the expected row, one token end at a time."""
    with open(FILES[0], encoding="utf-8") as f:
        spec = json.load(f) | {"added_tokens": []}
    first, second = Tokenizer.from_str(json.dumps(spec)), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    table = T.Tokenizers(*FILES)
    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelt = [b"".join(bytes_[i] for i in ids) for bytes_, ids in ((table.first_bytes, a), (table.second_bytes, b))]
        groups, ga, gb, i, j, x, y = [], [], [], 0, 0, 0, 0
        while text and spelt == [(" " + text).encode()] * 2 and (i < len(a) or j < len(b)):
            if x <= y:
                ga.append(a[i]); x += len(table.first_bytes[a[i]]); i += 1
            else:
                gb.append(b[j]); y += len(table.second_bytes[b[j]]); j += 1
            if x == y:
                groups.append((ga, gb)); ga, gb = [], []
        found.append(groups)
    links = [Counter((a, b) for ga, gb in groups for a in ga for b in gb) for groups in found]
    texts_with = Counter(pair for one in links for pair in one)
    most = defaultdict(int)
    for (a, _), n in texts_with.items():
        most[a] = max(most[a], n)
    for groups, one in zip(found, links):
        line = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(one.values()),
               sum(n for p, n in one.items() if texts_with[p] == most[p[0]]), sum(n * texts_with[p] for p, n in one.items()),
               hashlib.sha256(line.encode()).hexdigest() if line else "", line)


ODD = [None, "", " ", "\n\n", "a", "Hello world", "Hello world", "  two  blanks ", "x<|endoftext|>y </s> <s>", "a▁b", "123456789 0123", "naïve Ünïcode 漢字漢字 🙂🙂", "tab\tand\r\nline",
       "\x00\x01", "é", "ﬁ", "=" * 300 + "-" * 77, " " * 500, "don't we'll " * 9, "ab " * 40_000, "abcdefgh" * 9_000, "漢" * 500]


@pytest.mark.parametrize("piece", [1, 3, 64])
def test_merge_pieces_equal_one_merge(piece):
    rng = np.random.default_rng(piece)
    for n, m in ((1, 1), (1, 200), (300, 40), (129, 128)):
        a, b = (np.sort(rng.choice(400, size, replace=False)) for size in (n, m))
        want = sorted([(x, 0) for x in a] + [(x, 1) for x in b])
        assert T.merge_order(a, b, piece).tolist() == [side == 0 for _, side in want]


def test_equals_a_walk_by_hand(spark, sf0001, monkeypatch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    texts = ODD + [r.text for r in docs[:60]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 as slice", "2 as n_a").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in T.align_tokenizers(frame, *FILES, with_groups=True).collect()}
    assert got == dict(enumerate(by_hand([t or "" for t in texts])))


def test_wide_groups_equal_narrow_ones(monkeypatch):
    both = T.Tokenizers(*FILES)
    texts = [t for t in ODD if t]
    plain = T.align_texts(both, texts, True)
    monkeypatch.setattr(T, "WIDE", 1)
    wide = T.align_texts(both, texts, True)
    assert all(np.array_equal(plain[k], wide[k]) for k in plain)


def test_empty_table(spark):
    assert T.align_tokenizers(spark.createDataFrame([], "doc_id bigint, text string"), *FILES).count() == 0


def test_more_slices_take_more_tasks_not_larger_ones(spark):
    # Each text is a slice of its own.
    docs = spark.range(60, numPartitions=60).selectExpr("id as doc_id", "concat('some words ', id) as text")
    found = T.align_tokenizers(docs, *FILES).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in found) == 60 and max(r["count"] for r in found) <= 20

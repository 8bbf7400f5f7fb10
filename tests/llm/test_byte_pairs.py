import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from apptrail.llm.byte_pairs import encode_texts, merge_symbols

# Texts made up for the test: clashing cases, special strings, odd white space and scripts.
TEXTS = [None, "", " ", "The cat, don't 'S 'LL they're", "ΑΣ Σ İI ǅ é", "\x1c a\x85b\xa0c\x1fd", "a<|endoftext|>B<|startoftext|>",
         "<|ENDOFTEXT|>", "12 ½ 漢字 🙂🙂", "a" * 30_000, "same text", "same text", "x\x00y ﻿z\n\n"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_text_equal_the_library(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_tokens int")
    got = {r.doc_id: r for r in encode_texts(docs, vocabulary, with_output=True).collect()}
    assert len(got) == len(TEXTS)
    for i, t in enumerate(TEXTS):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].n_tokens == len(ids)
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(got[i].decoded.encode()).hexdigest()


def test_empty_table(spark, vocabulary):
    assert encode_texts(spark.createDataFrame([], "doc_id bigint, text string"), vocabulary).count() == 0


def test_stale_entries_are_skipped():
    merges = {(1, 2): (0, 10), (2, 3): (1, 11), (10, 3): (2, 12)}
    assert merge_symbols([1, 2, 3, 1], merges) == [12, 1]
    assert merge_symbols([2, 3, 2, 3], merges) == [11, 11]

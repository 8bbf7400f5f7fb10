import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from apptrail.llm import token_transducer as tt

# Texts made up for the test: contractions, white-space runs, special strings, odd scripts.
TEXTS = [None, "", " ", "   ", "he's 's ''s 're'll'x'r 'v'e 'l l", "  a\n\n b \t\t'd\n'd", "x<|endoftext|>'s<|endoftext|><|endoftext|> ",
         "12½ 漢字 🙂 é\x1c\x85\xa0y", "a" * 30_000, "thonre thonre", "thonre thonre", " " * 5_000 + "z"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_library(spark, path):
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_bytes string")
    got = {r.doc_id: r for r in tt.count_tokens(docs, path, limit=20).collect()}
    for i, t in enumerate(TEXTS):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((t or "").encode()), n, n > 20), t
    assert tt.count_tokens(docs.limit(0), path).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("'strevlmdx1  \n\té.,!漢"), max_size=200), max_size=4))
def test_any_text_counts_as_the_library_does(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    counted = tt.token_counter(path).count_texts(texts) if texts else np.zeros(0)
    assert counted.tolist() == [len(x.ids) for x in library.encode_batch(texts, add_special_tokens=False)]


def test_prefix_scan_equals_stepwise_composition():
    rng = random.Random(1)
    maps = np.array([[rng.randrange(tt.N_STATES) for _ in range(tt.N_STATES)] for _ in range(37)], np.uint8)
    state = list(range(tt.N_STATES))
    for composed, one in zip(tt.compose_prefixes(maps), maps, strict=True):
        state = [one[s] for s in state]
        assert composed.tolist() == state

"""Byte-pair merging by a priority queue over a doubly linked symbol list, and decoding.

A word starts as a linked list of symbols. All mergeable neighbour pairs sit in
a heap by merge rank, then position. Popping a pair merges it, relinks its
neighbours and pushes the two new pairs; entries whose symbols have changed
since they were pushed are skipped when they surface. A word of n symbols takes
O(n log n), so one very long word does no harm.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from apptrail.llm.shipping import map_batches

CACHED_WORDS = 500_000
CACHED_LENGTH = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    out = [""] * 256
    for b in plain:
        out[b] = chr(b)
    for i, b in enumerate(b for b in range(256) if not out[b]):
        out[b] = chr(256 + i)
    return out


def merge_symbols(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply the merges of lowest rank first, leftmost first, until none fits."""
    n = len(symbols)
    if n < 2:
        return symbols
    ids = list(symbols)
    after = list(range(1, n)) + [-1]
    before = list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        found = merges.get((ids[i], ids[i + 1]))
        if found:
            heap.append((found[0], i, ids[i], ids[i + 1], found[1]))
    heapq.heapify(heap)
    while heap:
        _, i, left, right, merged = heapq.heappop(heap)
        j = after[i]
        if ids[i] != left or j < 0 or ids[j] != right:
            continue
        ids[i], ids[j] = merged, -1
        k = after[i] = after[j]
        if k >= 0:
            before[k] = i
            found = merges.get((merged, ids[k]))
            if found:
                heapq.heappush(heap, (found[0], i, merged, ids[k], found[1]))
        h = before[i]
        if h >= 0:
            found = merges.get((ids[h], merged))
            if found:
                heapq.heappush(heap, (found[0], h, ids[h], merged, found[1]))
    return [x for x in ids if x >= 0]


class WordEncoder(dict):
    """Maps text without white space to the packed ids of its tokens.

    Recent entries are remembered up to a bound; merges never cross white space.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        symbols = byte_symbols()
        self.inner = [vocab.get(s) for s in symbols]
        self.last = [vocab.get(s + suffix) for s in symbols]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {s: np.uint32(i).tobytes() for s, i in special.items()}
        self.strings = [""] * (max([*vocab.values(), *special.values()]) + 1)
        for s, i in [*vocab.items(), *special.items()]:
            self.strings[i] = s
        self.special_pattern = regex.compile("|".join(regex.escape(s) for s in sorted(special, key=len, reverse=True)))
        self.word_pattern = regex.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

    def __missing__(self, word: str) -> bytes:
        words = self.word_pattern.findall(word)
        if len(words) == 1 and words[0] == word:
            raw = word.encode("utf-8")
            ids = [self.inner[b] for b in raw[:-1]]
            ids.append(self.last[raw[-1]])
            ids = merge_symbols(ids, self.merges)
            packed = struct.pack(f"<{len(ids)}I", *ids)
        else:
            packed = b"".join([self[w] for w in words])
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if "<|" not in text:
            return self._encode_plain(text)
        out, at = [], 0
        for m in self.special_pattern.finditer(text):
            out += [self._encode_plain(text[at:m.start()]), self.special[m[0]]]
            at = m.end()
        return b"".join([*out, self._encode_plain(text[at:])])

    def _encode_plain(self, text: str) -> bytes:
        if not text.isascii():
            # One character at a time: a capital sigma becomes the same letter wherever it stands.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # split() also breaks at these four control characters, which are no white space here.
        words = self.word_pattern.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """Vocabulary strings of the ids, joined by blanks as the vocabulary's own decoder does."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                 with_output: bool = False) -> DataFrame:
    """Encode every text, decode the ids again and return count and digests per row.

    `vocabulary` is the path of a word-level BPE tokenizer file that every
    executor can read. A null text counts as empty (no tokens); repeated rows
    give repeated rows. With `with_output` the ids and the decoded text come too.
    """
    kind = docs.schema[key].dataType.simpleString()
    extra = ", ids array<bigint>, decoded string" if with_output else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                counts, id_sums, text_sums, all_ids, all_texts = [], [], [], [], []
                for value in part.column(1):
                    ids = encoder.encode(value.as_py() or "")
                    decoded = encoder.decode(ids)
                    counts.append(len(ids) // 4)
                    id_sums.append(hashlib.sha256(ids).hexdigest())
                    text_sums.append(hashlib.sha256(decoded.encode("utf-8")).hexdigest())
                    if with_output:
                        all_ids.append(np.frombuffer(ids, dtype="<u4").astype(np.int64))
                        all_texts.append(decoded)
                columns = [part.column(0), pa.array(counts, pa.int64()), pa.array(id_sums, pa.string()),
                           pa.array(text_sums, pa.string())]
                names = [key, "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_output:
                    columns += [pa.array(all_ids, pa.list_(pa.int64())), pa.array(all_texts, pa.string())]
                    names += ["ids", "decoded"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return map_batches(
        docs.select(key, text), run, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string{extra}")

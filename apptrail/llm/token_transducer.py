"""Token counts by deterministic transducers compiled from a byte-level BPE vocabulary.

Two transducers run in cascade, and both only ever look at one state and one
input symbol:

1. The word splitter reads character classes and marks where words begin. A
   text is cut into equal chunks; all chunks advance in step, each from every
   possible state at once. The resulting state maps (start state -> end state)
   are composed by a parallel prefix scan, which gives the true start state of
   every chunk, and one more pass in step reads off the word starts.
2. The word transducer reads the bytes of a word. Each transition is annotated
   with the number of tokens that it adds to the encoding of the bytes read so
   far (merging can make it zero or negative), so the sum along a word is its
   token count. Transitions are compiled when first needed, into a hash table
   of bounded size that every task of a worker shares.
"""

from __future__ import annotations

import functools
import json
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from apptrail.llm.byte_pairs import byte_symbols, merge_symbols
from apptrail.llm.shipping import map_batches
from apptrail.llm.text_batches import StringHashes, mix, text_slices

CHUNK = 64
TABLE_BITS = 21
MOST_TRANSITIONS = 600_000

# Character classes of the word splitter.
LETTER, NUMBER, OTHER, BLANK, SPACE, QUOTE, STMD, RV, L, E = range(10)
# Its states: the kind of word that the last character belongs to.
IN_LETTERS, IN_NUMBERS, IN_OTHER, ONE_BLANK, MORE_BLANK, ONE_SPACE, MORE_SPACE, QUOTED, QUOTED_RV, QUOTED_L, ENDED = range(11)
N_STATES, N_CLASSES = 11, 10


def splitter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Next state and word starts for each state and class.

    Starts are two bits: 1 if a word starts at the character just read, 2 if
    one starts at the character before it. White space belongs together except
    its last character, which leads the next word if it is a blank; an
    apostrophe takes s, t, m, d, re, ve or ll after it as one word.
    """
    fresh = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, BLANK: ONE_BLANK, SPACE: ONE_SPACE,
             QUOTE: QUOTED, STMD: IN_LETTERS, RV: IN_LETTERS, L: IN_LETTERS, E: IN_LETTERS}
    letters = {LETTER, STMD, RV, L, E}
    after = np.zeros((N_STATES, N_CLASSES), np.uint8)
    starts = np.zeros((N_STATES, N_CLASSES), np.uint8)
    for state in range(N_STATES):
        for c in range(N_CLASSES):
            to, mark = fresh[c], 1
            if state == IN_LETTERS and c in letters or state == IN_NUMBERS and c == NUMBER:
                mark = 0
            elif state == IN_OTHER and c in (OTHER, QUOTE):
                to, mark = IN_OTHER, 0
            elif state in (ONE_BLANK, MORE_BLANK, ONE_SPACE, MORE_SPACE):
                if c in (BLANK, SPACE):
                    to, mark = (MORE_BLANK if c == BLANK else MORE_SPACE), 0
                elif state in (ONE_BLANK, MORE_BLANK):
                    to, mark = (IN_OTHER if c == QUOTE else to), (2 if state == MORE_BLANK else 0)
                else:
                    mark = 3 if state == MORE_SPACE else 1
            elif state == QUOTED:
                if c in (STMD, RV, L):
                    to, mark = {STMD: ENDED, RV: QUOTED_RV, L: QUOTED_L}[c], 0
                elif c in (OTHER, QUOTE):
                    to, mark = IN_OTHER, 0
            elif state in (QUOTED_RV, QUOTED_L):
                if c == (E if state == QUOTED_RV else L):
                    to, mark = ENDED, 0
                else:
                    mark = 2 if c in letters else 3
            after[state, c], starts[state, c] = to, mark
    return after, starts


@functools.lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point."""
    out = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE)):
        for m in regex.finditer(pattern, every):
            first, last = ord(m[0][0]), ord(m[0][-1])
            out[first:last + 1] = kind
    for chars, kind in ((" ", BLANK), ("'", QUOTE), ("stmd", STMD), ("rv", RV), ("l", L), ("e", E)):
        out[[ord(c) for c in chars]] = kind
    return out


def compose_prefixes(maps: np.ndarray) -> np.ndarray:
    """State maps of all prefixes of a sequence of chunks, by doubling spans."""
    maps, span = maps.copy(), 1
    while span < len(maps):
        maps[span:] = np.take_along_axis(maps[span:], maps[:-span].astype(np.intp), axis=1)
        span *= 2
    return maps


def word_starts(classes: np.ndarray) -> np.ndarray:
    """Where words start in a sequence of character classes; a line end is put between texts."""
    after, starts = splitter_tables()
    after, starts = after.ravel(), starts.ravel()
    n = len(classes)
    n_chunks = -(-n // CHUNK)
    steps = np.full((CHUNK, n_chunks), SPACE, np.uint8)
    padded = np.full(n_chunks * CHUNK, SPACE, np.uint8)
    padded[:n] = classes
    steps[:] = padded.reshape(n_chunks, CHUNK).T
    state = np.repeat(np.arange(N_STATES, dtype=np.uint8)[:, None], n_chunks, axis=1)
    for step in steps:
        state = after[state * np.uint8(N_CLASSES) + step]
    ends = compose_prefixes(np.ascontiguousarray(state.T))
    current = np.concatenate([[np.uint8(ENDED)], ends[:-1, ENDED]])
    marks = np.empty((CHUNK, n_chunks), np.uint8)
    for i, step in enumerate(steps):
        at = current * np.uint8(N_CLASSES) + step
        marks[i] = starts[at]
        current = after[at]
    marks = marks.T.ravel()
    found = (marks[:n] & 1).astype(bool)
    found[:-1] |= (marks[1:n] & 2).astype(bool)
    return found


def _packed(node: int, last: int, tokens: int) -> int:
    return node << 40 | (last + 1) << 16 | (tokens + 0x8000)


class TokenCounter:
    """Counts the tokens of byte strings with transitions compiled on demand."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)))
        symbols = byte_symbols()
        self.byte_ids = [vocab[s] for s in symbols]
        values = {s: b for b, s in enumerate(symbols)}
        # Trie of the vocabulary: the children of a node and the token that ends there.
        self.children: list[dict[int, int]] = [{}]
        self.token = [-1]
        self.spelling = {}
        for s, i in vocab.items():
            if s in self.special:
                continue
            node, spelt = 0, [values[c] for c in s]
            self.spelling[i] = [self.byte_ids[b] for b in spelt]
            for b in spelt:
                if b not in self.children[node]:
                    self.children[node][b] = len(self.token)
                    self.children.append({})
                    self.token.append(-1)
                node = self.children[node][b]
            self.token[node] = i
        self._reset()

    def _reset(self) -> None:
        self.keys = np.full(1 << TABLE_BITS, -1, np.int64)
        self.next = np.zeros(1 << TABLE_BITS, np.int32)
        self.added = np.zeros(1 << TABLE_BITS, np.int8)
        self.filled = 0
        self.states: list[tuple[int, ...]] = [(_packed(0, -1, 0),)]
        self.numbers = {self.states[0]: 0}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether two tokens in a row are the encoding of their joint bytes."""
        if left < 0:
            return True
        known = self.pairs.get((left, right))
        if known is None:
            known = merge_symbols(self.spelling[left] + self.spelling[right], self.merges) == [left, right]
            self.pairs[left, right] = known
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """A transition: the next state and the tokens that it adds.

        A state holds, for every place where the coming token may have begun,
        the trie node of the bytes since, the token before that place and the
        tokens up to it, less the tokens up to here; each place is one packed integer.
        """
        live, token, added = [], -1, 0
        for place in self.states[state]:
            node, last, tokens = place >> 40, (place >> 16 & 0xFFFFFF) - 1, (place & 0xFFFF) - 0x8000
            child = self.children[node].get(byte)
            if child is None:
                continue
            if token < 0 and self.token[child] >= 0 and self._stays_apart(last, self.token[child]):
                token, added = self.token[child], tokens + 1
            if self.children[child]:
                live.append((child, last, tokens))
        reached = (*(_packed(node, last, tokens - added) for node, last, tokens in live), _packed(0, token, 0))
        number = self.numbers.get(reached)
        if number is None:
            number = self.numbers[reached] = len(self.states)
            self.states.append(reached)
        return number, added

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Table slots of the keys, or the free slots where they belong."""
        slot = self._slot(keys)
        wrong = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] >= 0))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & ((1 << TABLE_BITS) - 1)
            held = self.keys[slot[wrong]]
            wrong = wrong[(held != keys[wrong]) & (held >= 0)]
        return slot

    def _step(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = state.astype(np.int64) << 8 | byte
        slot = self._find(keys)
        missing = self.keys[slot] < 0
        if missing.any():
            for key in np.unique(keys[missing]).tolist():
                at = int(self._find(np.array([key]))[0])
                self.next[at], self.added[at] = self._compile(key >> 8, key & 255)
                self.keys[at] = key
                self.filled += 1
            slot = self._find(keys)
        return self.next[slot], self.added[slot]

    def count(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of each word data[start:end]; all words advance byte by byte in step."""
        if self.filled > MOST_TRANSITIONS:
            self._reset()
        order = np.argsort(start - end, kind="stable")
        start, length = start[order], (end - start)[order]
        state, tokens = np.zeros(len(start), np.int32), np.zeros(len(start), np.int64)
        active, i = len(start), 0
        while active := int(np.searchsorted(-length[:active], -i, side="left")):
            state[:active], added = self._step(state[:active], data[start[:active] + i])
            tokens[:active] += added
            i += 1
        out = np.empty_like(tokens)
        out[order] = tokens
        return out

    def count_texts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a special string inside a text is one token."""
        pieces, owner = [], []
        specials = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = self.special_pattern.split(text) if self.special_pattern.search(text) else [text]
            specials[i] = len(parts) - 1
            pieces += parts
            owner += [i] * len(parts)
        joined = "\n".join([*pieces, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        # Every piece and the line end after it begin a word of their own.
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        begins = word_starts(character_classes()[points])
        begins[ends] = True
        begins[np.append(0, ends[:-1] + 1)] = True
        data = np.frombuffer(joined.encode("utf-8"), np.uint8)
        at = np.flatnonzero(begins)
        start = np.flatnonzero((data & 0xC0) != 0x80)[at]
        end = np.append(start[1:], len(data))
        is_text = np.ones(len(points), bool)
        is_text[ends] = False
        kept = is_text[at]
        piece = np.searchsorted(ends, at[kept])
        start, end = start[kept], end[kept]
        if not len(start):
            return specials
        _, first, which = np.unique(StringHashes(data).of(start, end), return_index=True, return_inverse=True)
        tokens = self.count(data, start[first], end[first])[which]
        return specials + np.bincount(np.array(owner)[piece], weights=tokens, minlength=len(texts)).astype(np.int64)


@functools.lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than `limit` tokens.

    `vocabulary` is the path of a byte-level BPE tokenizer file that every
    executor can read. A null text counts as empty (0 bytes, 0 tokens); repeated
    rows give repeated rows.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in batches:
            for first, end, _, offsets in text_slices(batch, text):
                part = batch.slice(first, end - first)
                tokens = counter.count_texts([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(offsets)), pa.array(tokens), pa.array(tokens > limit)],
                    names=[key, "n_bytes", "n_tokens", "over_limit"])

    return map_batches(docs.select(key, text), run, f"`{key}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")

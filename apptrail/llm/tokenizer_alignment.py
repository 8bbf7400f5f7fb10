"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizations of a text spell the same bytes, so their token ends are two sorted
lists. Merging them shows where both end at once, which cuts the tokens into groups.
The merge is cut into pieces of equal work: on each diagonal of the merge path a binary
search finds how many ends of either list lie before it. All pieces then merge in step,
each on its own; a cut that falls between two equal ends is mended by comparing
neighbours after the pieces are put together.

Tokens of one group are linked. How many documents link two token ids is counted in
two steps: each slice of texts reports its distinct pairs once, with the number of
its documents that hold them, and Spark sums these. The sums return to the slices by
their pairs, so the links of single documents never cross a shuffle.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.llm.byte_pairs import byte_symbols
from apptrail.llm.shipping import map_batches
from apptrail.llm.tables import stored
from apptrail.llm.text_batches import text_slices

PIECE = 64
SLICE_BYTES = 1 << 21
#: So many slices on average meet their answers in one task, however many there are: a task holds all of its own at once.
SLICES_PER_TASK = 4
#: Longer texts are encoded in parts, cut before single blanks, which no token crosses.
PART_CHARS = 1 << 16
#: Groups with more links than this are reduced to distinct ids before they are paired.
WIDE = 1 << 12
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CUT = regex.compile(r"(?<=[^\s\p{White_Space}]) ")


def merge_order(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> np.ndarray:
    """For each place of the merged list whether it comes from `a`; of equal values that of `a` comes first."""
    n, m = len(a), len(b)
    diagonal = np.arange(0, n + m, piece)
    low, high = np.maximum(diagonal - m, 0), np.minimum(diagonal, n)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_ & (a[np.minimum(middle, n - 1)] <= b[np.clip(diagonal - 1 - middle, 0, m - 1)])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    i, j = low, diagonal - low
    far = np.iinfo(np.int64).max
    a, b = np.append(a, far), np.append(b, far)
    out = np.empty((piece, len(diagonal)), bool)
    for step in out:
        np.less_equal(a[np.minimum(i, n)], b[np.minimum(j, m)], out=step)
        i, j = i + step, j + ~step
    return out.T.ravel()[:n + m]


def group_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The places in `a` at which both lists of ends have an end."""
    from_a = merge_order(a, b)
    ends = np.empty(len(from_a), np.int64)
    ends[from_a], ends[~from_a] = a, b
    both = np.flatnonzero(from_a[:-1] & ~from_a[1:] & (ends[:-1] == ends[1:]))
    return np.cumsum(from_a)[both] - 1


class Tokenizers:
    """The two tokenizers, with the bytes that each of their ids spells."""

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"] for t in spec["added_tokens"]}
        values = {s: b for b, s in enumerate(byte_symbols())}
        ranks = {bytes(values[c] for c in s): i for s, i in spec["model"]["vocab"].items() if s not in special}
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for s, i in ranks.items():
            self.first_bytes[i] = s
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        spelt = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(s[3:5], 16)]) if self.second.is_byte(i) else s.replace("▁", " ").encode() for i, s in enumerate(spelt)]
        self.lengths = [np.array([len(s) for s in table], np.int64) for table in (self.first_bytes, self.second_bytes)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both for a blank and the text; None if they don't spell it."""
        if not text:
            return None
        whole, a, b, at = " " + text, [], [], 0
        while at < len(whole):
            cut = _CUT.search(whole, at + PART_CHARS) if len(whole) - at > PART_CHARS else None
            end = cut.start() if cut else len(whole)
            a += self.first.encode_ordinary(whole[at:end])
            b += self.second.encode(whole[at + 1:end])
            at = end
        raw = whole.encode("utf-8")
        if b"".join(map(self.first_bytes.__getitem__, a)) != raw or b"".join(map(self.second_bytes.__getitem__, b)) != raw:
            return None
        return np.array(a, np.int32), np.array(b, np.int32)


@functools.lru_cache(maxsize=1)
def tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


@functools.lru_cache(maxsize=1)
def _numerals(n: int) -> np.ndarray:
    """Every id as text followed by each of the separators."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(n)], dtype=object)


def linked_pairs(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, text: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, pair, links) of the id pairs that share a group; a pair is `a << 32 | b` and may come more than once."""
    first_a, first_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    links = size_a * size_b
    small = np.flatnonzero(links <= WIDE)
    group = np.repeat(small, links[small])
    at = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
    pairs = [a[first_a[group] + at // size_b[group]] << 32 | b[first_b[group] + at % size_b[group]]]
    texts, counts = [text[group]], [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(links > WIDE):
        ids_a, n_a = np.unique(a[first_a[g]:first_a[g] + size_a[g]], return_counts=True)
        ids_b, n_b = np.unique(b[first_b[g]:first_b[g] + size_b[g]], return_counts=True)
        pairs.append((ids_a[:, None] << 32 | ids_b).ravel())
        counts.append((n_a[:, None] * n_b).ravel())
        texts.append(np.full(len(pairs[-1]), text[g]))
    return np.concatenate(texts), np.concatenate(pairs), np.concatenate(counts)


def align_texts(both: Tokenizers, texts: list[str | None], with_groups: bool) -> dict[str, list | np.ndarray]:
    """Counts and groups of each text, and the distinct linked pairs of all of them."""
    none = np.zeros(0, np.int32)
    ids, n = [both.encode(t or "") or (none, none) for t in texts], len(texts)
    n_tokens = np.array([[len(a), len(b)] for a, b in ids], np.int64).reshape(n, 2)
    a, b = (np.concatenate([none, *(pair[side] for pair in ids)]).astype(np.int64) for side in (0, 1))
    last = group_ends(*(np.cumsum(lengths[x]) for x, lengths in zip((a, b), both.lengths))) if len(a) else np.zeros(0, np.int64)
    ends = np.cumsum(both.lengths[0][a])[last]
    last_b = np.searchsorted(np.cumsum(both.lengths[1][b]), ends)
    size_a, size_b = np.diff(last, prepend=-1), np.diff(last_b, prepend=-1)
    text = np.searchsorted(np.cumsum(n_tokens[:, 0]), last, side="right")
    n_groups = np.bincount(text, minlength=n)
    # Each token is written after those of earlier groups, of its own group the first tokenizer's first.
    group_a, group_b = np.repeat(np.arange(len(last)), size_a), np.repeat(np.arange(len(last)), size_b)
    words = np.empty(len(a) + len(b), np.int64)
    width = max(map(len, both.lengths))
    is_last_a, is_last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    is_last_a[last], is_last_b[last_b] = True, True
    words[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = a + width * is_last_a
    words[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = b + 2 * width * is_last_b
    written, ends = _numerals(width)[words], np.cumsum(n_tokens.sum(axis=1))
    groups = ["".join(written[end - size:end])[:-1] for end, size in zip(ends, n_tokens.sum(axis=1))]
    of, pair, links = linked_pairs(a, b, size_a, size_b, text)
    pairs, which = np.unique(pair, return_inverse=True)
    entry, place = np.unique(of * max(len(pairs), 1) + which, return_inverse=True)
    entry_text, entry_pair = np.divmod(entry, max(len(pairs), 1))
    return {
        "n_a": n_tokens[:, 0], "n_b": n_tokens[:, 1], "n_groups": n_groups,
        "groups_sha256": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
        **({"groups": groups} if with_groups else {}),
        "n_entries": np.bincount(entry_text, minlength=n), "entry_pair": entry_pair,
        "entry_links": np.bincount(place, weights=links, minlength=len(entry)).astype(np.int64),
        "pairs": pairs, "texts_with": np.bincount(entry_pair, minlength=len(pairs)),
    }


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text", with_groups: bool = False) -> DataFrame:
    """Groups and links of every text's tokens, and how common its links are in all texts.

    `byte_level` and `pieces` are the paths of a byte-level BPE file and of a piece
    model that every executor can read. `n_best` counts links that no other partner of
    their first id exceeds, by texts that hold them; `count_sum` adds up these texts over
    all links. A null or empty text, and one that the tokenizers don't spell byte for
    byte, has no tokens: zeros and ''. Repeated rows count as texts of their own.
    With `with_groups` the groups come as text too, as `a1,a2|b1;a3|b2,b3`.
    """
    kind = docs.schema[key].dataType.simpleString()
    of_text = {"n_a": "int", "n_b": "int", "n_groups": "int", "groups_sha256": "string", **({"groups": "string"} if with_groups else {}), "n_entries": "int"}
    of_slice = {"entry_pair": "int", "entry_links": "int", "pairs": "bigint", "texts_with": "int"}
    types = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, number = tokenizers(byte_level, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, end, _, _ in text_slices(batch, text, SLICE_BYTES):
                part = batch.slice(first, end - first)
                found = align_texts(both, part.column(1).to_pylist(), with_groups)
                lists = [pa.ListArray.from_arrays([0, end - first], part.column(0))]
                lists += [pa.array([found[c]], pa.list_(types[t])) for c, t in (of_text | of_slice).items()]
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *lists], names=["slice", "keys", *of_text, *of_slice])
                number += 1

    columns = ", ".join(f"{c} array<{t}>" for c, t in (of_text | of_slice).items())
    slices = stored(map_batches(docs.select(key, text), align, f"slice bigint, keys array<{kind}>, {columns}"))
    asked = slices.select("slice", F.posexplode(F.arrays_zip("pairs", "texts_with")).alias("at", "p")).select("slice", "at", "p.pairs", "p.texts_with")
    counts = asked.groupBy("pairs").agg(F.sum("texts_with").alias("texts"))
    counts = stored(counts.withColumn("a", F.shiftright("pairs", 32)))
    # One row for each id of the first vocabulary at most.
    most = F.broadcast(counts.groupBy("a").agg(F.max("texts").alias("most")))
    judged = counts.join(most, "a").select("pairs", "texts", (F.col("texts") == F.col("most")).alias("best"))
    tasks = max(1, -(-slices.count() // SLICES_PER_TASK))
    answers = asked.select("slice", "at", "pairs").join(judged, "pairs").repartition(tasks, "slice").groupBy("slice").agg(
        F.collect_list(F.struct("at", "texts", "best")).alias("answers"))
    joined = slices.drop("pairs", "texts_with").repartition(tasks, "slice").join(answers, "slice", "left")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = lambda column: column.values.to_numpy(zero_copy_only=False)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name).slice(i, 1).flatten() for name in batch.schema.names if name != "slice"}
                answers = row["answers"]
                texts, best = np.zeros(len(answers), np.int64), np.zeros(len(answers), np.int64)
                at, *rest = (c.to_numpy(zero_copy_only=False) for c in answers.flatten())
                texts[at], best[at] = rest
                pair, links = (row[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("entry_pair", "entry_links"))
                size = row["n_entries"].to_numpy(zero_copy_only=False)
                bounds = np.append(0, np.cumsum(size))
                sums = [np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (links, links * best[pair], links * texts[pair])]
                kept = [c for c in of_text if c != "n_entries"]
                yield pa.RecordBatch.from_arrays(
                    [row["keys"], *(row[c].cast(pa.int64()) if of_text[c] == "int" else row[c] for c in kept), *map(pa.array, sums)],
                    names=[key, *kept, "n_links", "n_best", "count_sum"])

    kept = ", ".join(f"{c} {'bigint' if t == 'int' else t}" for c, t in of_text.items() if c != "n_entries")
    out = map_batches(joined, add_up, f"`{key}` {kind}, {kept}, n_links bigint, n_best bigint, count_sum bigint")
    return out.select(key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", *(["groups"] if with_groups else []))

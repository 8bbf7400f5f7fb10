"""Finding benchmark passages in texts by multi-pattern search with block shifts.

Texts and test items are brought to a common form: lower-case words (ASCII
letters, digits and everything beyond ASCII), one blank around each. Every run
of `window` words of an item is a search string; a shorter item is one string.

The search looks at the last bytes of a stretch as long as the shortest string.
A shift table tells how far these bytes lie from the end of any string's first
stretch, and all positions in between are skipped. Where the shift is zero, the
bytes' hash names a bucket of strings, and direct comparison confirms an
occurrence. Strings are searched in groups of similar length, so that a short
one does not shorten the shifts of the others. Many stretches of the text are
scanned in step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apptrail.llm.shipping import map_batches
from apptrail.llm.text_batches import ascii_lower_table, mix, text_slices, word_spans

WINDOW = 10
#: Test items are searched in blocks of so many bytes of text, each broadcast on its own.
BLOCK_BYTES = 16_000_000
STRETCH = 512
TABLE_BITS = 20

_FORM = ascii_lower_table()
_FORM[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 32


def common_form(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in common form, where each word begins in it, and the first word of each text.

    Two blanks lie between texts, so no search string crosses them.
    """
    data = _FORM[data]
    is_word = data != 32
    starts, ends, first = word_spans(is_word, offsets)
    text_of_word = np.searchsorted(first[1:], np.arange(len(starts)), side="right")
    lengths = ends - starts
    begins = np.cumsum(np.append(0, lengths + 1))[:-1] + text_of_word + 1
    out = np.full(int(lengths.sum()) + len(starts) + len(offsets) + 8, 32, np.uint8)
    shift = np.repeat(begins - np.append(0, np.cumsum(lengths))[:-1], lengths)
    out[np.arange(len(shift)) + shift] = data[is_word]
    return out, begins, first


def search_strings(items: list[tuple[str, str]], window: int = WINDOW) -> dict[bytes, list[str]]:
    """Search strings of (item id, text) pairs, each with the ids of the items that hold it."""
    found: dict[bytes, list[str]] = {}
    for name, text in items:
        words = _FORM[np.frombuffer((text or "").encode("utf-8"), np.uint8)].tobytes().split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            names = found.setdefault(b" " + b" ".join(words[i:i + window]) + b" ", [])
            if not names or names[-1] != name:
                names.append(name)
    return found


def _last_bytes(data: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """The `size` bytes before each end, as one integer each."""
    value = np.zeros(len(end), np.uint64)
    for i in range(size):
        value = value << np.uint64(8) | data[end - size + i]
    return value


def _slot(values: np.ndarray) -> np.ndarray:
    return (mix(values) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


class StringGroup:
    """Shift table and buckets of search strings of similar length."""

    def __init__(self, numbers: list[int], strings: list[bytes]):
        self.reach = min(len(strings[i]) for i in numbers)
        self.size = min(8, max(2, self.reach // 3))
        heads = np.frombuffer(b"".join(strings[i][:self.reach] for i in numbers), np.uint8)
        first = np.arange(len(numbers)) * self.reach
        self.shift = np.full(1 << TABLE_BITS, self.reach - self.size + 1, np.uint8 if self.reach < 250 else np.int32)
        for back in range(self.reach - self.size, -1, -1):
            self.shift[_slot(_last_bytes(heads, first + self.reach - back, self.size))] = back
        bucket = _slot(_last_bytes(heads, first + self.reach, self.size))
        order = np.argsort(bucket, kind="stable")
        self.buckets, self.members = bucket[order], np.array(numbers)[order]
        self.opening = _last_bytes(heads, first + self.size, self.size)[order]

    def candidates(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where strings may begin, and their numbers."""
        lanes = np.arange(self.reach, len(data) + 1, STRETCH)
        limit = np.minimum(lanes + STRETCH, len(data) + 1)
        stops = []
        while len(lanes):
            slot = _slot(_last_bytes(data, lanes, self.size))
            shift = self.shift[slot]
            stops.append((lanes[shift == 0], slot[shift == 0]))
            lanes = lanes + np.maximum(shift, 1)
            inside = lanes < limit
            lanes, limit = lanes[inside], limit[inside]
        if not stops:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends, slots = (np.concatenate(x) for x in zip(*stops, strict=True))
        low = np.searchsorted(self.buckets, slots, side="left")
        held = np.searchsorted(self.buckets, slots, side="right") - low
        place = np.repeat(low - np.append(0, np.cumsum(held))[:-1], held) + np.arange(int(held.sum()))
        begin = np.repeat(ends - self.reach, held)
        same = _last_bytes(data, begin + self.size, self.size) == self.opening[place]
        return begin[same], self.members[place[same]]


class StringSearch:
    """Search over all groups of strings."""

    def __init__(self, strings: dict[bytes, list[str]]):
        self.strings = list(strings)
        self.names = list(strings.values())
        groups: dict[int, list[int]] = {}
        for i, s in enumerate(self.strings):
            groups.setdefault(len(s).bit_length(), []).append(i)
        self.groups = [StringGroup(numbers, self.strings) for numbers in groups.values()]

    def occurrences(self, data: np.ndarray) -> list[tuple[int, int]]:
        """(begin, string number) of every occurrence."""
        raw, found = data.tobytes(), []
        for group in self.groups:
            begin, number = group.candidates(data)
            found += [(b, i) for b, i in zip(begin.tolist(), number.tolist(), strict=True)
                      if raw.startswith(self.strings[i], b)]
        return found


def _joined(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Disjoint spans that cover the same words."""
    out: list[dict[str, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"first": first, "end": end})
    return out


_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text", keep: list[str] | None = None,
                  item_key: str = "item_id", item_text: str = "text", found: str = "passages") -> DataFrame:
    """Append to each row the struct `found`: its number of words, hit word spans and item ids.

    Columns outside `keep` are dropped (all are kept by default). A null text
    has no words; items without words match nothing; an item listed twice
    counts once. The items may have any size: each block of BLOCK_BYTES is
    compiled and broadcast on its own, and the spans of all blocks are joined.
    """
    held = items.select(F.col(item_key).cast("string").alias("k"), F.col(item_text).alias("t")).where(
        F.col("k").isNotNull() & F.col("t").isNotNull())
    n_blocks = math.ceil((held.agg(F.sum(F.octet_length("t"))).first()[0] or 0) / BLOCK_BYTES) or 1
    keep = docs.columns if keep is None else keep
    kind = T.StructType.fromDDL("n_words bigint, spans array<struct<first:bigint,end:bigint>>, items array<string>")
    out = docs.select(*dict.fromkeys([*keep, text]))
    for block in range(n_blocks):
        rows = held.where(F.pmod(F.xxhash64("k"), F.lit(n_blocks)) == block).collect()
        strings = docs.sparkSession.sparkContext.broadcast(search_strings(sorted((r.k, r.t) for r in rows), window))
        wanted = [f for f in out.schema.fields if f.name != found]
        if block == n_blocks - 1:
            wanted = [f for f in wanted if f.name in keep]
        schema = T.StructType([*wanted, T.StructField(found, kind)])
        out = map_batches(out, _pass(strings, text, [f.name for f in wanted], found), schema)
    return out


def _pass(strings, text: str, names: list[str], found: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = StringSearch(strings.value)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch, text):
                part = batch.slice(first, end - first)
                form, begins, word = common_form(data, offsets)
                spans: list[list[tuple[int, int]]] = [[] for _ in range(end - first)]
                items: list[set[str]] = [set() for _ in range(end - first)]
                if found in part.schema.names:
                    for i, before in enumerate(part.column(part.schema.get_field_index(found)).to_pylist()):
                        spans[i] += [(s["first"], s["end"]) for s in before["spans"]]
                        items[i].update(before["items"])
                hits = search.occurrences(form)
                at = np.searchsorted(begins, [b + 1 for b, _ in hits])
                rows = np.searchsorted(word, at, side="right") - 1
                for (_, number), w, row in zip(hits, at.tolist(), rows.tolist(), strict=True):
                    w -= int(word[row])
                    spans[row].append((w, w + search.strings[number].count(b" ") - 1))
                    items[row].update(search.names[number])
                result = pa.StructArray.from_arrays(
                    [pa.array(np.diff(word)), pa.array([_joined(s) for s in spans], _SPANS),
                     pa.array([sorted(s) for s in items], pa.list_(pa.string()))], names=["n_words", "spans", "items"])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(part.schema.get_field_index(n)) for n in names), result], names=[*names, found])
    return run


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW, key: str = "doc_id") -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from."""
    p = F.col("passages")
    return find_passages(docs.select(key, "text"), items, window, keep=[key]).select(
        key, p.n_words.alias("n_words"),
        F.aggregate(p.spans, F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.first).alias("n_hit"),
        F.size(p["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(p["items"])), 256).alias("items_sha256"),
        (F.size(p.spans) > 0).alias("contaminated"))


def without_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    found = "passages"
    while found in docs.columns:
        found += "_"
    return find_passages(docs, items, window, found=found).where(F.size(F.col(found).spans) == 0).drop(found)

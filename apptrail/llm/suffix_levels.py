"""Removal of passages that occur elsewhere, found by a logarithmic family of sparse suffix arrays.

A stretch of `LENGTH` bytes is anchored where the smallest fingerprint of its
`SEED`-byte pieces lies, so equal stretches are anchored alike wherever they
occur. Only the suffixes that begin at anchors are indexed, about one in fifty,
in the order of the fingerprint of their first bytes. A suffix array of every
byte would hold eight times the text, and be sorted and merged again and again.

Batches of documents are added one after the other. The sorted array of a new
batch is merge-joined with each level of the index, which tells the beginnings
that recur. Levels of equal size merge when the next batch comes, so n batches leave
about log2 n levels and every suffix is rewritten at most log2 n times.

For the recurring suffixes, all stretches of an anchor are first compared as one
string. Where only some can match, each stretch is compared by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.llm.shipping import map_batches
from apptrail.llm.tables import stored
from apptrail.llm.text_batches import StringHashes, text_slices

LENGTH = 200
SEED = 100
BATCHES = 4


def anchors(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, seed: int = SEED):
    """Anchored runs of stretches: seed fingerprint, fingerprint of the whole run, text, first stretch, stretches."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    hashes, width = StringHashes(data), length - seed + 1
    at = np.arange(len(data) - seed + 1)
    seeds = hashes.of(at, at + seed)
    # The place in the lower half settles ties, the leftmost first.
    order = seeds & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    n = len(order) - width + 1
    padded = np.concatenate([order, np.full(-len(order) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + length <= offsets[text + 1]
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.minimum(np.append(first[1:], n) - 1, offsets[text[first] + 1] - length)
    return seeds[anchor[first]], hashes.of(first, last + length), text[first], first - offsets[text[first]], last - first + 1


def _anchor_rows(docs: DataFrame, length: int, seed: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch):
                refs = batch.column(0).slice(first, end - first).to_numpy()
                seeds, whole, text, start, n = anchors(data, offsets, length, seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(refs[text]),
                     pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))], names=["seed", "whole", "ref", "start", "n"])

    return map_batches(docs.select("ref", "text"), run, "seed bigint, whole bigint, ref bigint, start int, n int")


class SuffixLevels:
    """Sorted arrays of suffix beginnings, each level made of twice as many batches as the next smaller one."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []

    def _merge(self) -> None:
        """Merge the newest level with the one before it while both are of equal size."""
        size, level = self.levels.pop()
        merged = [level]
        while self.levels and self.levels[-1][0] == size:
            merged.append(self.levels.pop()[1])
            size *= 2
        if len(merged) > 1:
            level = stored(reduce(DataFrame.unionByName, merged).distinct().sortWithinPartitions("seed"))
        self.levels.append((size, level))

    def add(self, batch: DataFrame) -> DataFrame:
        """Add a batch (`seed`, `n`: how often it occurs there); returns the beginnings that now recur."""
        if self.levels:
            self._merge()
        recurring = batch.where("n > 1").select("seed")
        for _, level in self.levels:
            recurring = recurring.unionByName(batch.join(level, "seed", "leftsemi").select("seed"))
        recurring = stored(recurring)
        self.levels.append((1, batch.select("seed")))
        return recurring


def recurring_seeds(rows: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Beginnings of suffixes that occur more than once, found by adding the documents in batches."""
    counted = rows.groupBy(F.pmod("ref", F.lit(batches)).alias("batch"), "seed").agg(F.count("*").alias("n"))
    arrays = stored(counted.sortWithinPartitions("batch", "seed"), "batch")
    index, found = SuffixLevels(), None
    for i in range(batches):
        new = index.add(arrays.where(F.col("batch") == i).select("seed", "n"))
        found = new if found is None else found.unionByName(new)
    return found.distinct()


def _stretch_rows(texts: DataFrame, length: int) -> DataFrame:
    """One row for each stretch listed in `runs`: its fingerprint and place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch):
                part = batch.slice(first, end - first)
                runs = part.column(part.schema.get_field_index("runs"))
                owner = np.repeat(np.arange(end - first), np.diff(runs.offsets.to_numpy()))
                start, n, alone = (x.to_numpy(zero_copy_only=False) for x in runs.flatten().flatten())
                if not len(start):
                    continue
                places = np.repeat(start - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
                owner, alone = np.repeat(owner, n), np.repeat(alone, n)
                at = places + offsets[owner]
                prints = StringHashes(data).of(at, at + length).view(np.int64)
                # Only stretches of runs without an equal need their place; the others are just counted.
                refs = np.where(alone, part.column(part.schema.get_field_index("ref")).to_numpy()[owner], 0)
                places = np.where(alone, places, 0)
                for i in range(0, len(prints), 200_000):
                    s = slice(i, i + 200_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(prints[s]), pa.array(refs[s]), pa.array(places[s].astype(np.int32)), pa.array(alone[s].astype(bool))],
                        names=["print", "ref", "start", "alone"])

    return map_batches(texts, run, "print bigint, ref bigint, start int, alone boolean")


def remove_recurring(docs: DataFrame, length: int = LENGTH, seed: int = SEED, batches: int = BATCHES,
                     key: str = "doc_id", text: str = "text", with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a `length`-byte string that also starts anywhere else.

    Returns bytes, removed bytes, maximal removed runs and the digest of what is
    left, and with `with_text` that itself as `kept` (binary: a cut may split a
    character). Matches never cross texts; a null text counts as empty. Strings
    are judged on the input, so all copies of a passage go. Repeated rows of
    `length` bytes or more are copies of each other.
    """
    docs = docs.select(F.xxhash64(key, text).alias("ref"), F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = _anchor_rows(docs.where(F.octet_length("text") >= length), length, seed)
    candidates = stored(rows.join(recurring_seeds(rows, batches), "seed"))
    # Runs that are equal as a whole; where a seed has a run without an equal, its stretches are compared one by one.
    whole = candidates.groupBy("seed", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("ref", "start", "n")).alias("one"))
    whole = stored(whole)
    mixed = whole.groupBy("seed").agg(F.min("copies").alias("least"), F.count("*").alias("kinds")).where("least = 1 and kinds > 1")
    single = whole.join(mixed, "seed", "leftsemi").select("one.ref", F.struct("one.start", "one.n", (F.col("copies") == 1).alias("alone")).alias("run"))
    runs = stored(single.groupBy("ref").agg(F.collect_list("run").alias("runs")))
    # Both joins below read the texts from this one exchange.
    texts = docs.repartition("ref")
    stretches = _stretch_rows(texts.join(runs, "ref"), length).repartition("print")
    twice = stretches.groupBy("print").agg(F.count("*").alias("copies")).where("copies > 1").select("print")
    parts = stretches.where("alone").join(twice, "print", "leftsemi").select("ref", F.struct("start", F.lit(1).alias("n")).alias("span"))
    equal = candidates.join(whole.where("copies > 1").select("seed", "whole"), ["seed", "whole"], "leftsemi")
    spans = (equal.select("ref", F.struct("start", "n").alias("span")).distinct().unionByName(parts)
             .groupBy("ref").agg(F.collect_list("span").alias("spans")))

    kind = docs.schema["key"].dataType.simpleString()
    extra = ", kept binary" if with_text else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch):
                part, n_texts = batch.slice(first, end - first), end - first
                column = lambda name, part=part: part.column(part.schema.get_field_index(name))
                lists = column("spans")
                sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                start, n = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in lists.flatten().flatten())
                begin = start + offsets[np.repeat(np.arange(n_texts), sizes)]
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, begin, 1)
                np.add.at(depth, begin + n - 1 + length, -1)
                gone = np.cumsum(depth[:-1]) > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                heads = offsets[:-1][np.diff(offsets) > 0]
                opens[heads] = gone[heads]
                count = lambda x, offsets=offsets: np.diff(np.append(0, np.cumsum(x))[offsets])
                left = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                columns = [column("key"), pa.array(np.diff(offsets)), pa.array(count(gone)), pa.array(count(opens)),
                           pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string())]
                names = [key, "n_bytes", "n_removed", "n_spans", "kept_sha256"]
                if with_text:
                    columns, names = [*columns, pa.array(left, pa.binary())], [*names, "kept"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return map_batches(texts.join(spans, "ref", "left"), run,
                       f"`{key}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string{extra}")

"""Exact Jaccard join of texts by their word n-grams, down to classes of linked texts.

Two texts link when their sets of n-grams are similar enough. Linked sets share
one of their first n-grams in any fixed order of all n-grams; here long ones
come first, as they are rare, and those found to be frequent come last.

* The index list of an n-gram is cut into blocks by set size. An n-gram's position
  in a set bounds how large a linked partner can be, so a set enters only the
  blocks that it can reach, and all others are skipped.
* Sets that meet are compared in groups. The overlaps of one set with all others
  of its group are counted from the index once; those of the next set, mostly
  a near copy, are derived from them by the few n-grams in which both differ.

Equal sets count as one throughout. A group that outgrows GROUP sets is split into
pairs of parts, so no task holds it whole and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.llm.shipping import map_batches
from apptrail.llm.tables import stored
from apptrail.llm.text_batches import StringHashes, ascii_lower_table, mix, text_slices, word_spans
from apptrail.operators.components import connected_components

GROUP = 256
#: An n-gram is frequent from so many sets on, or from this share of all index entries: at most 2**17 n-grams are.
FREQUENT, FREQUENT_SHARE = 200, 2.0 ** -17

_LOWER = ascii_lower_table()
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False
_LAST = np.uint64(1 << 63)


def gram_sets(data: np.ndarray, offsets: np.ndarray, words: int, frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text in index order, all in one array, and where each text's begin.

    An n-gram is a number: one bit for frequent ones, then its length in bytes
    (long ones first), then its hash. A text of fewer words is one n-gram.
    """
    data = _LOWER[data]
    start, end, first = word_spans(_IS_WORD[data], offsets)
    n_words = np.diff(first)
    hashes = StringHashes(data).of(start, end)
    per_text = np.where(n_words == 0, 0, np.maximum(1, n_words - words + 1))
    text = np.repeat(np.arange(len(per_text)), per_text)
    at = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + first[text]
    value, last = np.zeros(len(at), np.uint64), at
    for i in range(words):
        inside = at + i < first[text + 1]
        last = np.where(inside, at + i, last)
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, hashes[np.minimum(at + i, len(hashes) - 1)], np.uint64(i)))
    length = np.minimum(end[last] - start[at], 2047).astype(np.uint64)
    value = (np.uint64(2047) - length) << np.uint64(52) | value >> np.uint64(12)
    if frequent is not None and len(frequent):
        found = frequent[np.minimum(np.searchsorted(frequent, value), len(frequent) - 1)] == value
        value = np.where(found, value | _LAST, value)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    value, text = value[new], text[new]
    return value, np.searchsorted(text, np.arange(len(per_text) + 1))


def set_prints(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A fingerprint of each set."""
    sums = np.append(np.uint64(0), np.cumsum(mix((values & ~_LAST) + np.uint64(1))))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]) >> np.uint64(1)


def _least(percent: int, n: np.ndarray) -> np.ndarray:
    return -(-percent * n // 100)


def _band(percent: int, n: np.ndarray) -> np.ndarray:
    return np.floor(np.log(n) / -np.log(percent / 100)).astype(np.int64)


def index_entries(values: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(n-gram, size block, text) under which each set is to be found."""
    n = np.diff(bounds)
    kept = np.where(n > 0, n - _least(percent, n) + 1, 0)
    text = np.repeat(np.arange(len(n)), kept)
    place = np.arange(len(text)) - np.repeat(np.cumsum(kept) - kept, kept)
    gram = values[bounds[text] + place]
    low = _band(percent, n[text])
    # With `place` n-grams behind it unmatched, a set has partners of at most this size.
    high = _band(percent, np.maximum(n[text], (n[text] - place) * 100 // percent))
    more = high - low + 1
    block = np.arange(int(more.sum())) - np.repeat(np.cumsum(more) - more, more) + np.repeat(low, more)
    return np.repeat(gram, more), block, np.repeat(text, more)


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked sets of a group: no more than there are sets."""
    sizes = np.array([len(s) for s in sets])
    grams, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    lists = owner[np.argsort(numbers, kind="stable")]
    begin = np.append(0, np.cumsum(np.bincount(numbers, minlength=len(grams))))
    own = np.split(numbers, np.cumsum(sizes)[:-1])

    def overlaps(wanted: np.ndarray) -> np.ndarray:
        held = begin[wanted + 1] - begin[wanted]
        at = np.arange(int(held.sum())) + np.repeat(begin[wanted] - np.cumsum(held) + held, held)
        return np.bincount(lists[at], minlength=len(sets))

    root, links = np.arange(len(sets)), []
    before, common = np.zeros(0, np.int64), np.zeros(len(sets), np.int64)
    for i in np.lexsort((np.array([s[-1] for s in sets]), sizes)).tolist():
        here = own[i]
        added, gone = np.setdiff1d(here, before, assume_unique=True), np.setdiff1d(before, here, assume_unique=True)
        if len(added) + len(gone) < len(here):
            common = common + overlaps(added) - overlaps(gone)
        else:
            common = overlaps(here)
        before = here
        for j in np.flatnonzero(100 * common >= percent * (sizes[i] + sizes - common)).tolist():
            if root[j] != root[i]:
                links.append((i, j))
                root[root == root[j]] = root[i]
    return links


def _entries(docs: DataFrame, words: int, percent: int, frequent) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch):
                values, bounds = gram_sets(data, offsets, words, frequent.value)
                gram, block, text = index_entries(values, bounds, percent)
                place = mix(gram + mix(block.astype(np.uint64)))
                prints = set_prints(values, bounds)[text]
                yield pa.RecordBatch.from_arrays([pa.array(place.view(np.int64)), pa.array(prints.view(np.int64))], names=["place", "print"])

    return map_batches(docs.select("text"), run, "place bigint, print bigint")


def frequent_grams(docs: DataFrame, words: int, percent: int) -> np.ndarray:
    """N-grams that very many sets would be indexed under."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch):
                values, bounds = gram_sets(data, offsets, words)
                _, first = np.unique(set_prints(values, bounds), return_index=True)
                n = np.diff(bounds)
                kept = np.zeros(len(n), np.int64)
                kept[first] = np.where(n[first] > 0, n[first] - _least(percent, n[first]) + 1, 0)
                at = np.arange(int(kept.sum())) + np.repeat(bounds[:-1] - np.cumsum(kept) + kept, kept)
                gram, times = np.unique(values[at], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(times)], names=["gram", "n"])

    counts = map_batches(docs.select("text"), run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = counts.where(F.col("n") >= FREQUENT)
    counts = stored(counts)
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.where(F.col("n") >= total * FREQUENT_SHARE).select("gram").toPandas()
    return np.sort(rows.gram.to_numpy(np.int64).view(np.uint64))


def document_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, row, n_shingles, print) of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch):
                values, bounds = gram_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), batch.column(1).slice(first, end - first),
                     pa.array(np.diff(bounds)), pa.array(set_prints(values, bounds).view(np.int64))],
                    names=["doc_id", "row", "n_shingles", "print"])

    return map_batches(docs.select("doc_id", "row", "text"), run,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row bigint, n_shingles bigint, print bigint")


def set_links(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (u, v) between fingerprints of different sets that connect all linked ones."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_grams(docs, words, percent))
    entries = _entries(docs, words, percent, frequent)
    places = stored(entries.groupBy("place").agg(F.min("print").alias("head"), F.max("print").alias("other"))
                    .where("head != other").select("place", "head"))
    members = stored(entries.join(places, "place").select("head", "print").distinct())
    # Index blocks with the same smallest set mostly hold the same near copies and are compared together.
    sizes = members.groupBy("head").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    pairs = members.join(sizes, "head").withColumn("part", part).select(
        "head", "print", F.explode(F.expr("sequence(0, parts - 1)")).alias("with"), "part")
    pairs = pairs.select("print", F.xxhash64("head", F.least("part", "with"), F.greatest("part", "with")).alias("group"))
    first = sets.where("n_shingles > 0").groupBy("print").agg(F.min(F.struct("doc_id", "row")).alias("x")).select("print", "x.*")
    wanted = stored(first.join(pairs.groupBy("print").agg(F.collect_list("group").alias("groups")), "print"))
    texts = docs.join(wanted, ["doc_id", "row"]).select("print", "text", F.explode("groups").alias("group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, {}

        def found():
            names = list(held)
            links = linked_pairs(list(held.values()), percent) if len(names) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([names[i] for i, _ in links], pa.int64()), pa.array([names[j] for _, j in links], pa.int64())], names=["u", "v"])

        for batch in batches:
            for first, end, data, offsets in text_slices(batch):
                values, bounds = gram_sets(data, offsets, words)
                for i, (name, now) in enumerate(zip(batch.column(0).slice(first, end - first).to_pylist(),
                                                    batch.column(2).slice(first, end - first).to_pylist(), strict=True)):
                    if now != group:
                        if len(held) > 1:
                            yield found()
                        group, held = now, {}
                    held[name] = values[bounds[i]:bounds[i + 1]].copy()
        if len(held) > 1:
            yield found()

    return map_batches(texts.repartition("group").sortWithinPartitions("group"), run, "u bigint, v bigint")


def text_classes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, row, n_shingles, class) of every text, `row` being its hash; linked texts have one class, those without words none."""
    docs = docs.select("doc_id", F.xxhash64("text").alias("row"), "text")
    sets = stored(document_sets(docs, words))
    links = stored(set_links(docs, sets, words, percent))
    classes = connected_components(links).select(F.col("id").alias("print"), F.col("component_id").alias("class"))
    own = F.when(F.col("n_shingles") > 0, F.coalesce("class", "print"))
    return stored(sets.join(classes, "print", "left").select("doc_id", "row", "n_shingles", own.alias("class")))


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: size of its n-gram set and the smallest doc_id that links reach from it, its own included.

    Sets link when 100 * intersection >= `percent` * union. Null texts and texts
    without words have no n-grams and link with nothing. Rows that repeat a
    doc_id are documents of their own that share its number.
    """
    placed = text_classes(docs, words, percent)
    smallest = placed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each class of linked texts, that of the smallest doc_id; texts without words all stay.

    Rows may repeat a doc_id, with the same text or with another.
    """
    placed = text_classes(docs, words, percent).where("class is not null")
    texts = placed.groupBy("class", "doc_id", "row").agg(F.count("*").alias("copies"))
    first = texts.groupBy("class").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    texts = texts.join(first, "class").select("doc_id", "row", "copies", (F.struct("doc_id", "row") == F.col("first")).alias("kept"))
    others = stored(texts.where("not kept or copies > 1"))
    repeated = stored(others.where("kept"))
    same = lambda other: (docs.doc_id == other.doc_id) & (F.xxhash64(docs.text) == other.row)
    once = docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(others, same(others), "left_anti").unionByName(once)

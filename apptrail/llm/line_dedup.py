"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

Lines are compared as sets of words. Each line's words are put in order of
rarity, counted over the whole corpus. Two lines that are similar enough share a
word among the first few in that order, so only these are joined on, and pairs
that their sizes, the word's positions or short sketches of their sets rule out
are dropped before the sets are compared. A line goes if any earlier line, by
document and position, is similar enough; equal sets are joined as one.

Most near copies are found without pairing them all: each line first meets only the
earliest line that shares one of its rarest words. What this leaves open meets all
earlier lines. Words that few lines share join these lines directly. Where many lines share a word
they may be a family of near copies, so each is compared with the earliest lines of the
family that nothing has matched yet, ever more of them as long as that clears a good
part. Only lines that are still left then meet all earlier ones.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apptrail.llm.tables import stored

#: Least similarity in tenths.
TENTHS = 8
#: Words are counted in 2 to the power of so many groups by their hash; a word is as rare as its group.
GROUP_BITS = 19
#: Rarity classes for each doubling of a count, and the most there are.
PER_DOUBLING, CLASSES = 1.5, 64
#: More lines than these sharing a word are treated as a family.
FEW = 1000
#: So many of a line's rarest words lead it to the earliest line that shares one.
RAREST = 3
#: So many earliest lines of a family are compared with all others first.
HEADS = 16
#: White space within a line besides the blank.
OTHER_SPACE = "\t\x0b\x0c\r"


def _words(line: Column) -> Column:
    """Words of a line; splitting at one character needs no regular expression."""
    has_other = reduce(Column.__or__, [line.contains(c) for c in OTHER_SPACE])
    return F.split(F.when(has_other, F.translate(line, OTHER_SPACE, " " * len(OTHER_SPACE))).otherwise(line), " ")


def _lines(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, F.posexplode(F.split("text", "\n")).alias("line", "t"))


def _group(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - GROUP_BITS).cast("int")


def rarity_classes(docs: DataFrame) -> Column:
    """The class of every group of words as a constant array: 0 for words that occur once, more for common ones."""
    words = _lines(docs).select(F.explode(_words(F.col("t"))).alias("w"))
    counts = words.groupBy(_group(F.xxhash64("w")).alias("id")).agg(F.count("*").alias("n")).toPandas()
    classes = np.zeros(1 << GROUP_BITS, np.int64)
    classes[counts["id"]] = np.minimum(np.ceil(np.log2(counts["n"]) * PER_DOUBLING), CLASSES - 1)
    return F.split(F.lit(",".join(map(str, classes.tolist()))), ",").cast("array<tinyint>")


def line_sets(docs: DataFrame) -> DataFrame:
    """Every line with a word: its place, set size, set fingerprint, sketch and first words in order of rarity.

    Of these words only half the hash is kept: a few unrelated ones may look
    alike, which adds pairs to compare but loses none. Words that occur once in the whole
    corpus keep their position but are null: no other line has them. The sketch has 64 bits, each
    telling whether an odd number of the set's words falls on it, so two sketches never
    differ in more bits than their sets differ in words.
    """
    classes = rarity_classes(docs)

    def number(w: Column) -> Column:
        # Six bits of class, then the hash: the rarest words come first in the order of signed numbers.
        h = F.xxhash64(w)
        return F.shiftleft(F.get(classes, _group(h)).cast("bigint") - CLASSES // 2, 58).bitwiseOR(F.shiftrightunsigned(h, 6))

    words = F.array_distinct(F.array_remove(_words(F.col("t")), ""))
    sets = _lines(docs, "doc_id").select("doc_id", "line", F.sort_array(F.transform(words, number)).alias("s"))
    n = F.size("s")
    kept = n - F.ceil(n * TENTHS / 10).cast("int") + 1
    rare = F.transform(F.slice("s", F.lit(1), F.greatest(kept, F.lit(0))),
                       lambda h: F.when(F.shiftright(h, 58) > -CLASSES // 2, F.shiftright(F.shiftleft(h, 32), 32).cast("int")))
    sketch = F.expr("aggregate(s, 0L, (a, h) -> a ^ shiftleft(1L, cast(h & 63L as int)))")
    # An array made of the columns is exploded, as a filter on the number of words would split every line twice.
    row = F.struct(n.alias("n"), F.xxhash64("s").alias("print"), sketch.alias("odd"), rare.alias("rare"))
    return sets.select("doc_id", "line", F.explode(F.filter(F.array(row), lambda r: r["n"] > 0)).alias("r")).select("doc_id", "line", "r.*")


def _place(side: str) -> Column:
    return F.struct(f"{side}.doc_id", f"{side}.line")


def _may_be_similar(n: Column, odd: Column, other_n: Column, other_odd: Column) -> Column:
    """False for sets that their sizes or sketches rule out."""
    return ((10 * F.least(n, other_n) >= TENTHS * F.greatest(n, other_n))
            & ((10 + TENTHS) * F.bit_count(odd.bitwiseXOR(other_odd)) <= (10 - TENTHS) * (n + other_n)))


def _candidates(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Pairs of lines that share a word and may be similar by their sizes, sketches and the words' positions.

    Lines with a negative `n` are settled: others are paired with them, but they with none.

    `shared` counts the shared words among the first ones of both. If all of these
    were joined, similar sets have at least `needed`: a set's first words leave out
    so many of it that the others can't make up for missing ones.
    """
    n, at, odd, other_n, other_at, other_odd = (F.col(f"{side}.{c}") for side in "ab" for c in ("n", "at", "odd"))
    other_n = F.abs(other_n)
    both = n + other_n
    common = F.ceil(TENTHS * both / (10 + TENTHS))
    pairs = later.alias("a").join(earlier.alias("b"), "word").where(
        _may_be_similar(n, odd, other_n, other_odd) & (_place("b") < _place("a")))
    fits = F.least(n - at, other_n - other_at) >= common
    return pairs.groupBy(_place("a").alias("place"), _place("b").alias("earlier")).agg(
        F.count("*").alias("shared"), F.max(common - F.ceil(TENTHS * F.greatest(n, other_n) / 10) + 1).alias("needed"), F.bool_or(fits).alias("fits")).where("fits")


def _entries(sets: DataFrame) -> DataFrame:
    """The lines under each of their first words that others have too; `at` counts all first words, `nth` only these."""
    # Smaller sets are similar to none but their equals.
    alone = F.size("rare") - F.size(F.array_compact("rare"))
    return (sets.where(10 * F.abs("n") >= TENTHS * (F.abs("n") + 1))
            .select("doc_id", "line", "n", "odd", alone.alias("alone"), F.posexplode("rare").alias("at", "word"))
            .where("word is not null").withColumn("nth", F.col("at") - F.col("alone")).drop("alone"))


def _word_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The distinct words of some lines: `wanted` lists them by document, as structs that have a `line`."""
    wanted = stored(wanted)
    fields = wanted.schema["lines"].dataType.elementType.names
    texts = docs.join(wanted, "doc_id").select("doc_id", "lines", F.split("text", "\n").alias("t"))
    # The lines are taken out first, so that no row repeats a whole text.
    held = texts.select("doc_id", F.explode(F.transform("lines", lambda x: F.struct(x.alias("x"), F.get("t", x["line"]).alias("t")))).alias("r"))
    words = F.array_distinct(F.array_remove(_words(F.col("r.t")), ""))
    return held.select(F.struct("doc_id", "r.x.line").alias("place"), *[f"r.x.{c}" for c in fields if c != "line"], words.alias("words"))


def _are_similar(words: str, others: str) -> Column:
    common = F.size(F.array_intersect(words, others))
    return 10 * common >= TENTHS * (F.size(words) + F.size(others) - common)


def _similar_to_earliest(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """Lines `place` that are similar to the earliest line that shares one of their rarest words.

    A line is compared with one other at most, so this grows with the lines, not with the near copies of each.
    """
    earliest = F.min(F.struct("doc_id", "line", "n", "odd")).over(Window.partitionBy("word"))
    met = entries.where(F.col("nth") < RAREST).withColumn("b", earliest).where(
        _may_be_similar(F.col("n"), F.col("odd"), F.col("b.n"), F.col("b.odd")) & (_place("b") < F.struct("doc_id", "line")))
    pairs = stored(met.groupBy("doc_id", "line").agg(F.min(_place("b")).alias("head")))
    heads = pairs.select("head").distinct().select("head.*", "head")
    sets = stored(_word_sets(docs, pairs.union(heads).groupBy("doc_id").agg(F.collect_list(F.struct("line", "head")).alias("lines"))))
    others = sets.where("place = head").select("head", F.col("words").alias("others"))
    return stored(sets.where("place != head").join(others, "head").where(_are_similar("words", "others")).select("place").distinct())


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The lines `place` of the pairs (place, earlier) whose Jaccard similarity is high enough."""
    pairs = stored(pairs.select("place", "earlier"))
    ends = pairs.select("place").union(pairs.select("earlier")).distinct()
    wanted = ends.groupBy("place.doc_id").agg(F.collect_list(F.struct("place.line")).alias("lines"))
    sets = stored(_word_sets(docs, wanted).dropDuplicates(["place"]))

    def verified(some: DataFrame) -> DataFrame:
        both = some.join(sets, "place").join(sets.select(F.col("place").alias("earlier"), F.col("words").alias("others")), "earlier")
        return both.where(_are_similar("words", "others")).select("place").distinct()

    # One match is enough, so each line first meets only its earliest candidate; most pairs are settled by that.
    first = pairs.groupBy("place").agg(F.min("earlier").alias("earlier"))
    found = stored(verified(first))
    rest = pairs.join(found, "place", "left_anti")
    return stored(found.union(verified(rest)))


def _without(entries: DataFrame, matched: DataFrame) -> DataFrame:
    return entries.join(matched.select("place.doc_id", "place.line"), ["doc_id", "line"], "left_anti")


def _similar_in_families(entries: DataFrame, left: DataFrame, docs: DataFrame) -> DataFrame:
    """Lines of `left` with an earlier similar one in `entries`, where many lines share each word."""
    matched, first = [], HEADS
    by_place = Window.partitionBy("word").orderBy("doc_id", "line")
    while True:
        # At most `first` rows of a word leave each task for this.
        heads = left.withColumn("rank", F.row_number().over(by_place)).where(F.col("rank") <= first).drop("rank")
        found = _similar(_candidates(left, stored(heads)), docs)
        matched.append(found)
        rest = stored(_without(left, found))
        n, before = rest.count(), left.count()
        left, first = rest, HEADS * first
        if n >= 0.9 * before:
            break
    return reduce(DataFrame.union, matched, _similar(_candidates(left, entries), docs))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line) of every line that an earlier one matches, lines counted from 0."""
    lines = stored(line_sets(docs))
    sets = stored(lines.groupBy("print").agg(F.min(F.struct("doc_id", "line", "n", "odd", "rare")).alias("x")).select("print", "x.*"))
    entries = _entries(sets)
    common = stored(entries.groupBy("word").agg(F.count("*").alias("lines")).where(F.col("lines") > FEW).select("word"))
    copies = _similar_to_earliest(entries.join(common, "word", "left_anti"), docs).select("place.*", F.lit(True).alias("settled"))
    sets = stored(sets.join(copies, ["doc_id", "line"], "left").withColumn("n", F.when(F.col("settled"), -F.col("n")).otherwise(F.col("n"))).drop("settled"))
    entries = _entries(sets)
    few = entries.join(common, "word", "left_anti")
    families = stored(entries.join(common, "word", "left_semi"))
    pairs = stored(_candidates(few, few))
    # Lines that have common words too may share more than was counted.
    left = families.where("n > 0")
    partly = left.select(F.struct("doc_id", "line").alias("place")).distinct()
    near = _similar(pairs.where("shared >= needed").union(pairs.where("shared < needed").join(partly, "place", "left_semi")), docs)
    near = near.union(_similar_in_families(families, stored(_without(left, near)), docs)).distinct().select("place.*", F.lit(True).alias("near"))
    firsts = sets.select("print", "doc_id", "line", "n").join(near, ["doc_id", "line"], "left")
    origin = firsts.select("print", F.struct("doc_id", "line").alias("first"), (F.col("near").isNotNull() | (F.col("n") < 0)).alias("near"))
    return lines.select("doc_id", "line", "print").join(origin, "print").where(
        F.col("near") | (F.struct("doc_id", "line") != F.col("first"))).select("doc_id", "line")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without the lines that repeat an earlier one; two counts follow their own columns.

    Returns all columns of `docs` with the new `text`, then `n_lines` (lines with
    a word) and `n_removed`; columns of these names are replaced. Lines without
    words stay. A null text stays null and has no lines. Of rows that repeat a
    doc_id, which promises one text, every row loses the lines found for it.
    """
    gone = repeated_lines(docs.select("doc_id", "text")).distinct().groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    joined = docs.drop("n_lines", "n_removed").join(stored(gone), "doc_id", "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains("_gone", i))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed", "text")]
    order = [F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") if c == "text" else F.col(c)
             for c in docs.columns if c in columns or c == "text"]
    return joined.select(*order, F.coalesce(F.size(F.filter(lines, lambda x: x.rlike(r"[^ \t-\r]"))), F.lit(0)).alias("n_lines"),
                         F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"))

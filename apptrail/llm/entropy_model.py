"""Log probabilities of texts under a hashed maximum-entropy model.

The next token's probability has three factors: its class given the context, its
group given the class and the context, and the token given its group. The most frequent
tokens are classes of their own; all others are classed by how they end and grouped
by how they begin. Class and group are each predicted by a softmax over hashed features:
the token before, the two tokens before together, and how the token before and the one
before that (a skip) begin and end, which also tells something of tokens never seen.
The token within its group follows the corpus counts.

The more distinct tokens the training texts hold, the more buckets the features have.
Counts cover all training texts. The softmax is trained in Spark: in each round
every task updates a copy of the weights by gradient steps on all its training
texts, and the copies are averaged by how much each saw of a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptrail.llm.shipping import map_batches
from apptrail.llm.text_batches import StringHashes, ascii_lower_table, mix, text_slices, word_spans
from apptrail.session import checkpoint_dir

OWN_CLASSES, END_CLASSES = 15, 17
CLASSES = OWN_CLASSES + END_CLASSES
#: Groups of a class: as many as classes, so both are predicted from rows of one table.
GROUPS = CLASSES
#: Distinct tokens for each bucket of features, and the least and most buckets. The most take 32 MB in a task.
TOKENS_PER_BUCKET, LEAST_BUCKETS, MOST_BUCKETS = 32, 1 << 15, 1 << 18
BLOCK = 256
#: So many tasks' copies of the weights are averaged first.
BRANCH = 32
#: Tokens with at least this share of all are looked up in each task: at most 2**20 tokens.
FREQUENT_SHARE = 2.0 ** -20
ROUNDS = 1
END = np.uint64(1)

_LOWER = ascii_lower_table()
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False


@dataclass
class Tokens:
    """The tokens of some texts, each text closed by the END token.

    `shapes` are hashes of their first two and last two bytes, `kinds` the end class times GROUPS plus the group.
    """

    hashes: np.ndarray
    shapes: np.ndarray
    kinds: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Tokens:
        data = _LOWER[data]
        start, end, first = word_spans(_IS_WORD[data], offsets)
        n, texts = len(start), len(offsets) - 1
        text = np.repeat(np.arange(texts), np.diff(first))
        at = np.arange(n) + text
        hashes = np.full(n + texts, END)
        shapes = np.full(n + texts, END)
        kinds = np.full(n + texts, (END_CLASSES - 1) * GROUPS, np.int64)
        hashes[at] = StringHashes(data).of(start, end) | np.uint64(2)
        long = end - start > 1
        tail = data[end - 1].astype(np.int64) * 31 + np.where(long, data[np.maximum(end - 2, 0)], 0)
        head = data[start].astype(np.int64) * 256 + np.where(long, data[np.minimum(start + 1, len(data) - 1)], 0)
        shapes[at] = mix((head * 65_536 + tail + 2).astype(np.uint64))
        kinds[at] = tail % (END_CLASSES - 1) * GROUPS + (mix(head.astype(np.uint64)) % np.uint64(GROUPS)).astype(np.int64)
        owner = np.empty(n + texts, np.int64)
        owner[at] = text
        owner[first[1:] + np.arange(texts)] = np.arange(texts)
        return cls(hashes, shapes, kinds, owner)

    def before(self, values: np.ndarray, steps: int) -> np.ndarray:
        """The value of the token so many steps before each one, 0 where the text has none."""
        out = np.zeros_like(values)
        out[steps:] = np.where(self.text[steps:] == self.text[:-steps], values[:-steps], 0)
        return out

    def features(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashed context features of every token: those that predict its class, and those that predict its group."""
        last, shape, skipped = self.before(self.hashes, 1), self.before(self.shapes, 1), self.before(self.shapes, 2)
        pair = mix(last + np.uint64(3)) + self.before(self.hashes, 2)
        shape, skipped = shape + np.uint64(11), skipped + np.uint64(13)
        of_class = mix(classes.astype(np.uint64) + np.uint64(1000))
        return (np.stack([mix(x) for x in (last + np.uint64(5), pair, shape, skipped)]),
                np.stack([mix(x + of_class) for x in (shape, skipped)]))


def _counted(hashes: np.ndarray, weights: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    known, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return known, np.bincount(which, weights=weights, minlength=len(known)).astype(np.int64), kinds[first]


def token_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each token (by hash) occurs in all texts, with its kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def row_batch():
            known, n, kinds = _counted(*(np.concatenate(x) for x in zip(*held, strict=True)))
            return pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(n), pa.array(kinds)], names=["token", "n", "kind"])

        for batch in batches:
            for _, _, data, offsets in text_slices(batch, text):
                t = Tokens.of(data, offsets)
                held.append(_counted(t.hashes, np.ones(len(t.hashes)), t.kinds))
                size += len(held[-1][0])
                if size > 1_500_000:
                    yield row_batch()
                    held, size = [], 0
        if held:
            yield row_batch()

    return (map_batches(docs.select(text), run, "token bigint, n bigint, kind bigint")
            .groupBy("token").agg(F.sum("n").alias("n"), F.min("kind").alias("kind")))


@dataclass
class EntropyModel:
    """Everything that scoring a text needs but the counts of rare tokens."""

    tokens: int
    distinct: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    own: np.ndarray
    totals: np.ndarray
    weights: np.ndarray

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the tokens that are frequent, and which these are."""
        if not len(self.frequent):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        found = self.frequent[at] == hashes
        return np.where(found, self.frequent_counts[at], 0), found

    def classes(self, t: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Class and group of every token."""
        classes, groups = t.kinds // GROUPS + OWN_CLASSES, t.kinds % GROUPS
        if len(self.own):
            order = np.argsort(self.own)
            at = np.minimum(np.searchsorted(self.own[order], t.hashes), len(self.own) - 1)
            alone = self.own[order][at] == t.hashes
            classes, groups = np.where(alone, order[at], classes), np.where(alone, 0, groups)
        return classes, groups

    def predictions(self, t: Tokens, batch: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Tokens, their buckets, the logarithms that hold without context, and the outcomes: first of all classes, then of groups."""
        classes, groups = self.classes(t)
        per_class = self.totals.sum(axis=1)
        class_logs = np.log(per_class / per_class.sum()).astype(np.float32)[None]
        group_logs = np.log(self.totals / per_class[:, None]).astype(np.float32)
        grouped = np.flatnonzero((classes >= OWN_CLASSES) & (classes < CLASSES - 1))
        for_class, for_group = (x % np.uint64(len(self.weights)) for x in t.features(classes))
        for i in range(0, len(classes), batch):
            at = np.arange(i, min(i + batch, len(classes)))
            yield at, for_class[:, at].astype(np.int64), class_logs, classes[at]
        for i in range(0, len(grouped), batch):
            at = grouped[i:i + batch]
            yield at, for_group[:, at].astype(np.int64), group_logs[classes[at]], groups[at]

    def chances(self, buckets: np.ndarray, logs: np.ndarray) -> np.ndarray:
        """Probability of every outcome after each context."""
        scores = self.weights[buckets[0]]
        for more in buckets[1:]:
            scores += self.weights[more]
        scores += logs
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def learn(self, t: Tokens, seen: np.ndarray) -> None:
        """Gradient steps on all tokens; a bucket's steps shrink with what it has seen."""
        for _, features, logs, outcomes in self.predictions(t):
            error = self.chances(features, logs)
            error[np.arange(len(outcomes)), outcomes] -= 1
            for buckets in features:
                # Bucket and position share one number, as plain sorting is faster than finding an order.
                packed = np.sort(buckets << 16 | np.arange(len(buckets)))
                order, own = packed & 0xFFFF, packed >> 16
                first = np.flatnonzero(np.diff(own, prepend=-1))
                own = own[first]
                n = np.diff(np.append(first, len(order)))
                seen[own] += n
                self.weights[own] -= np.add.reduceat(error[order], first, axis=0) / np.sqrt(seen[own] * n + 20)[:, None]

    def rest(self, t: Tokens) -> np.ndarray:
        """What each token's log10 probability has besides the logarithm of its own count."""
        classes, groups = self.classes(t)
        out = -np.log10(self.totals[classes, groups])
        for at, features, logs, outcomes in self.predictions(t):
            out[at] += np.log10(np.maximum(self.chances(features, logs)[np.arange(len(at)), outcomes], 1e-30))
        return out


def fit_counts(counts: DataFrame) -> EntropyModel:
    """A model that knows how frequent classes and groups are, but no context features yet."""
    kinds = {r.kind: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    n, v = sum(r.n for r in kinds.values()), sum(r.v for r in kinds.values())
    top = counts.where(F.col("n") >= n * FREQUENT_SHARE).toPandas().sort_values(["n", "token"], ascending=[False, True])
    # Groups that a class does not have are left with next to nothing.
    totals = np.full((CLASSES, GROUPS), 1e-9)
    totals[:, 0] = 1
    totals[OWN_CLASSES:-1] = 1
    for kind, r in kinds.items():
        totals[OWN_CLASSES + kind // GROUPS, kind % GROUPS] += r.n + r.v
    for i, r in enumerate(top.head(OWN_CLASSES).itertuples()):
        totals[i, 0] = r.n + 1
        totals[OWN_CLASSES + r.kind // GROUPS, r.kind % GROUPS] -= r.n + 1
    hashes = top.token.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    buckets = LEAST_BUCKETS
    while buckets < MOST_BUCKETS and buckets * TOKENS_PER_BUCKET < v:
        buckets *= 2
    return EntropyModel(n, v, hashes[order], top.n.to_numpy(np.int64)[order], hashes[:OWN_CLASSES], totals,
                        np.zeros((buckets, GROUPS), np.float32))


def train_round(docs: DataFrame, model: EntropyModel, text: str = "text") -> np.ndarray:
    """Weights after one round over all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        own = EntropyModel(**{**vars(held), "weights": held.weights.copy()})
        seen = np.zeros(len(held.weights), np.float32)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch, text):
                own.learn(Tokens.of(data, offsets), seen)
        if seen.any():
            # Half precision halves what is shuffled; sums are taken in single precision.
            steps, blocks = (own.weights - held.weights).astype(np.float16), range(0, len(seen), BLOCK)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(blocks)), pa.int32()), pa.array([TaskContext.get().partitionId() // BRANCH] * len(blocks), pa.int32()),
                 pa.array([seen[i:i + BLOCK].tobytes() for i in blocks], pa.binary()),
                 pa.array([steps[i:i + BLOCK].tobytes() for i in blocks], pa.binary())], names=["block", "branch", "seen", "steps"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Mean steps of a block, weighted by how much each copy saw of a bucket."""
        total, steps, keys = np.zeros(BLOCK, np.float32), np.zeros((BLOCK, GROUPS), np.float32), None
        for batch in batches:
            keys = [batch.column(i)[0].as_py() for i in range(2)]
            for n, x in zip(batch.column(2), batch.column(3), strict=True):
                n = np.frombuffer(n.as_py(), np.float32)
                total += n
                steps += n[:, None] * np.frombuffer(x.as_py(), np.float16).reshape(BLOCK, GROUPS)
        steps = (steps / np.maximum(total, 1)[:, None]).astype(np.float16)
        yield pa.RecordBatch.from_arrays(
            [pa.array([keys[0]], pa.int32()), pa.array([keys[1]], pa.int32()), pa.array([total.tobytes()], pa.binary()),
             pa.array([steps.tobytes()], pa.binary())], names=["block", "branch", "seen", "steps"])

    schema = "block int, branch int, seen binary, steps binary"
    copies = map_batches(docs.select(text), learn, schema)
    # First within branches, then across them: no task gets the steps of all tasks.
    for keys in (["block", "branch"], ["block"]):
        copies = copies.groupBy(*keys).applyInArrow(average, schema)
    weights = model.weights.copy()
    for r in copies.collect():
        weights[r.block * BLOCK:(r.block + 1) * BLOCK] += np.frombuffer(r.steps, np.float16).reshape(BLOCK, GROUPS)
    return weights


def score_texts(docs: DataFrame, learn_from: Column, rounds: int = ROUNDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of the rows for which `learn_from` holds.

    Returns per row: whether it was held out, its tokens (the end of the text is
    one), how many of them the training texts hold, all training tokens, the
    log10 probability by smoothed counts alone and by the model. A null text
    counts as empty and has one token. Without training texts every token is
    unknown and the base score is 0. Repeated rows give repeated rows.
    """
    checkpoint_dir(docs.sparkSession)
    training = docs.where(learn_from & F.col(text).isNotNull()).select(text)
    empty_texts = docs.where(learn_from & F.col(text).isNull()).select(F.lit("").alias(text))
    training = training.unionByName(empty_texts)
    counts = token_counts(training, text).checkpoint()
    model = fit_counts(counts)
    for _ in range(rounds if model.tokens else 0):
        model.weights = train_round(training, model, text)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, number = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, end, data, offsets in text_slices(batch, text):
                part, texts = batch.slice(first, end - first), end - first
                t = Tokens.of(data, offsets)
                c, frequent = net.lookup(t.hashes)
                per_text = lambda x, t=t, texts=texts: np.bincount(t.text, weights=x, minlength=texts)
                ids = np.arange(number, number + texts)
                number += texts
                # Rare tokens go out one row for each text and token; their counts are joined.
                rare = ~frequent
                pair = mix(t.hashes[rare] + mix(t.text[rare].astype(np.uint64)))
                _, at, times = np.unique(pair, return_index=True, return_counts=True)
                heads = mix(ids.astype(np.uint64)) | np.uint64(2)
                n = len(at)
                pad = lambda x, kind, n=n: pa.concat_arrays([pa.array(x, kind), pa.nulls(n, kind)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([ids, ids[t.text[rare][at]]])),
                     pa.array(np.concatenate([heads, t.hashes[rare][at]]).view(np.int64)),
                     pa.array(np.concatenate([np.zeros(texts, np.int64), times])),
                     pa.concat_arrays([part.column(0), pa.nulls(n, part.column(0).type)]),
                     pa.concat_arrays([part.column(2), pa.nulls(n, pa.bool_())]),
                     pad(per_text(np.ones(len(c))).astype(np.int64), pa.int64()),
                     pad(per_text(frequent).astype(np.int64), pa.int64()),
                     pad(per_text(np.log10(c + 1.0)), pa.float64()), pad(per_text(net.rest(t)), pa.float64())],
                    names=["row", "token", "times", key, "held_out", "n_tokens", "n_known", "logs", "rest"])

    held_out = (~F.coalesce(learn_from, F.lit(False))).alias("held_out")
    rows = map_batches(
        docs.select(key, text, held_out), run, f"row bigint, token bigint, times bigint, `{key}` {kind}, held_out boolean, n_tokens bigint, n_known bigint, logs double, rest double")
    looked_up = rows.join(counts.select("token", "n"), "token", "left")
    logs = F.col("logs") + F.col("rare_logs")
    return (looked_up.groupBy("row").agg(
        F.max(key).alias(key), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0))).alias("n_known"),
        F.max("logs").alias("logs"), F.max("rest").alias("rest"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("rare_logs"))
        .select(key, "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                (logs - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.distinct + 1)))).alias("base_score"),
                (logs + F.col("rest")).alias("score")))

"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are read as UTF-8 bytes in stretches of STRETCH bytes. One gated
recurrent unit reads each stretch forwards and one backwards; from both states
every position gets a probability for each language, and a document's
probabilities are the means over all its positions. The network is small and
trained in numpy by backpropagation through time on a bounded sample of
labelled documents; scoring runs in Spark tasks, many stretches in step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apptrail.llm.shipping import map_batches
from apptrail.llm.text_batches import text_slices

STRETCH = 64
HIDDEN = 8
UNDETERMINED = "und"
#: Most labelled documents of each language that the network learns from.
SAMPLE_PER_LANGUAGE = 150


def _squash(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class LanguageNetwork:
    """Weights of both directions and of the output layer.

    For direction d: `in_d` holds what each byte adds to the gates (reset,
    update, candidate), `state_d` maps the previous state to the same, `out_d`
    maps the state to the languages.
    """

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.w = {"bias": np.zeros(len(languages), np.float32)}
        for d in "fb":
            self.w["in_" + d] = rng.normal(0, 0.5, (256, 3 * HIDDEN)).astype(np.float32)
            self.w["state_" + d] = rng.normal(0, 0.35, (HIDDEN, 3 * HIDDEN)).astype(np.float32)
            self.w["out_" + d] = rng.normal(0, 0.3, (HIDDEN, len(languages))).astype(np.float32)

    def _read(self, steps: np.ndarray, active: np.ndarray, d: str, record: list | None = None) -> np.ndarray:
        """Language scores that direction d gives each position.

        `steps` has the bytes of step t of all stretches in row t; of these,
        the first active[t] are that long.
        """
        k, state = HIDDEN, np.zeros((steps.shape[1], HIDDEN), np.float32)
        table, inner, out = (self.w[n + d] for n in ("in_", "state_", "out_"))
        scores = np.zeros((*steps.shape, len(self.languages)), np.float32)
        for t in range(len(steps)) if d == "f" else range(len(steps) - 1, -1, -1):
            m = active[t]
            given, h = table[steps[t, :m]], state[:m]
            own = h @ inner
            gates = _squash(given[:, :2 * k] + own[:, :2 * k])
            reset, update = gates[:, :k], gates[:, k:]
            new = np.tanh(given[:, 2 * k:] + reset * own[:, 2 * k:])
            after = new + update * (h - new)
            if record is not None:
                record.append((t, h.copy(), own[:, 2 * k:], reset, update, new, after))
            state[:m] = after
            scores[t, :m] = after @ out
        return scores

    def positions(self, steps: np.ndarray, active: np.ndarray, record: dict | None = None) -> np.ndarray:
        """Probability of each language at each position."""
        scores = self.w["bias"] + self._read(steps, active, "f", None if record is None else record["f"])
        scores += self._read(steps, active, "b", None if record is None else record["b"])
        scores -= scores.max(axis=2, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores

    def gradients(self, steps: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all positions of full stretches, and its gradient by backpropagation through time."""
        k, record = HIDDEN, {"f": [], "b": []}
        chances = self.positions(steps, np.full(len(steps), steps.shape[1]), record)
        at = np.arange(steps.shape[1])
        loss = -np.log(chances[:, at, labels] + 1e-9).mean()
        slope = chances
        slope[:, at, labels] -= 1
        slope /= steps.size
        grads = {name: np.zeros_like(w) for name, w in self.w.items()}
        grads["bias"] = slope.sum(axis=(0, 1))
        for d in "fb":
            inner, out = self.w["state_" + d], self.w["out_" + d]
            back = np.zeros((steps.shape[1], k), np.float32)
            for t, h, own, reset, update, new, after in reversed(record[d]):
                grads["out_" + d] += after.T @ slope[t]
                back = back + slope[t] @ out.T
                to_new = back * (1 - update) * (1 - new * new)
                to_reset = to_new * own * reset * (1 - reset)
                to_update = back * (h - new) * update * (1 - update)
                to_given = np.concatenate([to_reset, to_update, to_new], axis=1)
                to_own = np.concatenate([to_reset, to_update, to_new * reset], axis=1)
                np.add.at(grads["in_" + d], steps[t], to_given)
                grads["state_" + d] += h.T @ to_own
                back = back * update + to_own @ inner.T
        return float(loss), grads

    def train(self, texts: list[tuple[bytes, int]], rounds: int = 400, batch: int = 192, seed: int = 3) -> None:
        """Adam steps on random stretches, the same number from each language."""
        rng = np.random.default_rng(seed)
        by_label: dict[int, list[np.ndarray]] = {}
        for text, label in texts:
            padded = text * (STRETCH // max(1, len(text)) + 1) if len(text) <= STRETCH else text
            by_label.setdefault(label, []).append(np.frombuffer(padded, np.uint8))
        labels = np.resize(np.array(sorted(by_label)), batch)
        first = {name: np.zeros_like(w) for name, w in self.w.items()}
        second = {name: np.zeros_like(w) for name, w in self.w.items()}
        for i in range(1, rounds + 1):
            rows = []
            for label in labels:
                text = by_label[label][rng.integers(len(by_label[label]))]
                at = rng.integers(len(text) - STRETCH + 1)
                rows.append(text[at:at + STRETCH])
            _, grads = self.gradients(np.array(rows).T, labels)
            rate = 0.02 * min(1.0, 2 * (1 - i / (rounds + 1)))
            for name, g in grads.items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                self.w[name] -= rate * (first[name] / (1 - 0.9 ** i)) / (np.sqrt(second[name] / (1 - 0.99 ** i)) + 1e-8)

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities over all positions of each text; zeros for an empty text."""
        sizes = np.diff(offsets)
        n_parts = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(sizes)), n_parts)
        part = np.arange(len(owner)) - np.repeat(np.cumsum(n_parts) - n_parts, n_parts)
        start = offsets[owner] + part * STRETCH
        length = np.minimum(STRETCH, offsets[owner + 1] - start)
        order = np.argsort(-length, kind="stable")
        owner, start, length = owner[order], start[order], length[order]
        total = np.zeros((len(sizes), len(self.languages)))
        places = np.arange(STRETCH)[:, None]
        for i in range(0, len(owner), 4096):
            own, begin, size = owner[i:i + 4096], start[i:i + 4096], length[i:i + 4096]
            steps = data[np.minimum(begin + places, len(data) - 1)]
            active = (size > places).sum(axis=1)
            chances = self.positions(steps, active)
            chances *= (size > places)[:, :, None]
            sums = chances.sum(axis=0)
            for j in range(len(self.languages)):
                total[:, j] += np.bincount(own, weights=sums[:, j], minlength=len(sizes))
        return total / np.maximum(sizes, 1)[:, None]


def labelled_sample(docs: DataFrame, usable: Column, per_language: int, key: str, text: str, lang: str) -> list[tuple[bytes, str]]:
    """Up to `per_language` labelled texts of each language, picked by a hash of their key."""
    good = docs.where(usable & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    ids = (good.select(F.col(key).alias("key"), F.col(lang).alias("lang")).withColumn("n", F.row_number().over(order))
           .where(F.col("n") <= per_language).select("key").collect())
    rows = good.where(F.col(key).isin([r.key for r in ids])).select(F.col(key), F.col(text), F.col(lang)).collect()
    return [(r[1].encode("utf-8"), r[2]) for r in sorted(rows, key=lambda r: (str(r[0]), r[2], r[1]))]


def train_network(docs: DataFrame, usable: Column, per_language: int = SAMPLE_PER_LANGUAGE, key: str = "doc_id",
                  text: str = "text", lang: str = "lang") -> LanguageNetwork:
    """A network trained on a sample of the rows for which `usable` holds."""
    sample = labelled_sample(docs, usable, per_language, key, text, lang)
    languages = sorted({label for _, label in sample})
    network = LanguageNetwork(languages)
    if len(languages) > 1:
        network.train([(t, languages.index(label)) for t, label in sample])
    return network


def identify_language(docs: DataFrame, network: LanguageNetwork, text: str = "text", keep: list[str] | None = None,
                      found: str = "language") -> DataFrame:
    """Append the struct `found` (lang, score) to each row.

    A text that is null or has no letters is `und` with score 0, and so is every
    text if the network has learned no language. Columns outside `keep` are
    dropped (all are kept by default).
    """
    keep = docs.columns if keep is None else keep
    shared = docs.sparkSession.sparkContext.broadcast(network)
    flag = found + "_letters"
    rows = docs.select(*dict.fromkeys([*keep, text])).withColumn(flag, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    schema = docs.select(*keep, F.struct(F.lit("").alias("lang"), F.lit(0.0).alias("score")).alias(found)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        names = np.array([*net.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch, text):
                part = batch.slice(first, end - first)
                column = lambda name, part=part: part.column(part.schema.get_field_index(name))
                letters = column(flag).to_numpy(zero_copy_only=False).astype(bool) & bool(net.languages)
                chances = net.documents(data, offsets) if net.languages else np.zeros((end - first, 1))
                best = np.where(letters, chances.argmax(axis=1), len(net.languages))
                score = np.where(letters, np.minimum(chances.max(axis=1), 1.0), 0.0)
                answer = pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], names=["lang", "score"])
                yield pa.RecordBatch.from_arrays([*map(column, keep), answer], names=[*keep, found])

    return map_batches(rows, run, schema)

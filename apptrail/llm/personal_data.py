"""Personal data in texts: exact patterns, and a skip-chain conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, card numbers with a right check digit and
international phone numbers. The field then labels every word with a digit or an `@`
as one of these, as a secret (an access token or key), or as none. Words without such
a character can't be any of them and are left out of it. Besides the chain of words
next to each other, a word is tied to the one before it in the document that has the
same letters and digits, or begins with the same ones. Message passing over this graph
makes labels agree: a token that is quoted once as a secret is one where it stands bare.

Weights are learned from a sample of documents in which the patterns, and quoted values
assigned to a name, give the labels. Each word's label is predicted from the word and the
labels tied to it (pseudo-likelihood).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptrail.llm.shipping import map_batches

KINDS = ("email", "ip", "card", "phone", "secret")
LABELS = len(KINDS) + 1
EMAIL, IP, CARD, PHONE, SECRET, NONE = range(LABELS)
#: Documents to learn from, and the longest of them in characters.
SAMPLE, SAMPLE_CHARS = 4000, 20_000
ROUNDS, DAMPING, SETTLED = 40, 0.5, 1e-3
#: Words whose features are worked out at once.
BLOCK = 1 << 16

_MARK = re.compile(r"[0-9@]")
_WORD = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits can only start a match where no digit stands before them.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_EDGES = re.compile(r"^[^A-Za-z0-9+(@]*|[^A-Za-z0-9]*$")
_PLAIN = re.compile(r"[^A-Za-z0-9]")
_HEX = re.compile(r"[0-9A-Fa-f]+")
_BEFORE = re.compile(r"([^\x20\x09-\x0D]*)[\x20\x09-\x0D]*$")
#: A value of 20 characters or more in quotes after a name and `=` or `:`.
_ASSIGNED = re.compile(r"""[A-Za-z_]+\s?[=:]\s?(["'])([A-Za-z0-9_/+-]{20,})\1""")


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right; each `@` is looked at once."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the patterns find, by kind and start."""
    spans = [(EMAIL, *span) for span in emails(text)]
    spans += [(IP, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((CARD, _CARD, 13, 19), (PHONE, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == PHONE or passes_luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


FEATURES = 35


def word_features(text: str, start: int, end: int) -> list[int]:
    """Numbers of the features that a word has."""
    word = text[start:end]
    core = _EDGES.sub("", word)
    digits, letters = sum(c in "0123456789" for c in core), sum(c.isalpha() for c in core)
    before = _BEFORE.search(text, max(0, start - 40), start)[1]
    has = [0, 1 + min(len(core) // 4, 9), 11 + min(digits.bit_length(), 5)]
    checks = (letters == 0, letters > digits, "@" in core, core.count(".") == 3, core.startswith("+"), core.startswith("("), "-" in core,
              13 <= digits <= 19 and digits == len(core), bool(_HEX.fullmatch(core)), word[:1] in "\"'" and word[-1:] in "\"'", before.endswith(("=", ":")),
              before.startswith("+"), before.endswith(")"), digits > 0 and letters > 0, word != core, "." in core, digits == 7,
              13 <= digits <= 19 and digits == len(core) and passes_luhn(core))
    return has + [17 + i for i, check in enumerate(checks) if check]


def ties(keys: list[str], spans: list[tuple[int, int]], text: str) -> list[tuple[int, int, int]]:
    """(kind of tie, word, later word): neighbours, equal words and words with the same beginning.

    A word is tied to the last one like it only, so many copies make a chain, not all pairs.
    """
    out, seen = [], {}
    for i, key in enumerate(keys):
        if i and not text[spans[i - 1][1]:spans[i][0]].strip():
            out.append((0, i - 1, i))
        if len(key) >= 6:
            twin = seen.get(key)
            if twin is not None:
                out.append((1, twin, i))
            elif len(key) >= 16 and (like := seen.get((key[:8],))) is not None:
                out.append((2, like, i))
            seen[key] = seen[key[:8],] = i
    return out


class Graph:
    """The marked words of a document with their features and ties."""

    def __init__(self, text: str):
        self.spans = [m.span() for m in _WORD.finditer(text)]
        self.features = (word_features(text, *span) for span in self.spans)
        keys = [_PLAIN.sub("", text[a:b]).lower() for a, b in self.spans]
        self.ties = np.array(ties(keys, self.spans, text), np.int64).reshape(-1, 3)


def _scores(features: Iterator[list[int]], n: int, weights: np.ndarray) -> np.ndarray:
    """Each word's score for each label."""
    out, done = np.empty((n, LABELS)), 0
    while done < n:
        block = [next(features) for _ in range(min(BLOCK, n - done))]
        out[done:done + len(block)] = np.add.reduceat(weights[np.concatenate(block)], np.cumsum([0, *map(len, block[:-1])]), axis=0)
        done += len(block)
    return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def label_words(scores: np.ndarray, tied: np.ndarray, bonds: np.ndarray) -> np.ndarray:
    """Probability of each label for each word, by loopy message passing until it settles.

    `bonds[kind, a, b]` is the score of label a for a word and b for the later word tied to it.
    """
    kind, a, b = tied.T
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    bond = np.concatenate([bonds[kind], bonds[kind].transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(a))
    messages = np.zeros((len(source), LABELS))
    for _ in range(ROUNDS if len(source) else 0):
        beliefs = scores.copy()
        np.add.at(beliefs, target, messages)
        fresh = _log_sum((beliefs[source] - messages[back])[:, :, None] + bond, axis=1)
        fresh -= _log_sum(fresh, axis=1)[:, None]
        moved = np.abs(fresh - messages).max()
        messages += (fresh - messages) * DAMPING
        if moved < SETTLED:
            break
    beliefs = scores.copy()
    np.add.at(beliefs, target, messages)
    return np.exp(beliefs - _log_sum(beliefs, axis=1)[:, None])


def taught_labels(text: str, spans: list[tuple[int, int]]) -> np.ndarray:
    """Labels that patterns give to marked words; -1 where they can't tell."""
    known = [(start, end, kind) for kind, start, end in pattern_spans(text)] + [(*m.span(2), SECRET) for m in _ASSIGNED.finditer(text)]
    out = np.full(len(spans), NONE)
    for start, end, kind in known:
        for i in range(np.searchsorted([b for _, b in spans], start, side="right"), len(spans)):
            if spans[i][0] >= end:
                break
            out[i] = kind
    for i, (start, end) in enumerate(spans):
        # A long word may be a bare secret, or a card number that runs on into other digits.
        core = _EDGES.sub("", text[start:end])
        if out[i] == NONE and len(core) >= 13 and not (core.isascii() and core.isdecimal() and not passes_luhn(core)):
            out[i] = -1
    return out


def learn_field(texts: list[str], steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and ties, by gradient steps on the pseudo-likelihood of the taught labels."""
    rows, labels, tied, n = [], [], [], 0
    for text in texts:
        graph = Graph(text)
        rows += list(graph.features)
        labels.append(taught_labels(text, graph.spans))
        tied.append(graph.ties + [0, n, n])
        n = len(rows)
    weights, bonds = np.zeros((FEATURES, LABELS)), np.zeros((3, LABELS, LABELS))
    if not n:
        weights[0, NONE] = 1.0
        return weights, bonds
    x = np.zeros((n, FEATURES))
    x[np.repeat(np.arange(n), list(map(len, rows))), np.concatenate(rows)] = 1
    y = np.concatenate(labels)
    kind, a, b = np.concatenate(tied)[(lambda t: (y[t[:, 1]] >= 0) & (y[t[:, 2]] >= 0))(np.concatenate(tied))].T
    taught = y >= 0
    # Rare kinds count as much as common ones do by the root of their number.
    share = np.bincount(y[taught], minlength=LABELS)
    pull = np.where(taught, 1 / np.sqrt(np.maximum(share, 1))[y], 0)[:, None]
    pull /= max(pull.sum(), 1e-9)
    goal = np.eye(LABELS)[y] * taught[:, None]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (weights, bonds)]
    for step in range(1, steps + 1):
        scores = x @ weights
        np.add.at(scores, b, bonds[kind, y[a]])
        np.add.at(scores, a, bonds[kind, :, y[b]])
        wrong = (np.exp(scores - _log_sum(scores, 1)[:, None]) - goal) * pull
        slope = np.zeros_like(bonds)
        np.add.at(slope, (kind, y[a]), wrong[b])
        np.add.at(slope.transpose(0, 2, 1), (kind, y[b]), wrong[a])
        for p, g, (mean, square) in zip((weights, bonds), (x.T @ wrong + decay * weights, slope + decay * bonds), moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights, bonds


def added_spans(text: str, taken: list[tuple[int, int, int]], field: tuple[np.ndarray, np.ndarray], least: float = 0.5) -> list[tuple[int, int, int]]:
    """What the field finds beside the spans already taken; neighbours of one kind with blanks inside are one span."""
    graph = Graph(text)
    if not graph.spans:
        return []
    chances = label_words(_scores(graph.features, len(graph.spans), field[0]), graph.ties, field[1])
    best = chances.argmax(axis=1)
    spans: list[list[int]] = []
    for i in np.flatnonzero((best != NONE) & (chances.max(axis=1) >= least)):
        start, end = graph.spans[i]
        if spans and spans[-1][0] == best[i] == PHONE and not text[spans[-1][2]:start].strip(" "):
            spans[-1][2] = end
        else:
            spans.append([int(best[i]), start, end])
    out, busy = [], sorted((start, end) for _, start, end in taken)
    starts = [s for s, _ in busy]
    for kind, start, end in spans:
        core = _EDGES.match(text[start:end])
        start, end = start + core.end(), start + len(text[start:end].rstrip()) - len(_EDGES.search(text[start:end], 1)[0] if end - start > 1 else "")
        at = int(np.searchsorted(starts, end))
        if start < end and not any(e > start for _, e in busy[max(0, at - 8):at]):
            out.append((kind, start, end))
    return out


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How many spans the patterns find in every text, and where they and the field find any.

    Spans are `kind:start:end` in code points, the end exclusive, by kind and start; those of
    the patterns alone come as a digest, all of them as text. A null or empty text has
    none. Repeated rows give repeated rows. If no document has a digit or `@`, there is
    nothing to learn and nothing to find.
    """
    marked = docs.where(F.col(text).rlike("[0-9@]") & (F.length(text) <= SAMPLE_CHARS))
    # Hashes are spread evenly, so about SAMPLE rows lie below this bound.
    bound = min(int(-2**63 + 2**64 * SAMPLE / max(marked.count(), 1)), 2**63 - 1)
    sample = marked.where(F.xxhash64(key, text) <= bound).select(F.col(text).alias("t")).limit(2 * SAMPLE)
    field = learn_field(sorted(r.t for r in sample.collect()))
    kind = docs.schema[key].dataType.simpleString()
    counts = [f"n_{k}" for k in KINDS[:SECRET]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                found = []
                for value in part.column(1):
                    t = value.as_py()
                    base = pattern_spans(t) if t and _MARK.search(t) else []
                    more = added_spans(t, base, field) if t and _MARK.search(t) else []
                    found.append([*(sum(k == i for k, _, _ in base) for i in range(SECRET)), hashlib.sha256(written(base).encode()).hexdigest(), written(base + more)])
                columns = list(zip(*found)) or [[]] * (SECRET + 2)
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.int64()) for c in columns[:SECRET]), *(pa.array(c, pa.string()) for c in columns[SECRET:])],
                                                 names=[key, *counts, "base_sha256", "spans"])

    return map_batches(docs.select(key, text), run, f"`{key}` {kind}, {', '.join(f'{c} bigint' for c in counts)}, base_sha256 string, spans string")

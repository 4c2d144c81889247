"""Tag toxic words with a linear-chain conditional random field and score documents by its marginals."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clinicspark.session import work_dir

MAX_TRAINING_ROWS = 20_000
CONTEXT = 8
_WORD = re.compile(r"[^\W\d_]+")
TAGGED = "struct<score:double,spans:array<struct<start:int,end:int,marginal:double>>>"
_TAGGED = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("marginal", pa.float64())])))])


def _features(word: str) -> list[str]:
    """The word and its beginnings, which many inflected forms share."""
    return [word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) > n)]


@dataclass
class Tagger:
    """Weights of the chain: states are 0 (clean) and 1 (toxic)."""

    weights: dict[str, float]
    bias: float
    transitions: np.ndarray  # log potentials, from state by to state

    def marginals(self, scores: list[float]) -> list[float]:
        """Probability that each word of a run is toxic, by the forward-backward algorithm."""
        (a, b), (c, d) = np.exp(self.transitions).tolist()
        odds, forward, x, y = [math.exp(min(s, 60.0)) for s in scores], [], 1.0, 0.0
        for k, o in enumerate(odds):
            x, y = (x * a + y * c, (x * b + y * d) * o) if k else (1.0, o)
            total = x + y
            x, y = x / total, y / total
            forward.append((x, y))
        out, u, v = [0.0] * len(odds), 1.0, 1.0
        for k in range(len(odds) - 1, -1, -1):
            x, y = forward[k]
            out[k] = y * v / (x * u + y * v)
            u, v = a * u + b * odds[k] * v, c * u + d * odds[k] * v
            total = u + v
            u, v = u / total, v / total
        return out

    def tag(self, text: str | None) -> dict:
        """Score from 0 to 1: the chance that a word with evidence is toxic; spans are words more likely toxic than not.

        ``CONTEXT`` words around such words are read along; farther off, the chain has forgotten them.
        """
        text = text or ""
        words = _WORD.findall(text.lower())
        known, starts = self.weights, self._starts
        hits = [i for i, w in enumerate(words) if w in known or w[:4] in starts]
        weight = {i: s for i in hits if (s := sum(known.get(f, 0.0) for f in _features(words[i])))}
        if not weight:
            return {"score": self._idle, "spans": []}
        clean, toxic, at = 1.0 - self._idle, {}, 0
        near = sorted({j for i in weight for j in range(max(0, i - CONTEXT), min(len(words), i + CONTEXT + 1))})
        while at < len(near):
            end = at + 1
            while end < len(near) and near[end] == near[end - 1] + 1:
                end += 1
            run = near[at:end]
            for i, p in zip(run, self.marginals([self.bias + weight.get(i, 0.0) for i in run])):
                if i in weight:
                    clean *= 1.0 - p
                if p >= 0.5:
                    toxic[i] = p
            at = end
        spans = []
        if toxic:  # lower-casing may change a text's length, so places come from the text itself
            places = [m.span() for m in _WORD.finditer(text)]
            if len(places) != len(words):
                places = [m.span() for m in _WORD.finditer("".join(c if len(c.lower()) != 1 else c.lower() for c in text))]
            spans = [{"start": places[i][0], "end": places[i][1], "marginal": p}
                     for i, p in sorted(toxic.items()) if i < len(places)]
        return {"score": min(1.0, max(0.0, 1.0 - clean)), "spans": spans}

    def __post_init__(self) -> None:
        self._starts = {f[:4] for f in self.weights if f.endswith("-")}
        self._idle = self.marginals([self.bias] * (2 * CONTEXT + 1))[CONTEXT]


def _counts(features: frozenset[str] | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for rows in batches:
            for text in rows.column(0).to_pylist():
                seen = {f for w in set(_WORD.findall((text or "").lower())) for f in _features(w)}
                found.update(seen if features is None else seen & features)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             ["feature", "n"])

    return count


def _evidence(a: int, b: int, toxic: int, clean: int) -> float:
    """Log-likelihood ratio of a feature in a of all toxic and b of all clean texts."""
    rate = (a + b) / (toxic + clean)
    return 2 * sum(n * math.log(n / (all_ * rate)) for n, all_ in ((a, toxic), (b, clean)) if n)


def _snippets(features: frozenset[str]):
    """Runs of words with labels: a word of a toxic text is toxic if it has a feature that marks toxic texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for text, toxic in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                found = [[f for f in _features(w) if f in features] for w in _WORD.findall((text or "").lower())]
                hits = [i for i, f in enumerate(found) if f] or [len(found) // 2]
                for i in hits[::max(1, len(hits) // 3)]:
                    run = found[max(0, i - CONTEXT):i + CONTEXT + 1]
                    if run:
                        out.append(([" ".join(f) for f in run], [int(bool(toxic and f)) for f in run]))
            yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.list_(pa.string())),
                                              pa.array([o[1] for o in out], pa.list_(pa.int32()))], ["words", "tags"])

    return cut


def _fit(runs: list[tuple[list[str], list[int]]], names: list[str], steps: int = 200, decay: float = 1e-4) -> Tagger:
    """Climb the conditional likelihood: observed minus expected counts, with momentum per weight (Adam).

    Runs cut short by the ends of a text are padded; the padding has no part in the counts.
    """
    at, length = {f: i for i, f in enumerate(names)}, 2 * CONTEXT + 1
    real = np.arange(length) < np.array([len(t) for _, t in runs])[:, None]
    tags = np.zeros(real.shape, int)
    tags[real] = [y for _, t in runs for y in t]
    places = np.array([(r, k, at[f]) for r, (words, _) in enumerate(runs) for k, w in enumerate(words)
                       for f in w.split()], dtype=int).reshape(-1, 3)
    r, k, f = places.T
    pairs = np.array([[((tags[:, :-1] == i) & (tags[:, 1:] == j) & real[:, 1:]).sum() for j in (0, 1)] for i in (0, 1)], float)
    theta, m, v = np.zeros(len(names) + 5), 0.0, 0.0
    theta[-5], n = -3.0, len(tags)
    for step in range(1, steps + 1):
        move, emit = np.exp(theta[-4:].reshape(2, 2)), np.zeros((n, length))
        np.add.at(emit, (r, k), theta[f])
        odds = np.exp(np.clip(emit + theta[-5], -30, 30))
        local = np.stack([np.ones_like(odds), odds], axis=2)
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for i in range(1, length):
            ahead[:, i] = ahead[:, i - 1] @ move * local[:, i]
            ahead[:, i] /= ahead[:, i].sum(1, keepdims=True)
        for i in range(length - 2, -1, -1):
            back[:, i] = np.where(real[:, i + 1, None], (back[:, i + 1] * local[:, i + 1]) @ move.T, 1.0)
            back[:, i] /= back[:, i].sum(1, keepdims=True)
        both = ahead * back
        toxic = both[:, :, 1] / both.sum(2)
        joint = ahead[:, :-1, :, None] * move * (local * back)[:, 1:, None, :]
        joint *= real[:, 1:, None, None] / joint.sum((2, 3), keepdims=True)
        miss = (tags - toxic) * real
        slope = np.concatenate([np.bincount(f, miss[r, k], len(names)), [miss.sum()],
                                (pairs - joint.sum((0, 1))).ravel()]) / n - decay * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        theta += 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return Tagger(dict(zip(names, theta.tolist())), float(theta[-5]), theta[-4:].reshape(2, 2))


def train_tagger(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_rows: int = MAX_TRAINING_ROWS) -> Tagger:
    """Fit the chain to at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Features that mark toxic texts are words or beginnings of words found in at least 1% of them, hardly in clean
    ones, and too often for chance. They label the words of toxic texts; the chain then learns from runs of words.
    Rows without a label or id teach nothing. Without toxic rows every score is near 0.
    """
    spark = docs.sparkSession
    chosen = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
              .select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    path = work_dir(spark, "toxicity-training")  # max_rows bounds the broadcast side
    docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id").select(
        "_text", "_label").write.parquet(path)
    rows = spark.read.parquet(path)
    size = {r[0]: r[1] for r in rows.groupBy("_label").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)

    def counts(of: int, features: frozenset[str] | None, least: int) -> dict[str, int]:
        found = rows.where(F.col("_label") == of).select("_text").mapInArrow(_counts(features), "feature string, n bigint")
        return {r[0]: r[1] for r in found.groupBy("feature").agg(F.sum("n").alias("n")).where(f"n >= {least}").collect()}

    often = counts(1, None, max(3, math.ceil(toxic / 100)))
    seldom = counts(0, frozenset(often), 1)
    names = sorted(f for f, a in often.items()
                   if a / max(1, toxic) > 20 * (b := seldom.get(f, 0)) / max(1, clean) and _evidence(a, b, toxic, clean) > 16)
    if not names:
        return Tagger({}, -12.0, np.zeros((2, 2)))
    runs = rows.mapInArrow(_snippets(frozenset(names)), "words array<string>, tags array<int>").collect()
    return _fit([tuple(r) for r in runs], names)


def tag_toxicity(docs: DataFrame, tagger: Tagger, text: str = "text", result: str = "toxicity") -> DataFrame:
    """Add ``result``: ``score`` from 0 to 1 and ``spans``, the toxic words with their places and marginals.

    Whole texts are read, each on its own; null and empty texts get the score of a text without evidence. Repeated
    rows get equal results. A column already named ``result`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # at most a few thousand features

    @F.arrow_udf(TAGGED)
    def tag(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.tag(t.as_py()) for t in texts], _TAGGED)

    return docs.withColumn(result, tag(F.col(text)))

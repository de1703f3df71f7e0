"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's state depends on its own features, on those
of the lines before and after it, and on the states of its neighbours. The
model is fitted on documents labelled as a whole: each line of a training
document carries its label. To score a document, forward and backward passes
give each line's probability of being good; their mean, weighted by line
length, is turned into the probability that the document is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm.shared import prepare, table

#: Labelled documents that the model is fitted on at most.
FIT_DOCUMENTS = 4000
GOOD_FROM = 0.3
FOLDS, HELD_FOLD = 5, 0

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGIT = bytes(range(48, 58))
_POINTS = b".,;:?'\"()-"
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _POINTS)
_HIGH = bytes(range(128, 256))
_ENDS = (b".", b"?", b"!", b":")

#: Own features of a line; those from `UPPER_SHARE` on are also looked at in the lines around it.
N_OWN, SHARED_FROM = 10, 4
N_FEATURES = N_OWN + 2 * (N_OWN - SHARED_FROM) + 2


def _line_features(line: bytes) -> tuple[float, ...]:
    size = len(line)
    words = line.split()
    n = len(words)
    if not n:
        return (0.0,) * N_OWN
    share = lambda kind: (size - len(line.translate(None, kind))) / size
    upper, lower = share(_UPPER), share(_LOWER)
    return (
        np.log1p(n) / 5, size / n / 10, float(line.rstrip().endswith(_ENDS)), share(_HIGH),
        upper / (upper + lower + 1e-9), share(_DIGIT), 5 * share(_SYMBOLS), 5 * share(_POINTS),
        sum(map(eq, words, words[1:])) / n, len(set(words)) / n**0.8,
    )


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and weight (bytes, 1 at least) of every line; an empty text is one empty line."""
    lines = (text or "").encode().split(b"\n")
    own = np.array([_line_features(x) for x in lines])
    shared = own[:, SHARED_FROM:]
    edge = np.zeros((1, shared.shape[1]))
    first, last = np.zeros((len(lines), 1)), np.zeros((len(lines), 1))
    first[0] = last[-1] = 1
    rows = np.hstack([own, np.vstack([edge, shared[:-1]]), np.vstack([shared[1:], edge]), first, last])
    return rows, np.fromiter((max(1, len(x)) for x in lines), float, len(lines))


class Chains:
    """Documents of different length laid out so that step t holds line t of all
    documents that have one: the documents are sorted by length, longest first."""

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        starts = np.cumsum(lengths) - lengths
        self.starts, lengths = starts[self.order], lengths[self.order]
        self.lengths = lengths
        self.active = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), side="right")

    def log_odds(self, own: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward (own score included) and backward messages as log odds of good against bad."""
        ahead, behind = np.array(own), np.zeros_like(own)
        step = lambda odds, t: np.logaddexp(t[0, 1], odds + t[1, 1]) - np.logaddexp(t[0, 0], odds + t[1, 0])
        for t in range(1, len(self.active)):
            at = self.starts[: self.active[t]] + t
            ahead[at] += step(ahead[at - 1], turns)
        for t in range(len(self.active) - 1, 0, -1):
            at = self.starts[: self.active[t]] + t
            behind[at - 1] = step(behind[at] + own[at], turns.T)
        return ahead, behind


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class LineModel:
    """Line weights (bias last), scores of state changes [from, to], and the
    slope and offset from the lines' mean to the document."""

    weights: np.ndarray
    turns: np.ndarray
    scale: tuple[float, float]

    def mean_log_odds(self, rows: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Length-weighted mean of the lines' marginals, as log odds, per document."""
        ahead, behind = Chains(lengths).log_odds(rows @ self.weights[:-1] + self.weights[-1], self.turns)
        starts = np.cumsum(lengths) - lengths
        good = np.add.reduceat(_sigmoid(ahead + behind) * sizes, starts) / np.add.reduceat(sizes, starts)
        good = np.clip(good, 1e-6, 1 - 1e-6)
        return np.log(good / (1 - good))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is good."""
        if not texts:
            return np.zeros(0)
        rows, sizes = zip(*map(text_features, texts))
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return _sigmoid(self.scale[0] * self.mean_log_odds(np.concatenate(rows), np.concatenate(sizes), lengths) + self.scale[1])


def fit_lines(documents: list[tuple[np.ndarray, np.ndarray]], labels: list[int], steps: int = 300, decay: float = 1e-3) -> LineModel:
    """Fit on whole-document labels by gradient ascent (Adam) on the penalised
    log-likelihood; every document counts the same. Without documents of both
    labels the model gives the share of good ones among those there are, smoothed."""
    y_doc = np.array(labels, float)
    base = np.log((y_doc.sum() + 1) / (len(y_doc) - y_doc.sum() + 1))
    if y_doc.sum() in (0, len(y_doc)):
        return LineModel(np.zeros(N_FEATURES + 1), np.zeros((2, 2)), (0.0, float(base)))
    rows = np.concatenate([d[0] for d in documents])
    sizes = np.concatenate([d[1] for d in documents])
    lengths = np.array([len(d[0]) for d in documents])
    y, share = np.repeat(y_doc, lengths), np.repeat(1 / lengths, lengths)
    chains, n = Chains(lengths), len(labels)
    later = np.ones(len(y), bool)
    later[np.cumsum(lengths) - lengths] = False
    later = np.flatnonzero(later)
    x = np.hstack([rows, np.ones((len(rows), 1))])
    theta = np.zeros(x.shape[1] + 4)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        turns = theta[-4:].reshape(2, 2)
        own = x @ theta[:-4]
        ahead, behind = chains.log_odds(own, turns)
        slope = np.zeros_like(theta)
        slope[:-4] = x.T @ ((y - _sigmoid(ahead + behind)) * share)
        here = behind[later] + own[later]
        joint = np.stack([turns[0, 0] + 0 * here, turns[0, 1] + here, turns[1, 0] + ahead[later - 1], turns[1, 1] + here + ahead[later - 1]])
        joint = np.exp(joint - joint.max(0))
        joint /= joint.sum(0)
        joint *= -share[later]
        joint[0] += (1 - y[later]) * share[later]
        joint[3] += y[later] * share[later]
        slope[-4:] = joint.sum(1)
        slope = slope / n - decay * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    model = LineModel(theta[:-4], theta[-4:].reshape(2, 2), (1.0, 0.0))
    return LineModel(model.weights, model.turns, _fit_scale(model.mean_log_odds(rows, sizes, lengths), y_doc))


def _fit_scale(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps on a penalised likelihood."""
    x = np.stack([odds, np.ones_like(odds)], 1)
    w = np.array([0.5, 0.0])
    for _ in range(50):
        p = _sigmoid(x @ w)
        slope = x.T @ (labels - p) - np.array([0.1, 0.01]) * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.1, 0.01])
        w = w + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return float(max(w[0], 0.0)), float(w[1])


def fold_of(key: Column, folds: int = FOLDS) -> Column:
    """Fold of a row by the checksum of its key's text; null keys count as empty."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def fit_quality(
    df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    documents: int = FIT_DOCUMENTS,
) -> LineModel:
    """Fit on at most `documents` labelled rows outside the held-out fold, picked
    by a hash of their key. Texts of any length count whole: about 100 bytes a line
    reach the driver."""
    chosen = (
        labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull() & (fold_of(F.col(key)) != HELD_FOLD))
        .select(F.col(key).alias("of"), F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("of"), "label").limit(documents)
    )
    rows = (
        df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
        .join(F.broadcast(chosen), F.col("key") == F.col("of")).select("key", "text", "label")
        .orderBy(F.xxhash64("key"), "label", "text").limit(documents)
    )
    prepare(df.sparkSession)
    kind = "label int, lines int, rows binary, sizes binary"
    found = rows.select("text", "label").mapInArrow(_feature_rows, kind).collect()
    shaped = [(np.frombuffer(r.rows, np.float32).reshape(r.lines, N_FEATURES), np.frombuffer(r.sizes)) for r in found]
    return fit_lines(shaped, [r.label for r in found])


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [text_features(t.as_py()) for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(1), pa.array([len(r) for r, _ in made], pa.int32()),
                pa.array([r.astype(np.float32).tobytes() for r, _ in made], pa.binary()), pa.array([s.tobytes() for _, s in made], pa.binary()),
            ],
            names=["label", "lines", "rows", "sizes"],
        )


def _scores(model: LineModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, scores = batch.column(batch.num_columns - 2), []
            for at in range(0, batch.num_rows, 500):
                scores.append(model.score([t.as_py() for t in texts.slice(at, 500)]))
            made = pa.array(np.concatenate(scores) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], names=batch.schema.names)

    return run


def score_quality(df: DataFrame, model: LineModel, text: str = "text") -> DataFrame:
    """Add `score`, the probability that the row's text is good; a column of that name is replaced.

    Null and empty texts are one empty line. Only the text is looked at, so
    repeated texts score the same. An empty table gives no rows.
    """
    prepare(df.sparkSession)
    rest = [F.col(f"`{c}`") for c in df.columns if c not in (text, "score")]
    source = df.select(*rest, F.col(text).cast("string").alias(text), F.lit(0.0).alias("score"))
    return source.mapInArrow(_scores(model), source.schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; one fold is held out of the fit."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, table(spark, source_dir, "labels")))
    return scored.select(
        "doc_id", (fold_of(F.col("doc_id")) == HELD_FOLD).alias("held_out"), "score", F.when(F.col("score") >= GOOD_FROM, 1).otherwise(0).alias("predicted")
    )

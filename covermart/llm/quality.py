"""Text quality, learnt from trusted positives and unlabelled text.

Positive-unlabelled learning: a small network over counts of characters, words
and lines minimises the non-negative unbiased risk. The unlabelled texts stand
for the mixture of good and bad ones; the share of good ones in them, the class
prior, is estimated and their part of the risk subtracted.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermart.llm.columns import id_and_text
from covermart.llm.scoring import best_cut, filter_texts, first_by_hash, held_out, score_texts

N_FEATURES = 17
_ENDS = (".", "!", "?")


def features(text: str) -> list[float]:
    """Shares and mean sizes that tell prose from junk, in no language's words."""
    words = text.split()
    n, lines = len(words), text.split("\n")
    if not n:
        return [0.0] * (N_FEATURES - 1) + [1.0]
    raw = np.frombuffer(text.encode(), np.uint8)
    seen = np.bincount(raw, minlength=256)
    letters = seen[65:91].sum() + seen[97:123].sum() + seen[128:].sum()
    marks = seen[33:48].sum() + seen[58:65].sum() + seen[91:97].sum() + seen[123:127].sum()
    size, distinct = len(raw), len(set(words))
    ends = sum(w.endswith(_ENDS) for w in words)
    return [
        np.log1p(n), seen[65:91].sum() / max(letters, 1), seen[48:58].sum() / size, (marks - seen[46] - seen[44]) / size, seen[46] / size, seen[44] / size,
        seen[124] / n, seen[33] / n, distinct / n, np.log(distinct) / max(np.log(n), 1), sum(map(eq, words, words[1:])) / n,
        len(set(zip(words, words[1:]))) / n, size / n, min(max(map(len, words)), 100) / 10, ends / n, len(set(lines)) / len(lines), 0.0]


@dataclass
class QualityModel:
    """A network of one hidden layer, with the cut that its scores are centred on."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    cut: float = 0.0
    threshold: float = 0.7

    def margin(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh(np.clip((x - self.mean) / self.scale, -8, 8) @ w1 + b1) @ w2 + b2

    def score(self, text: str) -> float:
        """From 0 to 1; ``threshold`` where the margin is at the cut."""
        z = float(self.margin(np.array([features(text)]))[0]) - self.cut + np.log(self.threshold / (1 - self.threshold))
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def accept_all() -> QualityModel:
    """A model that gives every text the same score, just over the threshold."""
    return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), [np.zeros((N_FEATURES, 1)), np.zeros(1), np.zeros(1), np.zeros(())], cut=-0.01)


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, hidden: int = 24, seed: int = 0) -> QualityModel:
    """Minimise ``prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive))``
    by Adam; while the bracket is below zero, steps raise it instead."""
    both = np.concatenate([positive, unlabelled])
    random = np.random.default_rng(seed)
    model = QualityModel(both.mean(0), both.std(0) + 1e-6, [
        random.normal(0, 0.3, (both.shape[1], hidden)), np.zeros(hidden), random.normal(0, 0.3, hidden), np.zeros(())])
    p, u = (np.clip((x - model.mean) / model.scale, -8, 8) for x in (positive, unlabelled))
    moment = [np.zeros_like(w) for w in model.weights]
    square = [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        x = np.concatenate([p[random.integers(0, len(p), 512)], u[random.integers(0, len(u), 1024)]])
        w1, b1, w2, b2 = model.weights
        h = np.tanh(x @ w1 + b1)
        s = 1 / (1 + np.exp(-(h @ w2 + b2)))  # sigmoid loss: 1 - s for positives, s for negatives
        slope = s * (1 - s)
        good, rest = slope[:512] / 512, slope[512:] / 1024
        if s[512:].mean() - prior * s[:512].mean() >= 0:
            out = np.concatenate([-2 * prior * good, rest])
        else:
            out = np.concatenate([prior * good, -rest])
        back = np.outer(out, w2) * (1 - h * h)
        for i, g in enumerate((x.T @ back, back.sum(0), h.T @ out, out.sum())):
            g = g + 1e-4 * model.weights[i]
            moment[i] = 0.9 * moment[i] + 0.1 * g
            square[i] = 0.999 * square[i] + 0.001 * g * g
            model.weights[i] = model.weights[i] - 0.01 * (moment[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return model


def _described(docs: DataFrame) -> np.ndarray:
    """``features`` of each text, computed by the executors."""
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([features(t) for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))], ["label", "x"])

    rows = docs.select("label", "text").mapInArrow(run, "label int, x array<double>").collect()
    return np.array([[r["label"], *r["x"]] for r in rows]).reshape(len(rows), N_FEATURES + 1)


def fit_quality(docs: DataFrame, labels: DataFrame, examples: int = 8_000) -> QualityModel:
    """Fit to documents outside the held-out quarter.

    ``labels`` has ``doc_id, quality``. At most ``examples`` labelled and as many
    unlabelled texts are used, chosen by hash. The class prior is the share of
    good ones among the labelled; labelled bad texts serve for that and for the
    cut alone, never as negatives of the risk. Without a text labelled as good
    nothing can be learnt, and the model accepts every text.
    """
    source = id_and_text(docs).where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), 4, 2))
    marked = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label is not null and doc_id is not null").dropDuplicates(["doc_id"])
    ids = source.select("doc_id").join(marked, "doc_id", "left")
    chosen = first_by_hash(ids.where("label is not null"), examples).union(first_by_hash(ids.where("label is null"), examples))
    # At most two rows of 12 bytes for each example.
    data = _described(source.join(F.broadcast(chosen.withColumn("label", F.coalesce("label", F.lit(-1)))), "doc_id"))
    label, x = data[:, 0], data[:, 1:]
    positive, unlabelled, known = x[label == 1], x[label < 0], label >= 0
    if not len(positive):
        return accept_all()
    if not len(unlabelled):
        unlabelled = x
    prior = float(label[known].mean())
    model = fit_positive_unlabelled(positive, unlabelled, prior)
    if 0 < prior < 1:
        model.cut = best_cut(model.margin(x[known]), label[known])
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from
    0.7) of every row. Null and empty texts get the score of an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return score_texts(docs, lambda: shared.value.score, id_col, text_col).withColumn("predicted", (F.col("score") >= model.threshold).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, whole, that the model accepts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, lambda: shared.value.score, model.threshold, text_col)

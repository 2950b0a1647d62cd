"""Toxic text, by subword bags.

A word is its own letters: hashed character n-grams, each with a vector.
A passage is the mean of the vectors of all its n-grams, and a linear softmax
over that mean says how toxic it is. Vectors and softmax are trained together,
in numpy. A misspelt word shares most n-grams with the right one, so it need
not occur in training. A document is as toxic as its few worst passages: a few
insults in a long text count, and a single odd word does not.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermart.llm.columns import id_and_text
from covermart.llm.memo import Memo
from covermart.llm.scoring import best_cut, first_by_hash, held_out, score_texts

BUCKETS = 1 << 17
WINDOW = 2  # words of a passage; passages overlap
LONGEST = 200  # bytes of a word; longer ones are text without white space, and are cut into parts
PART = 12  # bytes of a part, about a word; each overlaps the next by half, so every n-gram lies whole in one
WORST = 3 * WINDOW  # passages that decide: as many as three words apart from each other lie in


def parts_of(word: str) -> list[str]:
    """Overlapping parts of a word, each of whole characters."""
    raw, parts = word.encode(), []
    for start in range(0, max(len(raw) - PART // 2, 1), PART // 2):
        end = start + PART
        while raw[start] & 0xC0 == 0x80:
            start -= 1
        while end < len(raw) and raw[end] & 0xC0 == 0x80:
            end += 1
        parts.append(raw[start:end].decode())
    return parts


def words_of(text: str) -> list[str]:
    """The words of a text, with the parts of overlong ones as words of their own."""
    words = text.split()
    if max(map(len, words), default=0) * 4 <= LONGEST:
        return words
    return [part for word in words for part in (parts_of(word) if len(word) * 4 > LONGEST and len(word.encode()) > LONGEST else (word,))]


def bare(word: str) -> str:
    """A word without case or the punctuation around it."""
    return word.lower().strip(".,;:!?#$%&*|()\"")


def ngrams(word: str) -> list[int]:
    """Buckets of a bare word's 4- to 6-grams and of the word itself."""
    raw = f"<{bare(word)}>".encode()
    parts = [raw] + [raw[i:i + n] for n in (4, 5, 6) for i in range(len(raw) - n + 1)]
    return [zlib.crc32(p) % BUCKETS for p in parts]


def passages(n_words: int) -> np.ndarray:
    """Starts of the passages of a text: every word but the last few starts one."""
    return np.arange(max(1, n_words - WINDOW + 1))


@dataclass
class ToxicityModel:
    """For each bucket, what its n-gram adds to the log-odds of a passage."""

    odds: np.ndarray
    bias: float
    cut: float = 0.0
    sharpness: float = 1.0

    def margin(self, text: str, known: Memo) -> float:
        values = np.array(known.many(words_of(text)), np.complex128)
        if not len(values):
            return self.bias
        total = np.r_[0, np.cumsum(values)]
        starts = passages(len(values))
        bag = total[np.minimum(starts + WINDOW, len(values))] - total[starts]
        odds = bag.real / bag.imag
        if len(odds) > WORST:
            odds = np.partition(odds, len(odds) - WORST)[-WORST:]
        return float(odds.mean() + self.bias)

    def memo(self) -> Memo:
        """Remembers of each word the sum over its n-grams and their number."""
        odds = self.odds.tolist()

        def word(w: str) -> complex:
            ids = ngrams(w)
            return complex(sum(map(odds.__getitem__, ids)), len(ids))

        return Memo(word)

    def scorer(self):
        known = self.memo()
        return lambda text: 1 / (1 + np.exp(-np.clip((self.margin(text, known) - self.cut) * self.sharpness, -50, 50)))


def _train(bags: list[np.ndarray], label: np.ndarray, dim: int = 8, epochs: int = 6, seed: int = 0) -> tuple[np.ndarray, float]:
    """Fit n-gram vectors and a softmax of two classes to labelled bags by
    Adagrad; returns each n-gram's log-odds and the bias."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    out, bias = random.normal(0, 0.1, (dim, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen, seen_out, seen_bias = np.full(BUCKETS, 1e-6, np.float32), np.full_like(out, 1e-6), np.full_like(bias, 1e-6)
    weight = np.where(label == 1, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9)).astype(np.float32)
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for at in range(0, len(order), 256):
            rows = order[at:at + 256]
            sizes = np.array([len(bags[i]) for i in rows])
            ids, owner = np.concatenate([bags[i] for i in rows]), np.repeat(np.arange(len(rows)), sizes)
            mean = np.add.reduceat(vectors[ids], np.r_[0, np.cumsum(sizes)[:-1]], axis=0) / sizes[:, None]
            z = mean @ out + bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), label[rows].astype(int)] -= 1
            p *= weight[rows, None] / len(rows)
            g_out, g_bias, g_mean = mean.T @ p, p.sum(0), (p @ out.T) / sizes[:, None]
            seen_out += g_out ** 2
            seen_bias += g_bias ** 2
            out -= 0.1 * g_out / np.sqrt(seen_out)
            bias -= 0.1 * g_bias / np.sqrt(seen_bias)
            touched, where = np.unique(ids, return_inverse=True)
            g = np.zeros((len(touched), dim), np.float32)
            np.add.at(g, where, g_mean[owner])
            seen[touched] += (g ** 2).mean(1)
            vectors[touched] -= 0.1 * g / np.sqrt(seen[touched])[:, None]
    return vectors @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0])


def accept_all() -> ToxicityModel:
    """A model that finds no text toxic."""
    return ToxicityModel(np.zeros(BUCKETS), 0.0, cut=1.0)


def fit_texts(texts: list[str], label: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit to whole texts of which only the label is known. The passages of a
    toxic text to learn from are those around words that far more toxic than
    other texts hold; of the other texts they are drawn at random.
    """
    random = np.random.default_rng(seed)
    words = [words_of(t) for t in texts]
    bags_of = Memo(lambda word: np.array(ngrams(word), np.int64), 200_000)
    toxic, clean = Counter(), Counter()
    for w, y in zip(words, label):
        (toxic if y else clean).update(set(map(bare, w)))
    ratio = max(label.sum(), 1) / max((1 - label).sum(), 1)

    def blamed(word: str) -> bool:
        word = bare(word)
        return toxic[word] >= 3 and toxic[word] >= 8 * ratio * (clean[word] + 0.3)

    bags, marks = [], []
    for w, y in zip(words, label):
        at = [i for i, x in enumerate(w) if blamed(x)] if y else random.integers(0, max(len(w), 1), min(len(w), 12))
        for i in at:
            start = max(0, min(int(random.integers(i - WINDOW + 1, i + 1)), len(w) - WINDOW))
            bags.append(np.concatenate([bags_of(x) for x in w[start:start + WINDOW]]))
            marks.append(y)
    if not bags:
        return accept_all()
    model = ToxicityModel(*_train(bags, np.array(marks), seed=seed))
    known = model.memo()
    margins = np.array([model.margin(t, known) for t in texts])
    if 0 < label.mean() < 1:
        model.cut = best_cut(margins, label)
        model.sharpness = 4 / max(float(margins.std()), 1e-3)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples: int = 6_000, longest: int = 20_000) -> ToxicityModel:
    """Fit to labelled documents outside the held-out fifth.

    ``labels`` has ``doc_id, toxic``. At most ``examples`` texts, chosen by hash
    and half of them toxic where there are as many, come to the driver; texts of
    over ``longest`` code points are not learnt from, so the driver gets 120 million
    at most. Without labelled texts the model finds none toxic.
    """
    source = id_and_text(docs).where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), 5, 0))
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label is not null and doc_id is not null").dropDuplicates(["doc_id"])
    marked = marked.where(~held_out(F.col("doc_id"), 5, 0))
    chosen = first_by_hash(marked.where("label = 1"), examples // 2).union(first_by_hash(marked.where("label = 0"), examples // 2))
    rows = source.where(F.length("text") <= longest).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()  # at most `examples`
    if not rows:
        return accept_all()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return fit_texts([r["text"] for r in rows], np.array([r["label"] for r in rows], float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1
    from 0.5) of every row. Null and empty texts get the score of an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return score_texts(docs, lambda: shared.value.scorer(), id_col, text_col).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

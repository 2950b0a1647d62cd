"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent character n-grams, one to
three letters long with word ends as blanks. A document's own most frequent
n-grams are compared with each profile by the out-of-place distance: how far
each n-gram's rank is from its rank in the profile, or a fixed penalty if the
profile lacks it. The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermart.llm.columns import numbered, place
from covermart.llm.words import stretches

UNKNOWN = "und"
#: N-grams kept for each language and document.
RANKS = 400
#: N-grams held by a task before it adds up their counts.
_HELD = 1 << 21
#: An n-gram is packed into a long, 21 bits for each character.
_SHIFT = 21
_BLANK = 32


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def _ngrams(text: str) -> np.ndarray:
    """Codes of the letters of a text and of the pairs and triples of its letters
    and the blanks that part its words; every other character parts words."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    c[~_letters()[c]] = _BLANK
    letter = c != _BLANK
    kept = letter | np.r_[True, letter[:-1]]  # one blank between words
    c, letter = c[kept], letter[kept]
    pairs = c[:-1] << _SHIFT | c[1:]
    return np.concatenate([c[letter], pairs[letter[:-1] | letter[1:]], (pairs[:-1] << _SHIFT | c[2:])[letter[1:-1]]])


def added(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the same n-gram added up; the n-grams come out in order."""
    found, at = np.unique(np.concatenate(codes), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of the whole text, in order, and how often each occurs."""
    parts = [np.unique(_ngrams(part), return_counts=True) for part in stretches(text)]
    return parts[0] if len(parts) == 1 else added(*zip(*parts))


def ranked(codes: np.ndarray, counts: np.ndarray, most: int = RANKS) -> np.ndarray:
    """The most frequent n-grams, most frequent first; of equally frequent ones,
    the shorter and those early in the alphabet come first."""
    return codes[np.argsort(-counts, kind="stable")[:most]]


class Profiles:
    """Ranked n-grams of each language, ready to compare with."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        self.codes = np.unique(np.concatenate([*grams.values(), np.empty(0, np.int64)]))
        self.ranks = np.full((len(self.codes) + 1, len(grams)), np.inf)  # the last row: in no profile
        for i, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.codes, grams[language]), i] = np.arange(len(grams[language]))

    def nearest(self, codes: np.ndarray, most: int = RANKS) -> tuple[str, float]:
        """The language whose profile is least out of place with the ranked
        ``codes``, and how near it is: 1 for equal ranks, 0 for nothing shared.
        Of equally near languages, the first by name."""
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, codes)
        at[self.codes[np.minimum(at, len(self.codes) - 1)] != codes] = len(self.codes)
        apart = np.minimum(np.abs(self.ranks[at] - np.arange(len(codes))[:, None]), most).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (most * len(codes)))


def fit_profiles(docs: DataFrame, most: int = RANKS, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Profiles of every language that ``lang_col`` names, over all their texts.

    Rows without a language or a text are left out. What reaches the driver is
    ``most`` n-grams for each language.
    """
    rows = numbered(docs)
    source = rows.select(F.col(place(docs, lang_col)).cast("string").alias("lang"), F.col(place(docs, text_col)).cast("string").alias("text")).dropna()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def totals() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                codes, counts = added(*zip(*parts))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], ["lang", "code", "n"])
            held.clear()

        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                held.setdefault(lang, []).append(ngram_counts(text))
                size += len(held[lang][-1][0])
                if size > _HELD:
                    yield from totals()
                    size = 0
        yield from totals()

    counts = source.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).collect()
    grams: dict[str, list[int]] = {}
    for row in sorted(top, key=lambda r: r["rank"]):
        grams.setdefault(row["lang"], []).append(row["code"])
    return Profiles({lang: np.array(codes, np.int64) for lang, codes in grams.items()})


def identify(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its whole text.

    ``lang_pred`` is ``und`` and ``score`` 0 where the text is null or has no
    letter, or where no language was learnt. Repeated rows are all returned;
    other columns are dropped.
    """
    rows = numbered(docs)
    source = rows.select(F.col(place(docs, id_col)).alias("doc_id"), F.coalesce(F.col(place(docs, text_col)).cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.nearest(ranked(*ngram_counts(text))) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")

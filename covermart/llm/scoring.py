"""What the two text classifiers share: examples, calibration, scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.llm.columns import id_and_text, numbered


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the part whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def first_by_hash(ids: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows in an order that has nothing to do with their ids."""
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def best_cut(score: np.ndarray, label: np.ndarray) -> float:
    """The threshold on ``score`` with the fewest errors, midway between scores."""
    order = np.argsort(score, kind="stable")
    s, y = score[order], label[order]
    errors = np.r_[0, np.cumsum(y)] + np.r_[np.cumsum((1 - y)[::-1])[::-1], 0]
    errors[1:-1][s[1:] == s[:-1]] = len(y) + 1  # no cut between equal scores
    least = np.flatnonzero(errors == errors.min())
    at = int(least[len(least) // 2])
    if at == 0:
        return float(s[0] - 1)
    return float(s[-1] + 1) if at == len(s) else float((s[at - 1] + s[at]) / 2)


def score_texts(docs: DataFrame, scorer: Callable[[], Callable[[str], float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every row; ``scorer()`` is called once in each task."""
    source = id_and_text(docs, id_col, text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                scores = [float(score(text)) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")


def filter_texts(docs: DataFrame, scorer: Callable[[], Callable[[str], float]], least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, whole, whose text scores at least ``least``."""
    text = [c.lower() for c in docs.columns].index(text_col.lower())
    rows = numbered(docs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield part.filter(pa.array([score(t or "") >= least for t in part.column(text).to_pylist()], pa.bool_()))

    return rows.mapInArrow(run, rows.schema).toDF(*docs.columns)

"""Removing lines that many documents share, with levelled runs of line hashes.

``LineRuns`` remembers which lines have been seen. Each batch merge-anti-joins
its lines with the runs and adds those not found as a run of its own, sorted
by hash; when a level holds ``fan_in`` runs they are merged into one run of the
next level. Batches come from the latest documents to the earliest, so a line's
first sighting is the occurrence that stays.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermart.llm.columns import WHITE_SPACE, id_and_text, join_groups
from covermart.session import checkpoint_dir

_TRIM = WHITE_SPACE.encode()


def line_key(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of the line without white space at its ends and with A-Z in
    lower case; None if fewer than ``min_chars`` code points are left."""
    if len(line) < min_chars:
        return None
    key = line.strip(WHITE_SPACE)
    return blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= min_chars else None


class LineRuns:
    """Sorted runs of ``key, doc_id`` in a folder of their own, which must be
    one that all executors share."""

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 4):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.levels: list[list[str]] = []

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/level{level}-{uuid.uuid4().hex}"
        rows.repartition("key").sortWithinPartitions("key").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fan_in:
            merged, self.levels[level] = self.levels[level], []
            self._write(self.spark.read.parquet(*merged), level + 1)

    def seen(self) -> DataFrame | None:
        """All ``key, doc_id`` so far; each key occurs once."""
        paths = [p for level in self.levels for p in level]
        return self.spark.read.parquet(*paths) if paths else None

    def add(self, batch: DataFrame) -> None:
        """Add the keys of ``key, doc_id`` rows that no run has, each with the
        largest ``doc_id`` that holds it."""
        seen = self.seen()
        new = batch.groupBy("key").agg(F.max("doc_id").alias("doc_id"))  # first: a line of very many documents is then one row
        self._write(new if seen is None else new.join(seen, "key", "left_anti"), 0)


def shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``key, doc_id`` for every document that holds a line of at least
    ``min_chars`` code points found in at least ``min_docs`` documents. Rows
    that repeat an id are one document; rows without an id hold no shared line."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                found, owners = [], []
                part = batch.slice(at, 512)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    own = {line_key(line, min_chars) for line in text.split("\n")} - {None}
                    found += own
                    owners += [doc_id] * len(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.binary()), pa.array(owners, part.schema.field("doc_id").type)], ["key", "doc_id"])

    source = id_and_text(docs).where("doc_id is not null")
    rows = source.mapInArrow(keys, f"key binary, doc_id {source.schema['doc_id'].dataType.simpleString()}")
    rows = rows.checkpoint()  # read twice below; a few bytes a line
    often = rows.groupBy("key").agg(F.count_distinct("doc_id").alias("group_size")).where(F.col("group_size") >= min_docs)
    return join_groups(rows, often, "key", "doc_id", rows.count()).select("key", "doc_id")


def lines_to_drop(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 6) -> DataFrame:
    """``doc_id, keys``: the line keys that each document loses, because a
    document with a larger id keeps them."""
    spark = docs.sparkSession
    shared = shared_lines(docs, min_chars, min_docs).checkpoint()
    runs = LineRuns(spark, f"{checkpoint_dir(spark)}/line-runs-{uuid.uuid4().hex}")
    cuts = sorted(set(shared.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.02)))
    for low, high in zip([*reversed(cuts), None], [None, *reversed(cuts)]):
        inside = F.lit(True)
        if low is not None:
            inside &= F.col("doc_id") > low
        if high is not None:
            inside &= F.col("doc_id") <= high
        runs.add(shared.where(inside))
    return shared.join(runs.seen(), ["key", "doc_id"], "left_anti").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, digest: bool = False,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop the lines of at least ``min_chars`` code points that at least
    ``min_docs`` documents hold, except in the one with the largest id.

    Lines are compared without white space at their ends and with A-Z in lower
    case. Returns, per input row, ``doc_id``, ``n_lines`` (before), ``n_dropped``
    and ``text``, the other lines joined by line feeds; with ``digest``, its
    SHA-256 ``kept_sha256`` in place of the text. A null or empty text is one
    empty line; a row without an id keeps all of its lines.
    """
    source = id_and_text(docs, id_col, text_col)
    joined = source.join(lines_to_drop(source, min_chars, min_docs), "doc_id", "left")
    result = "kept_sha256" if digest else "text"

    def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, rows = batch.slice(at, 512), []
                for text, keys in zip(part.column("text").to_pylist(), part.column("keys").to_pylist()):
                    lines, gone = text.split("\n"), set(keys or ())
                    kept = [line for line in lines if line_key(line, min_chars) not in gone] if gone else lines
                    text = "\n".join(kept) if gone else text
                    rows.append((len(lines), len(lines) - len(kept), sha256(text.encode()).hexdigest() if digest else text))
                n_lines, n_dropped, texts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(texts, pa.string())],
                    ["doc_id", "n_lines", "n_dropped", result])

    kind = source.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(drop, f"doc_id {kind}, n_lines long, n_dropped long, {result} string")

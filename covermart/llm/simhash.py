"""SimHash near-duplicates, found through the anchor points of a covering code.

Of two 64-bit fingerprints at most three bits apart, one half differs in at
most one bit. In each half the anchors are the code words of the [31, 26]
Hamming code, whose covering radius is one: every fingerprint has a home anchor
at most one bit away. A fingerprint is copied to every anchor within covering
radius plus threshold, two bits, at most 16 of them; a near pair then meets at
the home anchor of either, and fingerprints are compared anchor by anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.llm.columns import id_and_text, join_groups, let, numbered, place
from covermart.operators.components import connected_components

#: Fingerprints compared at one anchor by one task; more are split into blocks.
BLOCK = 20_000
#: Up to this many, all close pairs of an anchor are links; beyond it, a tree of them.
SMALL = 32
_BITS = np.arange(64, dtype=np.uint64)


def simhash(text: str, shingle_words: int = 3) -> int:
    """The fingerprint of a text: a bit is set if it is set in over half of the
    hashes of its word shingles, repeats included. Words are split at white
    space, with A-Z in lower case; fewer words than a shingle count as one, and
    a text without words has fingerprint 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    line = b" ".join(words)
    if n == 1:
        return xxhash.xxh64_intdigest(line, 42)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:n - 1].tolist()]
    hash64 = xxhash.xxh64_intdigest
    hashes = np.fromiter((hash64(line[a:b], 42) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(((2 * counts > n).astype(np.uint64) << _BITS).sum(dtype=np.uint64))


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, bits``: every row's fingerprint as a signed 64-bit integer."""
    source = id_and_text(docs, id_col, text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = np.array([simhash(t, shingle_words) for t in part.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, bits long")


def _anchors(half: Column) -> Column:
    """Code words within two bits of a 31-bit value, the home anchor first."""
    masks = [sum(1 << (i - 1) for i in range(1, 32) if i >> b & 1) for b in range(5)]
    parity = sum((F.bit_count(half.bitwiseAND(F.lit(m))) % 2 * (1 << b) for b, m in enumerate(masks)), F.lit(0))
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i).cast("long") for i in range(31)))

    def near(flips: Column, parity: Column) -> Column:
        pairs = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda i: i < i.bitwiseXOR(parity))
        others = F.transform(pairs, lambda i: half.bitwiseXOR(F.get(flips, i)).bitwiseXOR(F.get(flips, i.bitwiseXOR(parity))))
        home = F.array(half.bitwiseXOR(F.get(flips, parity)))
        return F.when(parity == 0, home).otherwise(F.concat(home, others))

    return let(flips, lambda flips: let(parity.cast("int"), lambda parity: near(flips, parity)))


def _copies(distinct: DataFrame) -> DataFrame:
    """``anchor, home, bits``: each fingerprint at each of its anchors."""
    half = F.lit((1 << 31) - 1)

    def marked(anchors: Column, first: int) -> Column:
        return F.transform(anchors, lambda a, i: F.struct((a + F.lit(first)).alias("anchor"), (i == 0).alias("home")))

    anchors = F.concat(marked(_anchors(F.col("bits").bitwiseAND(half)), 0), marked(_anchors(F.shiftrightunsigned("bits", 32).bitwiseAND(half)), 1 << 31))
    # Fingerprints take few bytes, so Spark has merged them into few tasks; each becomes some thirty rows here.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return distinct.repartition(tasks, "bits").select("bits", F.explode(anchors).alias("at")).select("at.anchor", "at.home", "bits")


def _in_blocks(copies: DataFrame) -> DataFrame:
    """Split anchors of more than ``BLOCK`` fingerprints: each pair of blocks is
    a group of its own, so every pair of fingerprints still meets in one."""
    large = copies.groupBy("anchor").count().where(F.col("count") > BLOCK).select(
        "anchor", F.ceil(F.col("count") * 2 / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.least(own, j) * F.col("blocks") + F.greatest(own, j))
    return copies.join(large, "anchor", "left").select(
        "anchor", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(others)).alias("block"), "home", "bits")


def _close_pairs(anchor: np.ndarray, bits: np.ndarray, home: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within groups of equal ``anchor``, which are adjacent."""
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, len(anchor)])
    small = np.repeat(sizes <= SMALL, sizes)
    for step in range(1, min(SMALL, int(sizes.max(initial=1)))):
        i = np.flatnonzero((anchor[step:] == anchor[:-step]) & small[step:] & (home[step:] | home[:-step]))
        i = i[np.bitwise_count(bits[i] ^ bits[i + step]) <= distance]
        yield bits[i], bits[i + step]
    for at, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        rest = bits[at:at + size]
        reached: list[np.uint64] = []
        while len(rest):  # each fingerprint is linked once, to the one that reached it
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            one = reached.pop()
            close = np.bitwise_count(rest ^ one) <= distance
            found, rest = rest[close], rest[~close]
            reached += list(found)
            yield np.full(len(found), one), found


def near_links(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a, b`` that join every two of the distinct fingerprints ``bits``
    at most ``distance`` (0 to 3) bits apart, directly or through others."""
    if not 0 <= distance <= 3:
        raise ValueError("these anchors serve distances of 0 to 3 bits")
    dealt = _in_blocks(_copies(distinct)).repartition("anchor", "block").sortWithinPartitions("anchor", "block")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(key, bits, home):
            for a, b in _close_pairs(key, bits, home, distance):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

        held = None
        for batch in batches:
            key = batch.column("anchor").to_numpy() * (1 << 30) + batch.column("block").to_numpy()
            now = [key, batch.column("bits").to_numpy().view(np.uint64), batch.column("home").to_numpy(zero_copy_only=False)]
            if held is not None:
                now = [np.concatenate(x) for x in zip(held, now)]
            last = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
            yield from links(*(x[:last] for x in now))
            held = [x[last:] for x in now]
        if held is not None:
            yield from links(*held)

    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns, per input row, ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of its group. Null and empty texts have
    fingerprint 0 and are linked like any other; rows that repeat an id are all
    returned; other columns are dropped.
    """
    rows = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    firsts = rows.groupBy("bits").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("group_size")).checkpoint()
    roots = connected_components(near_links(firsts.select("bits"), distance))
    grouped = firsts.join(roots, firsts.bits == roots.node, "left").select(
        "bits", "first", "group_size", F.coalesce("root", "bits").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "root").select("bits", "group_size", "component_id")
    return join_groups(rows, named, "bits", "doc_id", rows.count()).select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group, whole. Rows that
    share an id stay or go together; rows without an id stay."""
    found = near_duplicates(docs, shingle_words, distance, id_col, text_col)
    extra = found.where("doc_id != component_id").select(F.col("doc_id").alias("gone")).distinct()
    rows = numbered(docs)
    return rows.join(extra, rows[place(docs, id_col)] == extra.gone, "left_anti").toDF(*docs.columns)

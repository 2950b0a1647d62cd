"""Order MinHash fingerprints: signatures that follow edit distance.

A text's k-mers are runs of ``K_WORDS`` words (characters, in writing without
spaces), numbered by occurrence, so a
repeated one counts each time. A hash sends each numbered k-mer to one of
``SLOTS`` slots and orders it there. Each slot takes its two least, puts them
back in text order and hashes the pair. Moving a passage changes pairs that a
plain MinHash would leave alone.

All of it is column expressions within the row: no user code, and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.llm.columns import id_and_text, let

K_WORDS = 5
#: Words longer than this on average are split into characters.
LONG_WORDS = 40
SLOTS = 64  # the six highest bits of a hash
# A numbered k-mer is one long: 40 bits of hash over 24 bits of text position.
_POSITION = (1 << 24) - 1


def _position(x: Column) -> Column:
    return x.bitwiseAND(F.lit(_POSITION))


def _hash(x: Column) -> Column:
    return F.shiftright(x, 24)


def _slot(x: Column) -> Column:
    return F.shiftrightunsigned(x, 58)


def _entry(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_POSITION)).bitwiseOR(_position(position.cast("long")))


def _kmers(words: Column) -> Column:
    """An entry for each k-mer; a text of fewer words is one k-mer."""
    entries = F.transform(words, lambda w, i: _entry(F.xxhash64(w, *(F.get(words, i + j) for j in range(1, K_WORDS))), i))
    return F.slice(entries, F.lit(1), F.greatest(F.size(words) - (K_WORDS - 1), F.lit(1)))


def _two_least(entries: Column) -> Column:
    """The first two entries of each slot, from sorted entries."""
    return F.filter(entries, lambda x, i: (i < 2) | (_slot(F.get(entries, i - 2)) != _slot(x)))


def _again(entries: Column) -> Column:
    """Second and later occurrences, hashed anew with their number."""
    later = F.filter(entries, lambda x, i: (i > 0) & (_hash(x) == _hash(F.get(entries, i - 1))))

    def number(later: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(later) - 1),
                          lambda i: (i == 0) | (_hash(F.get(later, i)) != _hash(F.get(later, i - 1))))
        return let(starts, lambda starts: F.flatten(F.transform(starts, lambda at, run: F.transform(
            F.slice(later, at + 1, F.coalesce(F.get(starts, run + 1), F.size(later)) - at),
            lambda x, n: _entry(F.xxhash64(_hash(x), n + 1), _position(x))))))

    return let(later, lambda later: F.when(F.size(later) > 0, number(later)).otherwise(F.array().cast("array<bigint>")))


def _least(entries: Column) -> Column:
    first = let(F.filter(entries, lambda x, i: (i == 0) | (_hash(x) != _hash(F.get(entries, i - 1)))), _two_least)
    return let(F.sort_array(F.concat(first, _again(entries))), _two_least)


def _marks(least: Column) -> Column:
    """For each slot in use, its number and the hash of its pair in text order."""
    heads = F.filter(F.transform(least, lambda x, i: F.struct(x.alias("a"), F.get(least, i + 1).alias("b"), F.get(least, i - 1).alias("before"))),
                     lambda s: s["before"].isNull() | (_slot(s["before"]) != _slot(s["a"])))

    def mark(s: Column) -> Column:
        a, b = s["a"], F.when(_slot(s["b"]) == _slot(s["a"]), s["b"])
        pair = F.when(_position(b) < _position(a), F.xxhash64(_hash(b), _hash(a))).otherwise(F.xxhash64(_hash(a), _hash(b)))
        return F.lower(F.concat(F.lpad(F.hex(_slot(a)), 2, "0"), F.substring(F.lpad(F.hex(pair), 16, "0"), 1, 6)))

    return F.transform(heads, mark)


def _units(text: Column) -> Column:
    """Hashes of what k-mers are made of: the words of a text, parted by white space,
    or its characters where words are over ``LONG_WORDS`` characters on average, as in
    writing without spaces."""
    words = F.split(text, r"[\s\u3000]+")

    def chosen(words: Column) -> Column:
        return F.when(F.length(text) > F.size(words) * LONG_WORDS, F.transform(F.split(text, ""), lambda c: F.xxhash64(c))).otherwise(
            F.transform(words, lambda w: F.xxhash64(w)))

    return let(words, chosen)


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text as an array of marks of eight hex digits: two
    for the slot, six for its pair. Null is an empty text; equal texts have
    equal fingerprints. Past 16.7 million words positions start again, so the
    order of k-mers so far apart may be taken the other way round."""
    return let(_units(F.coalesce(text, F.lit(""))), lambda units: let(F.sort_array(_kmers(units)), lambda entries: let(_least(entries), _marks)))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: of the slots that either fingerprint uses, the share whose
    pair is the same in both."""
    slots = F.size(F.array_union(F.transform(a, lambda m: F.left(m, F.lit(2))), F.transform(b, lambda m: F.left(m, F.lit(2)))))
    return F.size(F.array_intersect(a, b)) / F.greatest(slots, F.lit(1))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``marks`` (see :func:`order_minhash`) of every
    row; repeated rows get equal marks, and other columns are dropped."""
    return id_and_text(docs, id_col, text_col).withColumn("marks", order_minhash(F.col("text")))


def with_next(rows: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """Add ``next_<column>`` from the row that follows by descending ``doc_id``;
    after the last row comes the first.

    Ids are dealt into ``parts`` ranges; each range is ordered by itself, and
    its first row is also sent to the range that comes before it.
    """
    ids = rows.select("doc_id")
    steps = [i / parts for i in range(1, parts)]
    cuts = sorted(set(ids.approxQuantile("doc_id", steps, 0.25 / parts))) if steps else []
    bucket = F.lit(0)
    if cuts:
        bounds = F.array(*(F.lit(float(c)) for c in cuts))
        bucket = F.coalesce(F.size(F.filter(bounds, lambda c: c < F.col("doc_id"))), F.lit(0))
    heads = ids.groupBy(bucket.alias("bucket")).agg(F.max("doc_id").alias("head")).orderBy("bucket").collect()
    if not heads:
        return rows.withColumns({f"next_{c}": F.col(c) for c in columns})
    before = {h["head"]: heads[(i + 1) % len(heads)]["bucket"] for i, h in enumerate(heads) if h["head"] is not None}
    also = F.lit(None).cast("int")
    if before:
        schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, also int"
        sent = F.broadcast(rows.sparkSession.createDataFrame(list(before.items()), schema))  # one row a range
        rows = rows.join(sent, "doc_id", "left")
    else:
        rows = rows.withColumn("also", also)
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("copy"))
    copy = F.struct(F.col("also").alias("bucket"), F.lit(True).alias("copy"))
    dealt = rows.withColumn("at", F.explode(F.when(F.col("also").isNull(), F.array(own)).otherwise(F.array(own, copy))))
    from pyspark.sql import Window

    order = Window.partitionBy("at.bucket").orderBy("at.copy", F.desc("doc_id"))
    return (dealt.withColumns({f"next_{c}": F.coalesce(F.lead(c).over(order), F.col(c)) for c in columns})
            .where(~F.col("at.copy")).drop("at", "also"))

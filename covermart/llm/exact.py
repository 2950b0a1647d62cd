"""Exact de-duplication that shuffles only rows which may have a copy.

The first pass hashes every text and counts, for a Bloom filter's bits, how
many rows set each; bits that two or more rows set are kept. The second pass
tests every row against that filter. A row with an unset bit has no copy and
passes straight through; the others, copies and a few false alarms, are
grouped by the SHA-256 of their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.llm.columns import WHITE_SPACE, join_groups, numbered, place

#: Bits of one block: what ``bitmap_construct_agg`` builds.
BLOCK_BITS = 32768


def without_white_space(text: Column) -> Column:
    """The text that is compared: null as empty, without white space."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _bits(key: Column) -> Column:
    return F.array(F.pmod(F.shiftright(key, 15), F.lit(BLOCK_BITS)).cast("long"), F.pmod(key, F.lit(BLOCK_BITS)).cast("long"))


def repeated_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """A blocked Bloom filter of the 64-bit hashes ``key`` that may occur more
    than once: one row ``block, bits`` of 4 KiB for each of at most ``blocks``."""
    set_bits = (keys.select(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"), F.explode(_bits(F.col("key"))).alias("bit"))
                .groupBy("block", "bit").count().where("count > 1"))
    return set_bits.groupBy("block").agg(F.expr("bitmap_construct_agg(bit)").alias("bits"))


def _is_set(bits: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.shiftright(byte, 0).bitwiseAND(F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), (bit % 8).cast("int") + 1)) != 0


def _tested(docs: DataFrame, text_col: str, max_filter_mb: int, total: int) -> DataFrame:
    """``docs`` by column number, with ``key_text`` and ``repeated``."""
    rows = numbered(docs).withColumn("key_text", without_white_space(F.col(place(docs, text_col))))
    rows = rows.withColumn("key", F.xxhash64("key_text"))
    # 16 bits a row keep false alarms near 2 %; the filter's size has a fixed bound.
    blocks = max(1, min(16 * total // BLOCK_BITS + 1, max_filter_mb * 256))
    known = F.broadcast(repeated_filter(rows.select("key"), blocks))
    bit = _bits(F.col("key"))
    return (rows.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks))).join(known, "block", "left")
            .withColumn("repeated", F.coalesce(_is_set(F.col("bits"), bit[0]) & _is_set(F.col("bits"), bit[1]), F.lit(False)))
            .drop("block", "bits", "key"))


def _rank(text: Column, doc_id: Column) -> Column:
    """The least is the row that stays: most code points, then smallest id."""
    return F.struct((-F.coalesce(F.length(text.cast("string")), F.lit(0))).alias("size"), doc_id.isNull().alias("unnamed"), doc_id.alias("id"))


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          max_filter_mb: int = 64) -> DataFrame:
    """Say for every row which row of its group of equal texts stays.

    Texts are equal if they differ in white space alone; null is an empty text.
    Of equal texts the one with the most code points stays, then the smallest
    id. Returns, per input row, ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the text without white space). Rows that
    repeat an id and its text are all marked alike; a null id loses ties.

    ``max_filter_mb`` bounds the broadcast filter. Past about half a million
    rows per MB more rows shuffle; the result stays the same.
    """
    doc_id, text = F.col(place(docs, id_col)), F.col(place(docs, text_col))
    total = docs.count()
    rows = _tested(docs, text_col, max_filter_mb, total).select(
        doc_id.alias("doc_id"), F.sha2("key_text", 256).alias("text_sha256"), _rank(text, doc_id).alias("rank"), "repeated")
    single = rows.where(~F.col("repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    copies = rows.where("repeated")
    groups = copies.groupBy("text_sha256").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("group_size"))
    marked = join_groups(copies, groups, "text_sha256", "doc_id", total).select(
        "doc_id", F.col("first.id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("first.id")).alias("kept"), "text_sha256")
    return single.unionByName(marked)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          max_filter_mb: int = 64) -> DataFrame:
    """The rows that stay, whole and with the columns of ``docs``: one of each
    group of equal texts, also where rows repeat an id. Copies are reduced to
    one row per task and text before anything is shuffled."""
    columns = [f"c{i}" for i in range(len(docs.columns))]
    doc_id, text = F.col(place(docs, id_col)), F.col(place(docs, text_col))
    rows = _tested(docs, text_col, max_filter_mb, docs.count())
    single = rows.where(~F.col("repeated")).select(*columns)
    first = (rows.where("repeated").groupBy(F.sha2("key_text", 256))
             .agg(F.min_by(F.struct(*columns), _rank(text, doc_id)).alias("row")).select("row.*"))
    return single.union(first).toDF(*docs.columns)

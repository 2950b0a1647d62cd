"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that ``[\x20\x09-\x0D]`` names.
WHITE_SPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body's lambdas refer to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def numbered(df: DataFrame) -> DataFrame:
    """The same rows with columns named ``c0``, ``c1``, ... by position, so that
    no column of the caller can clash with one an operator adds."""
    return df.toDF(*(f"c{i}" for i in range(len(df.columns))))


def place(df: DataFrame, name: str) -> str:
    """The name that ``numbered`` gives to column ``name``: the first that has it."""
    return f"c{[c.lower() for c in df.columns].index(name.lower())}"


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns that scoring operators read, as ``doc_id`` and ``text``;
    a null text is an empty one, and every other column is left behind, so none
    can clash with a result column."""
    rows = numbered(docs)
    return rows.select(F.col(place(docs, id_col)).alias("doc_id"),
                       F.coalesce(F.col(place(docs, text_col)).cast("string"), F.lit("")).alias("text"))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread_by: str, total: int) -> DataFrame:
    """``rows`` joined on ``key`` to ``groups``, which has one row for each key
    and the number of its rows in ``group_size``.

    Keys that hold more than one in 2,000 of all ``total`` rows are split into
    parts of about that size, by the hash of ``spread_by``, so no task gets a
    whole large group. There are fewer than 2,000 such keys, so their list is
    small enough to broadcast.
    """
    share = max(1000, total // 2000)
    large = F.broadcast(groups.where(F.col("group_size") > share).select(key, F.ceil(F.col("group_size") / share).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(large, key, "left").withColumn("part", F.pmod(F.xxhash64(spread_by), parts).cast("int")).drop("parts")
    copies = groups.join(large, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return dealt.join(copies, [key, "part"]).drop("part")

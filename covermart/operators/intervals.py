"""Interval operators: monthly expansion and overlapping pairs.

Spark has no interval join. Both operators here turn intervals into a
bounded number of rows (one per month touched, or one per time bucket
covered) and then use ordinary generators and equi-joins, so the work is
partitioned by key and bucket rather than by key alone.

Month expansion explodes integer month offsets computed with plain
arithmetic; labels and instants are derived after the explode with ordinary
expressions, which whole-stage code generation compiles (a lambda over an
array would be evaluated element by element).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.defaults import REPORT_OFFSET
from covermart.functions.temporal import floor_div, local_date, month_start_ms

_EMPTY = "array<int>"


def _month_number(ms: Column, offset: str) -> Column:
    """Months since year 0 of the local month holding instant ``ms``."""
    d = local_date(ms, offset)
    return F.year(d) * 12 + F.month(d) - 1


def _first_of(month_number: Column) -> Column:
    return F.make_date((month_number / 12).cast("int"), F.pmod(month_number, F.lit(12)) + 1, F.lit(1))


def month_label(month_number: Column) -> Column:
    """``yyyy-MM`` of a number of months since year 0."""
    return F.substring(_first_of(month_number).cast("string"), 1, 7)


def months_touched(start: str, end: str, offset: str = REPORT_OFFSET) -> Column:
    """The local months that ``[start, end)`` overlaps, as an array of numbers of
    months since year 0; empty if ``end <= start`` or either is NULL."""
    s, e = F.col(start), F.col(end)
    return F.when(e > s, F.sequence(_month_number(s, offset), _month_number(e - F.lit(1), offset))).otherwise(F.array().cast(_EMPTY))


def first_instant(ms: Column, first_month: str, offset: str = REPORT_OFFSET) -> Column:
    """Number of the first month start at or after ``ms``, counted from the start
    of ``first_month``, which is 0; earlier ones are negative."""
    year, month = map(int, first_month.split("-"))
    number = _month_number(ms, offset)
    at_start = month_start_ms(_first_of(number), offset) == ms
    return F.when(at_start, number).otherwise(number + 1) - F.lit(year * 12 + month - 1)


def explode_months_touched(df: DataFrame, start: str, end: str, offset: str = REPORT_OFFSET) -> DataFrame:
    """One row per local month that ``[start, end)`` overlaps, with ``month``
    (``yyyy-MM``), ``month_start`` and ``month_end`` instants. Rows with
    ``end <= start`` produce none."""
    out = df.select("*", F.explode(months_touched(start, end, offset)).alias("_mn"))
    first = _first_of(F.col("_mn"))
    return (out.withColumn("month", F.substring(first.cast("string"), 1, 7))
            .withColumn("month_start", month_start_ms(first, offset))
            .withColumn("month_end", month_start_ms(F.add_months(first, 1), offset))
            .drop("_mn"))


def explode_month_instants(df: DataFrame, start: Column, end: Column | None, first_month: str,
                           count: int, offset: str = REPORT_OFFSET, end_inclusive: bool = False) -> DataFrame:
    """One row per reported month-start instant ``t`` (``count`` months from
    ``first_month``) with ``start <= t < end`` (``t <= end`` when
    ``end_inclusive``; no upper bound when ``end`` is None), adding ``month``
    (``yyyy-MM``) and ``t``.

    A row yields at most ``count`` rows, a bound set by the parameters, never
    by the data.
    """
    y0, m0 = map(int, first_month.split("-"))
    base = y0 * 12 + m0 - 1
    first_date = F.lit(dt.date(y0, m0, 1))

    def instant(i: Column) -> Column:
        return month_start_ms(F.add_months(first_date, i), offset)

    i_start = _month_number(start, offset) - F.lit(base)
    lo = F.when(instant(i_start) < start, i_start + 1).otherwise(i_start)
    if end is None:
        hi = F.lit(count - 1)
        defined = start.isNotNull()
    else:
        i_end = _month_number(end, offset) - F.lit(base)
        hi = i_end if end_inclusive else F.when(instant(i_end) == end, i_end - 1).otherwise(i_end)
        defined = start.isNotNull() & end.isNotNull()
    lo = F.greatest(lo, F.lit(0))
    hi = F.least(hi, F.lit(count - 1))
    seq = F.when(defined & (lo <= hi), F.sequence(lo, hi)).otherwise(F.array().cast(_EMPTY))
    out = df.select("*", F.explode(seq).alias("_mi"))
    first = F.add_months(first_date, F.col("_mi"))
    return (out.withColumn("month", F.substring(first.cast("string"), 1, 7))
            .withColumn("t", month_start_ms(first, offset))
            .drop("_mi"))


def overlapping_pairs(df: DataFrame, key: str, id_col: str, start: str, end: str,
                      bucket_ms: int = 90 * 86_400_000) -> DataFrame:
    """Pairs of rows with the same ``key`` whose half-open periods overlap.

    Output: ``key, id_a, id_b, overlap_ms`` with ``id_a < id_b``, each pair
    once. Empty periods never overlap.

    Each overlapping pair has an "earlier" member ``a`` (smaller start; ties
    by id) whose period contains the later member's start. Member ``a`` is
    listed once per time bucket its period covers; member ``b`` only in the
    bucket of its start. The equi-join on ``(key, bucket)`` therefore
    compares only rows that share a bucket, so a key with many successive
    versions does not produce all pairs of its rows, and each overlapping
    pair meets in exactly one bucket.
    """
    base = (df.select(F.col(key).alias("_key"), F.col(id_col).alias("_id"),
                      F.col(start).alias("_s"), F.col(end).alias("_e"))
            .filter(F.col("_e") > F.col("_s")))
    covers = base.select(
        "*", F.explode(F.sequence(floor_div(F.col("_s"), bucket_ms),
                                  floor_div(F.col("_e") - F.lit(1), bucket_ms))).alias("_bucket"))
    starts = base.select(*[F.col(c).alias(c + "_b") for c in ("_key", "_id", "_s", "_e")],
                         floor_div(F.col("_s"), bucket_ms).alias("_bucket_b"))
    a_first = (F.col("_s") < F.col("_s_b")) | ((F.col("_s") == F.col("_s_b")) & (F.col("_id") < F.col("_id_b")))
    pairs = covers.join(
        starts,
        (F.col("_key") == F.col("_key_b")) & (F.col("_bucket") == F.col("_bucket_b"))
        & a_first & (F.col("_s_b") < F.col("_e")),
        "inner")
    return pairs.select(
        F.col("_key").alias(key),
        F.least("_id", "_id_b").alias("id_a"),
        F.greatest("_id", "_id_b").alias("id_b"),
        (F.least("_e", "_e_b") - F.greatest("_s", "_s_b")).alias("overlap_ms"))


def covering_period(points: DataFrame, point_id: str, key: str, at: str, periods: DataFrame,
                    start: str, end: str, order: list[str], payload: list[str]) -> DataFrame:
    """For each point, the period of the same ``key`` that holds its own instant.

    A period holds an instant if ``start <= at < end``. Of several, the one with the
    greatest ``order`` columns counts. Returns ``point_id`` and, of that period,
    ``order`` and ``payload``; points in no period have no row. Each task reduces a
    point's periods to one before they are shuffled by ``point_id``.
    """
    wanted = list(dict.fromkeys([*order, *payload]))
    held = periods.select(F.col(key).alias("_key"), F.col(start).alias("_start"), F.col(end).alias("_end"),
                          F.struct(*wanted).alias("_period"))
    inside = (F.col(key) == F.col("_key")) & (F.col("_start") <= F.col(at)) & (F.col(at) < F.col("_end"))
    return (points.select(point_id, key, at).join(held, inside)
            .groupBy(point_id).agg(F.max("_period").alias("_period")).select(point_id, "_period.*"))

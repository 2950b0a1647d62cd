"""Valid-time and system-time predicates and calendar labels on epoch milliseconds.

Instants stay ``bigint`` milliseconds so that comparisons with parameters are
pushed into the Parquet scan. Calendar labels are computed at a fixed UTC
offset with integer arithmetic and ``date`` values, which makes them
independent of the session time zone and its daylight-saving rules.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from covermart.defaults import DAY_MS, REPORT_OFFSET

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def offset_ms(offset: str = REPORT_OFFSET) -> int:
    """Milliseconds east of UTC of a ``+HH:MM`` / ``-HH:MM`` offset."""
    m = re.fullmatch(r"([+-])(\d{2}):(\d{2})", offset)
    if not m:
        raise ValueError(f"expected an offset like -07:00, got {offset!r}")
    sign = -1 if m.group(1) == "-" else 1
    return sign * (int(m.group(2)) * 3_600_000 + int(m.group(3)) * 60_000)


def floor_div(col: ColumnOrName, divisor: int) -> Column:
    """Exact floor division of a ``bigint`` column by a positive integer."""
    c = _c(col)
    return ((c - F.pmod(c, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def whole_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Complete days from ``start`` to ``end``: ``floor((end - start) / 1 day)``."""
    return floor_div(_c(end) - _c(start), DAY_MS)


def to_millis(date: str, offset: str = REPORT_OFFSET) -> int:
    """Epoch milliseconds of local midnight of ``yyyy-MM-dd`` at a fixed offset
    (for report parameters: ``to_millis("2022-11-22")`` is 1669100400000)."""
    import datetime as dt

    days = (dt.date.fromisoformat(date) - dt.date(1970, 1, 1)).days
    return days * DAY_MS - offset_ms(offset)


def now_millis() -> int:
    """The current instant in epoch milliseconds, for reports run "as of now"."""
    import time

    return int(time.time() * 1000)


# ---- slices ---------------------------------------------------------------
def in_window(ts: ColumnOrName, start: int, end: int, closed: bool = False) -> Column:
    """``start <= ts < end``, or ``start <= ts <= end`` when ``closed``."""
    c = _c(ts)
    upper = c <= F.lit(end) if closed else c < F.lit(end)
    return (c >= F.lit(start)) & upper


def valid_at(start: ColumnOrName, end: ColumnOrName, t: int, bounds: str = "[)") -> Column:
    """Valid-time slice: ``t`` lies in the interval with the given bound style."""
    s, e, tl = _c(start), _c(end), F.lit(t)
    lower = s <= tl if bounds[0] == "[" else s < tl
    upper = e >= tl if bounds[1] == "]" else e > tl
    return lower & upper


def overlaps_closed(start: ColumnOrName, end: ColumnOrName, w_start: int, w_end: int) -> Column:
    """The interval touches the closed window ``[w_start, w_end]``."""
    return (_c(start) <= F.lit(w_end)) & (_c(end) >= F.lit(w_start))


def current(replaced: ColumnOrName = "replaced_timestamp") -> Column:
    """The version has not been replaced."""
    return _c(replaced).isNull()


def known_at(t: int, recorded: ColumnOrName = "created_timestamp",
             replaced: ColumnOrName = "replaced_timestamp", strict: bool = False) -> Column:
    """System-time slice: recorded by ``t`` (strictly before when ``strict``)
    and not replaced by then."""
    rec = _c(recorded) < F.lit(t) if strict else _c(recorded) <= F.lit(t)
    rep = _c(replaced)
    return rec & (rep.isNull() | (rep > F.lit(t)))


def overlap_ms(start: ColumnOrName, end: ColumnOrName, w_start: ColumnOrName | int,
               w_end: ColumnOrName | int) -> Column:
    """Length in ms of the intersection of ``[start, end)`` and ``[w_start, w_end)``, at least 0."""
    ws = F.lit(w_start) if isinstance(w_start, int) else _c(w_start)
    we = F.lit(w_end) if isinstance(w_end, int) else _c(w_end)
    return F.greatest(F.least(_c(end), we) - F.greatest(_c(start), ws), F.lit(0).cast("bigint"))


# ---- calendar labels at a fixed offset ------------------------------------
def local_date(ms: ColumnOrName, offset: str = REPORT_OFFSET) -> Column:
    """Calendar date of an instant at a fixed UTC offset (``date``; NULL stays NULL)."""
    return F.date_from_unix_date(floor_div(_c(ms) + F.lit(offset_ms(offset)), DAY_MS).cast("int"))


def format_ymd(ms: ColumnOrName, offset: str = REPORT_OFFSET, sep: str = "") -> Column:
    """``yyyyMMdd`` (or ``yyyy-MM-dd`` with ``sep='-'``) at a fixed offset."""
    iso = local_date(ms, offset).cast("string")
    return iso if sep == "-" else F.regexp_replace(iso, "-", sep)


def format_month(ms: ColumnOrName, offset: str = REPORT_OFFSET) -> Column:
    """``yyyy-MM`` of an instant at a fixed offset."""
    return F.substring(local_date(ms, offset).cast("string"), 1, 7)


def local_year(ms: ColumnOrName, offset: str = REPORT_OFFSET) -> Column:
    return F.year(local_date(ms, offset))


def month_start_ms(date_col: ColumnOrName, offset: str = REPORT_OFFSET) -> Column:
    """Instant of local midnight on the first day of the month of a ``date``."""
    first = F.trunc(_c(date_col), "month")
    return F.unix_date(first).cast("bigint") * F.lit(DAY_MS) - F.lit(offset_ms(offset))


def month_starts(first_month: str, count: int, offset: str = REPORT_OFFSET) -> list[tuple[str, int]]:
    """``(yyyy-MM, instant)`` for ``count`` consecutive months from ``first_month``.

    A small parameter-sized list (one entry per reported month), computed
    on the driver from the parameters alone.
    """
    import datetime as dt

    year, month = map(int, first_month.split("-"))
    out = []
    for _ in range(count):
        days = (dt.date(year, month, 1) - dt.date(1970, 1, 1)).days
        out.append((f"{year:04d}-{month:02d}", days * DAY_MS - offset_ms(offset)))
        month += 1
        if month == 13:
            year, month = year + 1, 1
    return out

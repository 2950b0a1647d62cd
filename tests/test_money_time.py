"""Exact proration, whole days and calendar labels at a fixed offset."""

from decimal import Decimal

from pyspark.sql import functions as F

from covermart.functions.money import prorate
from covermart.functions.temporal import format_month, format_ymd, month_starts, whole_days


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).collect()[0]["v"]


def test_prorate_rounds_half_away_from_zero_exactly(spark):
    amount = F.lit(Decimal("0.01")).cast("decimal(18,2)")
    # 0.01 x 15767999999 / 31536000000 is just under half a cent.
    assert one(spark, prorate(amount, F.lit(15767999999), F.lit(31536000000))) == Decimal("0.00")
    assert one(spark, prorate(amount, F.lit(15768000000), F.lit(31536000000))) == Decimal("0.01")
    for sign in (1, -1):
        a = F.lit(Decimal(sign)).cast("decimal(18,2)")
        assert one(spark, prorate(a, F.lit(7), F.lit(8))) == Decimal("0.88") * sign
        assert one(spark, prorate(a, F.lit(1), F.lit(8))) == Decimal("0.13") * sign


def test_prorate_null_for_empty_period_and_uncapped(spark):
    a = F.lit(Decimal("1200.00")).cast("decimal(18,2)")
    assert one(spark, prorate(a, F.lit(5), F.lit(0))) is None
    assert one(spark, prorate(a, F.lit(390), F.lit(360))) == Decimal("1300.00")
    assert one(spark, prorate(a, F.lit(270), F.lit(360), scale=6, precision=28)) == Decimal("900.000000")


def test_whole_days_floor(spark):
    day = 86_400_000
    assert one(spark, whole_days(F.lit(0), F.lit(day - 1))) == 0
    assert one(spark, whole_days(F.lit(0), F.lit(90 * day + day // 2))) == 90
    assert one(spark, whole_days(F.lit(day), F.lit(0))) == -1


def test_dates_at_fixed_offset_ignore_session_zone(spark):
    for zone in ("UTC", "America/Sao_Paulo", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert one(spark, format_ymd(F.lit(1659326400000))) == "20220731"
        assert one(spark, format_ymd(F.lit(1659326400000), "+00:00")) == "20220801"
        assert one(spark, format_ymd(F.lit(1669100400000), sep="-")) == "2022-11-22"
        assert one(spark, format_month(F.lit(1669100399999))) == "2022-11"
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert one(spark, format_ymd(F.lit(None).cast("bigint"))) is None


def test_month_starts():
    starts = month_starts("2022-11", 3)
    assert starts == [("2022-11", 1667286000000), ("2022-12", 1669878000000), ("2023-01", 1672556400000)]


def test_to_millis_matches_defaults():
    from covermart import defaults as D
    from covermart.functions.temporal import to_millis

    assert to_millis("2022-11-22") == D.AS_OF
    assert to_millis("2022-01-01") == D.H1_START
    assert to_millis("2022-08-01", "+00:00") == 1659312000000


def test_month_instant_boundaries(spark):
    from covermart.operators.intervals import explode_month_instants, explode_months_touched

    nov, dec, jan = 1667286000000, 1669878000000, 1672556400000  # month starts at -07:00
    rows = [("exact", nov, jan), ("inside", nov + 1, jan + 1), ("empty", dec, dec), ("open", dec, None),
            ("before", 0, nov + 1), ("null", None, jan)]
    df = spark.createDataFrame(rows, "k string, s bigint, e bigint")

    def months(end_inclusive=False):
        out = explode_month_instants(df, F.col("s"), F.col("e"), "2022-11", 3, end_inclusive=end_inclusive)
        got = {}
        for r in out.collect():
            got.setdefault(r.k, []).append((r.month, r.t))
        return {k: sorted(v) for k, v in got.items()}

    half_open = months()
    assert half_open["exact"] == [("2022-11", nov), ("2022-12", dec)]
    assert half_open["inside"] == [("2022-12", dec), ("2023-01", jan)]
    assert half_open["before"] == [("2022-11", nov)]
    assert "empty" not in half_open and "null" not in half_open
    closed = months(end_inclusive=True)
    assert closed["exact"] == [("2022-11", nov), ("2022-12", dec), ("2023-01", jan)]
    assert closed["empty"] == [("2022-12", dec)]
    unbounded = explode_month_instants(df.filter("k = 'open'"), F.col("s"), None, "2022-11", 3)
    assert sorted(r.month for r in unbounded.collect()) == ["2022-12", "2023-01"]

    touched = explode_months_touched(df.filter("k = 'inside'"), "s", "e")
    assert sorted((r.month, r.month_start, r.month_end) for r in touched.collect()) == [
        ("2022-11", nov, dec), ("2022-12", dec, jan), ("2023-01", jan, 1675234800000)]

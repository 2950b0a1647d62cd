"""Premium reports: written, earned and unearned premium, and premium checks.

Aggregations that end at product or policy grain are pre-aggregated at the
finest key the join needs (usually the policy) before joining dimension
rows, so a policy holding a large share of the versions or ledger lines is
reduced inside each task and never shuffled whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from covermart import defaults as D
from covermart.functions.money import from_share, prorate, share
from covermart.functions.temporal import (
    format_month, format_ymd, in_window, known_at, month_start_ms, now_millis, overlap_ms, whole_days)
from covermart.operators.intervals import explode_months_touched, first_instant, month_label
from covermart.sources.mart import Mart

SUM = DecimalType(28, 2)


def _policies(m: Mart, *cols: str) -> DataFrame:
    return m.policy.select(F.col("locator").alias("policy_locator"), *cols)


def written_population(m: Mart, start: int, end: int) -> DataFrame:
    """Current peril versions issued in ``[start, end)``."""
    return m.peril_characteristics.filter(
        F.col("replaced_timestamp").isNull() & in_window("issued_timestamp", start, end))


def gwp_by_policy(m: Mart, start: int = D.WINDOW_START, end: int = D.WINDOW_END) -> DataFrame:
    """Gross written premium per existing policy over the written population."""
    per_policy = (written_population(m, start, end).groupBy("policy_locator")
                  .agg(F.sum("premium").alias("gwp")))
    return per_policy.join(_policies(m), "policy_locator", "left_semi")


def gwp_by_product(m: Mart, start: int = D.WINDOW_START, end: int = D.WINDOW_END) -> DataFrame:
    """Gross written premium per product; currencies are added together."""
    per_policy = (written_population(m, start, end).groupBy("policy_locator")
                  .agg(F.sum("premium").alias("_gwp")))
    return (per_policy.join(_policies(m, "product_name"), "policy_locator")
            .groupBy("product_name").agg(F.sum("_gwp").cast(SUM).alias("gwp")))


def gwp_detail(m: Mart, start: int = D.WINDOW_START, end: int = D.WINDOW_END) -> DataFrame:
    """The written population as detail rows with product, exposure and peril names."""
    pc = written_population(m, start, end).select(
        "premium", "policy_locator", "peril_locator", "exposure_characteristics_locator",
        F.col("locator").alias("peril_characteristics_locator"))
    ec = m.exposure_characteristics.select(
        F.col("locator").alias("exposure_characteristics_locator"), "exposure_locator")
    exposures = m.exposure.select(F.col("locator").alias("exposure_locator"),
                                  F.col("name").alias("exposure_name"))
    perils = m.perils().select("peril_locator", "peril_name")
    return (pc.join(ec, "exposure_characteristics_locator").join(exposures, "exposure_locator")
            .join(perils, "peril_locator")
            .join(_policies(m, "product_name"), "policy_locator")
            .select("premium", "product_name", "policy_locator", "exposure_name", "peril_name",
                    "peril_characteristics_locator"))


def top_policies_by_gwp(m: Mart, start: int = D.WINDOW_START, end: int = D.WINDOW_END,
                        k: int = 10) -> DataFrame:
    """The ``k`` policies with the greatest written premium per product.

    The rank filter is planned as a group limit: each task keeps only its
    top ``k`` per product before the shuffle, so the window never sees a
    whole product.
    """
    ranked = gwp_by_policy(m, start, end).join(_policies(m, "product_name"), "policy_locator")
    w = Window.partitionBy("product_name").orderBy(F.col("gwp").desc(), F.col("policy_locator").asc())
    return (ranked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("product_name", F.col("rank").cast("int").alias("rank"), "policy_locator",
                    F.col("gwp").cast(SUM).alias("gwp")))


def written_premium_by_month(m: Mart, offset: str = D.REPORT_OFFSET) -> DataFrame:
    """Gross written premium per product, currency and month of issue (current versions)."""
    per_policy = (m.peril_characteristics
                  .filter(F.col("issued_timestamp").isNotNull() & F.col("replaced_timestamp").isNull())
                  .groupBy("policy_locator", format_month("issued_timestamp", offset).alias("month"))
                  .agg(F.sum("premium").alias("_gwp"), F.count(F.lit(1)).alias("_n")))
    return (per_policy.join(_policies(m, "product_name", "currency"), "policy_locator")
            .groupBy("product_name", "currency", "month")
            .agg(F.sum("_gwp").cast(SUM).alias("gwp"), F.sum("_n").cast("bigint").alias("version_count")))


def earned_premium_by_month(m: Mart, offset: str = D.REPORT_OFFSET) -> DataFrame:
    """Premium earned per calendar month, spreading each current issued version's
    premium evenly over its coverage in milliseconds.

    A version is expanded into the months it touches (bounded by its term),
    each piece is computed in double precision, and the pieces are summed
    per policy and month before the policy join.
    """
    pc = explode_months_touched(
        m.peril_characteristics
        .filter(F.col("issued_timestamp").isNotNull() & F.col("replaced_timestamp").isNull()
                & (F.col("end_timestamp") > F.col("start_timestamp")))
        .select("policy_locator", "premium", "start_timestamp", "end_timestamp"),
        "start_timestamp", "end_timestamp", offset)
    piece = (pc.select("policy_locator", "month", "premium",
                       (F.col("end_timestamp") - F.col("start_timestamp")).alias("_period"),
                       overlap_ms("start_timestamp", "end_timestamp", F.col("month_start"),
                                  F.col("month_end")).alias("_ov"))
             .filter(F.col("_ov") > 0)
             .select("policy_locator", "month",
                     share(F.col("premium"), F.col("_ov"), F.col("_period")).alias("_earned")))
    per_policy = piece.groupBy("policy_locator", "month").agg(F.sum("_earned").alias("_earned"))
    return (per_policy.join(_policies(m, "product_name", "currency"), "policy_locator")
            .groupBy("product_name", "currency", "month")
            .agg(from_share(F.sum("_earned")).alias("earned_premium")))


def earned_premium(m: Mart, as_of: int | None = D.AS_OF) -> DataFrame:
    """Per policy and peril, premium earned as of ``as_of`` in whole days.

    Versions issued and started strictly before ``as_of`` and not replaced by
    then. A version that has ended earns its whole premium; a running one
    earns ``premium * days(start, as_of) / days(start, end)``, rounded
    exactly to 6 places, NULL for a term under one day. ``as_of=None``
    means now.
    """
    as_of = now_millis() if as_of is None else as_of
    pc = m.peril_characteristics.filter(
        known_at(as_of, recorded="issued_timestamp", strict=True)
        & (F.col("start_timestamp") < F.lit(as_of)))
    pc = pc.join(_policies(m), "policy_locator", "left_semi")
    running = prorate(F.col("premium"), whole_days("start_timestamp", F.lit(as_of)),
                      whole_days("start_timestamp", "end_timestamp"), scale=6, precision=28)
    earned = F.when(F.col("end_timestamp") <= F.lit(as_of),
                    F.col("premium").cast(DecimalType(28, 6))).otherwise(running)
    return (pc.groupBy("policy_locator", "peril_locator")
            .agg(F.sum(earned).cast(DecimalType(38, 6)).alias("earned_premium")))


def _unearned_lines(m: Mart, as_of: int, currency_decimals: int, clamp: bool = False) -> DataFrame:
    """Premium lines on invoices created by ``as_of``, with per-line earned and
    unearned amounts and the invoice's policy. Unearned time is not capped at
    the coverage length unless ``clamp`` (so cover billed before it starts can
    show more unearned than billed)."""
    inv = (m.invoice.filter(F.col("created_timestamp") <= F.lit(as_of))
           .select(F.col("locator").alias("invoice_locator"), "policy_locator"))
    lines = (m.ledger("invoice_locator", "type", "amount", "start_timestamp", "end_timestamp", within=inv)
             .filter(F.col("type") == "premium"))
    period = F.col("end_timestamp") - F.col("start_timestamp")
    remaining = F.greatest(F.col("end_timestamp") - F.lit(as_of), F.lit(0).cast("bigint"))
    if clamp:
        remaining = F.least(remaining, period)
    unearned = prorate(F.col("amount"), remaining, period, scale=currency_decimals)
    return lines.join(inv, "invoice_locator").select(
        "policy_locator", "amount", unearned.alias("unearned"),
        (F.col("amount") - unearned).cast(DecimalType(18, max(currency_decimals, 2))).alias("earned"))


def unearned_premium_receivable(m: Mart, as_of: int = D.AS_OF, currency_decimals: int = 2,
                                include_fully_earned: bool = False, clamp: bool = False) -> DataFrame:
    """Per policy: total, earned and unearned premium at ``as_of``, prorated by
    milliseconds and rounded per line (not capped at the line amount unless
    ``clamp``)."""
    per_policy = _unearned_lines(m, as_of, currency_decimals, clamp).groupBy("policy_locator").agg(
        F.sum("amount").alias("total_amount"), F.sum("earned").alias("earned_amount"),
        F.sum("unearned").alias("unearned_amount"))
    out = per_policy.join(_policies(m, "product_name"), "policy_locator")
    if not include_fully_earned:
        out = out.filter(F.col("unearned_amount").isNotNull() & (F.col("unearned_amount") != 0))
    sum_t = DecimalType(28, max(currency_decimals, 2))
    return (out.select("policy_locator", "product_name",
                       F.col("total_amount").cast(sum_t).alias("total_amount"),
                       F.col("earned_amount").cast(sum_t).alias("earned_amount"),
                       F.col("unearned_amount").cast(sum_t).alias("unearned_amount"))
            .orderBy("policy_locator"))


def unearned_premium_by_product(m: Mart, as_of: int = D.AS_OF, currency_decimals: int = 2) -> DataFrame:
    """Unearned premium receivable at ``as_of`` per product and currency."""
    per_policy = _unearned_lines(m, as_of, currency_decimals).groupBy("policy_locator").agg(
        F.sum("amount").alias("_t"), F.sum("earned").alias("_e"), F.sum("unearned").alias("_u"))
    sum_t = DecimalType(28, max(currency_decimals, 2))
    return (per_policy.join(_policies(m, "product_name", "currency"), "policy_locator")
            .groupBy("product_name", "currency")
            .agg(F.sum("_t").cast(sum_t).alias("total_amount"),
                 F.sum("_e").cast(sum_t).alias("earned_amount"),
                 F.sum("_u").cast(sum_t).alias("unearned_amount"),
                 F.count(F.lit(1)).alias("policy_count")))


def issued_written_premium(m: Mart, start: int = D.H1_START, end: int = D.H1_END,
                           as_of: int = D.H1_END, offset: str = D.REPORT_OFFSET) -> DataFrame:
    """For policies issued in the closed window, per peril: coverage envelope and
    total premium of the versions on record at ``as_of``."""
    per_peril = (m.peril_characteristics.filter(known_at(as_of))
                 .groupBy("peril_locator")
                 .agg(F.min("start_timestamp").alias("_s"), F.max("end_timestamp").alias("_e"),
                      F.sum("premium").alias("premium")))
    issued = (m.policy.filter(in_window("issued_timestamp", start, end, closed=True))
              .select(F.col("locator").alias("policy_locator")))
    perils = m.perils().join(issued, "policy_locator", "left_semi")
    return (per_peril.join(perils, "peril_locator")
            .select("policy_locator", F.col("exposure_name").alias("exp_name"),
                    F.col("exposure_locator").alias("exp_locator"),
                    F.col("peril_name").alias("per_name"), F.col("peril_locator").alias("per_locator"),
                    format_ymd("_s", offset, "-").alias("effective_date"),
                    format_ymd("_e", offset, "-").alias("expiry_date"),
                    F.col("premium").cast(SUM).alias("premium"))
            .orderBy("policy_locator"))


def retroactive_premium_changes(m: Mart, t1: int = D.H1_END, t2: int = D.AS_OF) -> DataFrame:
    """Policies whose premium on record differs between ``t1`` and ``t2``.

    One pass with two conditional sums per policy.
    """
    pc = m.peril_characteristics.filter(F.col("created_timestamp") <= F.lit(max(t1, t2)))
    zero = F.lit(0).cast(SUM)
    at = lambda t: F.coalesce(F.sum(F.when(known_at(t), F.col("premium"))), zero).cast(SUM)
    per_policy = pc.groupBy("policy_locator").agg(at(t1).alias("premium_t1"), at(t2).alias("premium_t2"))
    return (per_policy.filter(F.col("premium_t1") != F.col("premium_t2"))
            .withColumn("change", (F.col("premium_t2") - F.col("premium_t1")).cast(SUM)))


def premium_ledger_reconciliation(m: Mart) -> DataFrame:
    """Each issued peril version's stated premium beside the premium booked in the ledger."""
    booked = (m.ledger("peril_characteristics_locator", "type", "amount")
              .filter((F.col("type") == "premium") & F.col("peril_characteristics_locator").isNotNull())
              .groupBy("peril_characteristics_locator")
              .agg(F.sum("amount").alias("_booked"), F.count(F.lit(1)).alias("_lines")))
    pc = (m.peril_characteristics.filter(F.col("issued_timestamp").isNotNull())
          .select(F.col("locator").alias("peril_characteristics_locator"), "policy_locator", "premium",
                  F.col("replaced_timestamp").isNotNull().alias("replaced")))
    ledger = F.coalesce(F.col("_booked"), F.lit(0).cast(SUM)).cast(SUM)
    return (pc.join(booked, "peril_characteristics_locator", "left")
            .select("peril_characteristics_locator", "policy_locator", "premium",
                    ledger.alias("ledger_premium"),
                    F.coalesce("_lines", F.lit(0).cast("bigint")).alias("line_count"),
                    (ledger - F.col("premium")).cast(SUM).alias("difference"), "replaced"))


def approx_premium_quantiles(m: Mart, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 premium per peril name (current issued versions).

    ``percentile_approx`` keeps a mergeable sketch per task (relative rank
    error ``1/accuracy``), so no group is sorted whole.
    """
    pc = (m.peril_characteristics
          .filter(F.col("issued_timestamp").isNotNull() & F.col("replaced_timestamp").isNull())
          .select("peril_locator", "premium"))
    named = pc.join(m.perils().select("peril_locator", "peril_name"), "peril_locator")
    q = F.percentile_approx("premium", [0.5, 0.9, 0.99], accuracy)
    money = DecimalType(18, 2)
    return (named.groupBy("peril_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("peril_name", "n", F.col("_q")[0].cast(money).alias("p50"),
                    F.col("_q")[1].cast(money).alias("p90"), F.col("_q")[2].cast(money).alias("p99")))


def unearned_premium_rollforward(m: Mart, offset: str = D.REPORT_OFFSET) -> DataFrame:
    """Per product, currency and month: opening unearned premium, premium
    written (issued) and earned in the month, and closing unearned premium.

    Written and earned follow :func:`written_premium_by_month` and
    :func:`earned_premium_by_month` over current issued versions; closing
    unearned is cumulative written minus cumulative earned, to six decimal
    places. The running sums
    are windows over the monthly totals (a handful of rows per product and
    currency), never over detail rows.
    """
    written = written_premium_by_month(m, offset).select(
        "product_name", "currency", "month", F.col("gwp").alias("written_premium"))
    earned = earned_premium_by_month(m, offset)
    monthly = (written.join(earned, ["product_name", "currency", "month"], "full")
               .select("product_name", "currency", "month",
                       F.coalesce("written_premium", F.lit(0).cast(SUM)).alias("written_premium"),
                       F.coalesce("earned_premium", F.lit(0.0)).alias("earned_premium")))
    upto = (Window.partitionBy("product_name", "currency").orderBy("month")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    closing = (F.sum(F.col("written_premium").cast("double")).over(upto)
               - F.sum("earned_premium").over(upto))
    # Balances are differences of running double sums; six places drop the
    # floating-point residue (a balance of 1e-12 is zero).
    return (monthly.withColumn("_closing", closing)
            .withColumn("closing_unearned", F.round("_closing", 6))
            .withColumn("opening_unearned", F.round(F.col("_closing") - F.col("written_premium").cast("double")
                                                    + F.col("earned_premium"), 6))
            .select("product_name", "currency", "month", "opening_unearned", "written_premium",
                    "earned_premium", "closing_unearned"))


def booked_earned_premium_by_month(m: Mart, first_month: str = D.FIRST_MONTH, months: int = D.MONTH_COUNT,
                                   offset: str = D.REPORT_OFFSET) -> DataFrame:
    """Earned premium to book in each month's accounts, per product and currency.

    ``earned_current`` is earned within the month by the versions on record at its end.
    ``earned_prior`` corrects earlier months: what versions recorded in the month had
    earned before it, less what versions replaced in it had. Together, over all
    months, they are the change in total earned premium on record.

    A version has rows only for the months in which it earns, is issued or is
    replaced, and these are summed in each task before the shuffle.
    """
    def month_of(ms: str | Column) -> Column:
        return first_instant((F.col(ms) if isinstance(ms, str) else ms) + F.lit(1), first_month, offset) - 1

    versions = (m.peril_characteristics.filter(F.col("issued_timestamp").isNotNull())
                .select("policy_locator", "premium", "start_timestamp", "end_timestamp", month_of("issued_timestamp").alias("issued"),
                        # Replaced at a month's first instant, it is off record at the end of the month before.
                        (first_instant(F.col("replaced_timestamp"), first_month, offset) - 1).alias("replaced"),
                        month_of("start_timestamp").alias("begun"),
                        month_of(F.greatest("start_timestamp", F.col("end_timestamp") - 1)).alias("ended"))
                .join(_policies(m, "product_name", "currency"), "policy_locator"))
    low = F.greatest("begun", "issued", F.lit(0))
    high = F.least("ended", F.col("replaced") - 1, F.lit(months - 1))
    earning = F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
    changing = F.filter(F.array("issued", "replaced"), lambda i: (i >= 0) & (i < months))
    # Month -1 has no amounts: it keeps products whose versions lie outside the months.
    rows = versions.withColumn("i", F.explode(F.array_union(F.array(F.lit(-1)), F.array_union(earning, changing))))
    year, month = map(int, first_month.split("-"))
    first = F.lit(dt.date(year, month, 1))

    def earned(i: Column) -> Column:
        t = month_start_ms(F.add_months(first, i), offset)
        partly = prorate(F.col("premium"), t - F.col("start_timestamp"), F.col("end_timestamp") - F.col("start_timestamp"))
        return F.when(t <= F.col("start_timestamp"), F.lit(0)).when(t >= F.col("end_timestamp"), F.col("premium")).otherwise(partly)

    kept = F.col("replaced").isNull()
    i = F.col("i")
    at_start = (i > F.col("issued")) & (kept | (i <= F.col("replaced")))
    at_end = (i >= F.col("issued")) & (kept | (i < F.col("replaced")))
    rows = (rows.withColumn("before", earned(i)).withColumn("after", earned(i + 1))
            .select("product_name", "currency", "i", F.when((i >= 0) & at_end, F.col("after") - F.col("before")).alias("current"),
                    F.when((i >= 0) & at_end & ~at_start, F.col("before")).when((i >= 0) & at_start & ~at_end, -F.col("before")).alias("prior")))
    sums = rows.groupBy("product_name", "currency", "i").agg(F.sum("current").alias("current"), F.sum("prior").alias("prior"))
    series = (sums.groupBy("product_name", "currency")
              .agg(F.map_from_entries(F.collect_list(F.struct("i", F.struct("current", "prior")))).alias("sums"))
              .select("product_name", "currency", "sums", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("i")))

    def amount(part: str) -> Column:
        return F.coalesce(F.try_element_at("sums", F.col("i"))[part], F.lit(0)).cast(SUM)

    return (series.select("product_name", "currency", month_label(F.col("i") + F.lit(year * 12 + month - 1)).alias("month"),
                          amount("current").alias("earned_current"), amount("prior").alias("earned_prior"))
            .withColumn("earned_booked", (F.col("earned_current") + F.col("earned_prior")).cast(SUM)))

"""Claims reports: claims and reserves as of an instant, payables with reversals,
payment totals, the paid-loss triangle, lifecycle, frequency and loss ratio.

A claim's revisions are an array inside the claim row, so "latest version
at an instant" is a higher-order function on that row: no window and no
shuffle, however many revisions a claim has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from covermart import defaults as D
from covermart.functions.money import from_share, share
from covermart.functions.temporal import floor_div, in_window, local_year, overlap_ms
from covermart.operators.intervals import covering_period
from covermart.operators.latest import latest_element, latest_per_key
from covermart.operators.lookup import match_reversals
from covermart.sources.mart import Mart

SUM = DecimalType(28, 2)


def _zero():
    return F.lit(0).cast(SUM)


def _versions_by(as_of: int) -> Column:
    return F.filter(F.coalesce(F.col("versions"), F.array()),
                    lambda v: v["created_timestamp"] <= F.lit(as_of))


def status_by_highest_id(as_of: int) -> Column:
    """Claim status of the highest-id version created by ``as_of`` (NULL if none)."""
    return latest_element(F.col("versions"), ["id"],
                          lambda v: v["created_timestamp"] <= F.lit(as_of))["claim_status"]


def claims_report(m: Mart, as_of: int = D.AS_OF) -> DataFrame:
    """Live claims created by ``as_of``, each with its newest version(s) at that
    instant (ties kept), times its sub-claims (NULLs when none)."""
    vs = _versions_by(as_of)
    newest = F.array_max(F.transform(vs, lambda v: v["created_timestamp"]))
    claims = (m.claim.filter((F.col("created_timestamp") <= F.lit(as_of)) & ~F.col("discarded"))
              .select(F.col("locator").alias("claim_locator"), "policy_locator", "created_timestamp",
                      "product_name",
                      F.explode(F.filter(vs, lambda v: v["created_timestamp"] == newest)).alias("_v")))
    subs = m.sub_claim.select("claim_locator", F.col("locator").alias("sub_claim_locator"),
                              "loss_reserve_id", "expense_reserve_id")
    pol = m.policy.select(F.col("locator").alias("policy_locator"), "policyholder_locator")
    return (claims.join(subs, "claim_locator", "left").join(pol, "policy_locator")
            .orderBy("created_timestamp")
            .select("policyholder_locator", "policy_locator", "claim_locator", "created_timestamp",
                    "product_name", "sub_claim_locator", "loss_reserve_id", "expense_reserve_id",
                    F.col("_v.id").alias("claim_version_id"), F.col("_v.claim_status").alias("claim_status"),
                    F.col("_v.incident_timestamp").alias("incident_timestamp"),
                    F.col("_v.notification_timestamp").alias("notification_timestamp")))


def claim_reserves(m: Mart, as_of: int = D.AS_OF) -> DataFrame:
    """Sub-claims created by ``as_of`` with reserve ids, peril and the status of
    the claim's highest-id version on record then. Discarded claims are kept."""
    claims = m.claim.select(F.col("locator").alias("claim_locator"),
                            status_by_highest_id(as_of).alias("claim_status"))
    pol = m.policy.select(F.col("locator").alias("policy_locator"), "policyholder_locator",
                          "product_name")
    perils = m.perils().select("peril_locator", "peril_name")
    return (m.sub_claim.filter(F.col("created_timestamp") <= F.lit(as_of))
            .select("claim_locator", "policy_locator", F.col("locator").alias("sub_claim_locator"),
                    "loss_reserve_id", "expense_reserve_id", "peril_locator")
            .join(claims, "claim_locator").join(pol, "policy_locator").join(perils, "peril_locator")
            .select("policyholder_locator", "policy_locator", "claim_locator", "sub_claim_locator",
                    "loss_reserve_id", "expense_reserve_id", "product_name", "peril_locator",
                    "peril_name", "claim_status"))


def claim_reserve_status_counts(m: Mart, as_of: int = D.AS_OF) -> DataFrame:
    """Sub-claims of :func:`claim_reserves` counted per product, peril and status."""
    return (claim_reserves(m, as_of).groupBy("product_name", "peril_name", "claim_status")
            .agg(F.count(F.lit(1)).alias("sub_claim_count"),
                 F.count_distinct("claim_locator").alias("claim_count")))


def claims_payables(m: Mart, start: int = D.WINDOW_START, end: int = D.WINDOW_END,
                    restrict_to_window: bool = False) -> DataFrame:
    """Every payable with its claim, peril, exposure and policy, flagging
    originals created in ``[start, end)`` that have a reversal.

    The window test sits in the outer join's condition, on the payable side:
    it never removes a payable, it only decides which ones look for their
    reversals. The join stays keyed on the payable locator.
    """
    pay = m.claim_payable.select(
        F.col("locator").alias("payable_id"), "sub_claim_locator",
        F.col("amount").alias("payable_amount"), "reserve_type", "recipient", "comment",
        "reversed_locator", "created_timestamp")
    eligible = in_window("created_timestamp", start, end) & F.col("reversed_locator").isNull()
    matched = match_reversals(pay, "payable_id", "reversed_locator", eligible, carry=["comment"])
    if restrict_to_window:
        matched = matched.filter(eligible)
    subs = m.sub_claim.select(F.col("locator").alias("sub_claim_locator"),
                              F.col("claim_locator").alias("claim_id"), "peril_locator",
                              F.col("created_timestamp").alias("subclaim_created_timestamp"))
    claims = m.claim.select(F.col("locator").alias("claim_id"), F.col("policy_locator"),
                            "product_name")
    pol = m.policy.select(F.col("locator").alias("policy_locator"), "policyholder_locator", "currency")
    perils = m.perils().select("peril_locator", "peril_name", "exposure_locator", "exposure_name")
    return (matched.join(subs, "sub_claim_locator").join(claims, "claim_id")
            .join(pol, "policy_locator").join(perils, "peril_locator")
            .orderBy("created_timestamp")
            .select("policyholder_locator", "policy_locator", "currency", "product_name",
                    "exposure_locator", "exposure_name", "peril_locator", "peril_name", "claim_id",
                    F.col("sub_claim_locator").alias("subclaim_id"), "subclaim_created_timestamp",
                    "payable_id", "payable_amount", "reserve_type", "recipient", "comment",
                    F.when(F.col("_rev_id").isNotNull(), "true").otherwise("false").alias("was_reversed"),
                    "reversal_comment"))


def claim_payments_net(m: Mart) -> DataFrame:
    """Per claim and reserve type: gross payouts, reversals and net paid."""
    is_rev = F.col("reversed_locator").isNotNull()
    per_sub = (m.claim_payable.groupBy("sub_claim_locator", "reserve_type")
               .agg(F.sum(F.when(~is_rev, F.col("amount"))).alias("_g"),
                    F.sum(F.when(is_rev, F.col("amount"))).alias("_r"),
                    F.count(F.when(~is_rev, F.lit(1))).alias("_gn"),
                    F.count(F.when(is_rev, F.lit(1))).alias("_rn")))
    subs = m.sub_claim.select(F.col("locator").alias("sub_claim_locator"), "claim_locator")
    per_claim = (per_sub.join(subs, "sub_claim_locator").groupBy("claim_locator", "reserve_type")
                 .agg(F.coalesce(F.sum("_g"), _zero()).cast(SUM).alias("gross_amount"),
                      F.coalesce(F.sum("_r"), _zero()).cast(SUM).alias("reversed_amount"),
                      F.sum("_gn").cast("bigint").alias("payable_count"),
                      F.sum("_rn").cast("bigint").alias("reversal_count")))
    return per_claim.select("claim_locator", "reserve_type", "gross_amount", "reversed_amount",
                            (F.col("gross_amount") + F.col("reversed_amount")).cast(SUM).alias("net_amount"),
                            "payable_count", "reversal_count")


def loss_development_triangle(m: Mart, offset: str = D.REPORT_OFFSET) -> DataFrame:
    """Net paid losses by accident year and development year."""
    latest = latest_element(F.col("versions"), ["id"])
    claims = (m.claim.filter(F.size(F.coalesce("versions", F.array())) > 0)
              .select(F.col("locator").alias("claim_locator"),
                      local_year(latest["incident_timestamp"], offset).alias("accident_year")))
    per_sub = (m.claim_payable.groupBy("sub_claim_locator",
                                       local_year("created_timestamp", offset).alias("_pay_year"))
               .agg(F.sum("amount").alias("_paid")))
    subs = m.sub_claim.select(F.col("locator").alias("sub_claim_locator"), "claim_locator")
    return (per_sub.join(subs, "sub_claim_locator").join(claims, "claim_locator")
            .groupBy(F.col("accident_year").cast("int").alias("accident_year"),
                     (F.col("_pay_year") - F.col("accident_year")).cast("int").alias("development_year"))
            .agg(F.sum("_paid").cast(SUM).alias("net_paid"),
                 F.count_distinct("claim_locator").alias("claim_count")))


def claim_lifecycle(m: Mart) -> DataFrame:
    """Per claim: revisions, reporting lag, first closing time and latest status."""
    vs = F.coalesce(F.col("versions"), F.array())
    latest = latest_element(F.col("versions"), ["id"])
    closed = F.array_min(F.transform(F.filter(vs, lambda v: v["claim_status"] == "closed"),
                                     lambda v: v["created_timestamp"]))
    return (m.claim.select(F.col("locator").alias("claim_locator"), "product_name", "discarded",
                           F.size(vs).alias("version_count"),
                           latest["claim_status"].alias("latest_status"),
                           (F.col("created_timestamp") - latest["incident_timestamp"]).alias("report_lag_ms"),
                           closed.alias("first_closed_timestamp"), "created_timestamp")
            .select("claim_locator", "product_name", "discarded", "version_count", "latest_status",
                    "report_lag_ms", "first_closed_timestamp",
                    floor_div(F.col("first_closed_timestamp") - F.col("created_timestamp"), D.DAY_MS)
                    .alias("days_to_close")))


def claim_frequency_by_product(m: Mart, start: int = D.H1_START, end: int = D.YEAR_END) -> DataFrame:
    """Claims reported in the window per exposure-year in force during it, per product.

    Exposure time is summed in exact milliseconds per policy before the
    policy join and converted to years once at the end.
    """
    claims = (m.claim.filter(in_window("created_timestamp", start, end) & ~F.col("discarded"))
              .groupBy("product_name").agg(F.count(F.lit(1)).alias("claims")))
    per_policy = (m.exposure_characteristics
                  .filter(F.col("issued_timestamp").isNotNull() & F.col("replaced_timestamp").isNull())
                  .groupBy("policy_locator")
                  .agg(F.sum(overlap_ms("start_timestamp", "end_timestamp", start, end)).alias("_ms")))
    pol = m.policy.select(F.col("locator").alias("policy_locator"), "product_name")
    exposure = (per_policy.join(pol, "policy_locator").groupBy("product_name")
                .agg(F.sum("_ms").alias("_ms")))
    years = F.coalesce(F.col("_ms"), F.lit(0)).cast("double") / F.lit(365.0 * D.DAY_MS)
    out = claims.join(exposure, "product_name", "full").select(
        "product_name", F.coalesce("claims", F.lit(0).cast("bigint")).alias("claims"),
        years.alias("exposure_years"))
    return (out.filter((F.col("claims") != 0) | (F.col("exposure_years") != 0))
            .withColumn("frequency", F.when(F.col("exposure_years") != 0,
                                            F.col("claims") / F.col("exposure_years"))))


def loss_ratio_by_product(m: Mart, start: int = D.H1_START, end: int = D.YEAR_END) -> DataFrame:
    """Per product over ``[start, end)``: net payables created in it against
    premium earned in it (ms pro-rata), and their ratio."""
    per_sub = (m.claim_payable.filter(in_window("created_timestamp", start, end))
               .groupBy("sub_claim_locator").agg(F.sum("amount").alias("_paid")))
    subs = m.sub_claim.select(F.col("locator").alias("sub_claim_locator"), "claim_locator")
    claims = m.claim.select(F.col("locator").alias("claim_locator"), "product_name")
    paid = (per_sub.join(subs, "sub_claim_locator").join(claims, "claim_locator")
            .groupBy("product_name").agg(F.sum("_paid").alias("_paid")))
    period = F.col("end_timestamp") - F.col("start_timestamp")
    earned_piece = share(F.col("premium"), overlap_ms("start_timestamp", "end_timestamp", start, end), period)
    per_policy = (m.peril_characteristics
                  .filter(F.col("issued_timestamp").isNotNull() & F.col("replaced_timestamp").isNull()
                          & (F.col("end_timestamp") > F.col("start_timestamp"))
                          & (F.col("start_timestamp") < F.lit(end)) & (F.col("end_timestamp") > F.lit(start)))
                  .groupBy("policy_locator").agg(F.sum(earned_piece).alias("_earned")))
    pol = m.policy.select(F.col("locator").alias("policy_locator"), "product_name")
    earned = (per_policy.join(pol, "policy_locator").groupBy("product_name")
              .agg(from_share(F.sum("_earned")).alias("_earned")))
    out = paid.join(earned, "product_name", "full").select(
        "product_name", F.coalesce("_paid", _zero()).cast(SUM).alias("paid_amount"),
        F.coalesce(F.col("_earned"), F.lit(0.0)).alias("earned_premium"))
    return (out.filter((F.col("paid_amount") != 0) | (F.col("earned_premium") != 0))
            .withColumn("loss_ratio", F.when(F.col("earned_premium") != 0,
                                             F.col("paid_amount").cast("double") / F.col("earned_premium"))))


def claim_severity_by_peril(m: Mart, offset: str = D.REPORT_OFFSET) -> DataFrame:
    """Net paid per claim by peril name and accident year, the severity half of
    frequency times severity.

    Accident year as in :func:`loss_development_triangle` (incident of the
    highest-id revision; claims without revisions are left out). Payables
    are summed per sub-claim before joining claims and perils.
    """
    latest = latest_element(F.col("versions"), ["id"])
    claims_ = (m.claim.filter(F.size(F.coalesce("versions", F.array())) > 0)
               .select(F.col("locator").alias("claim_locator"),
                       local_year(latest["incident_timestamp"], offset).alias("accident_year")))
    per_sub = m.claim_payable.groupBy("sub_claim_locator").agg(F.sum("amount").alias("_paid"))
    subs = m.sub_claim.select(F.col("locator").alias("sub_claim_locator"), "claim_locator", "peril_locator")
    perils = m.perils().select("peril_locator", "peril_name")
    return (per_sub.join(subs, "sub_claim_locator").join(claims_, "claim_locator")
            .join(perils, "peril_locator")
            .groupBy("peril_name", F.col("accident_year").cast("int").alias("accident_year"))
            .agg(F.count_distinct("claim_locator").alias("claim_count"),
                 F.sum("_paid").cast(SUM).alias("net_paid"))
            .withColumn("severity", F.col("net_paid").cast("double") / F.col("claim_count")))


def claim_cover_check(m: Mart) -> DataFrame:
    """Whether each sub-claim's peril was covered when the incident happened.

    The incident is that of the claim's highest-id revision. It is covered by an
    issued, current version of the peril in force then; of several, by the one that
    starts last (then the greatest locator). A cancellation by then is shown apart:
    it does not change ``covered``. Both flags are NULL if no incident is on record.
    """
    incidents = m.claim.select(F.col("locator").alias("claim_locator"),
                               latest_element(F.col("versions"), ["id"])["incident_timestamp"].alias("incident_timestamp"))
    cancelled = m.policy.select(F.col("locator").alias("policy_locator"), "cancellation_timestamp")
    subs = (m.sub_claim.select(F.col("locator").alias("sub_claim_locator"), "claim_locator", "policy_locator", "peril_locator")
            .join(incidents, "claim_locator", "left"))
    versions = (m.peril_characteristics.filter(F.col("issued_timestamp").isNotNull() & F.col("replaced_timestamp").isNull())
                .select("peril_locator", F.col("locator").alias("peril_characteristics_locator"), "premium", "start_timestamp", "end_timestamp"))
    cover = covering_period(subs, "sub_claim_locator", "peril_locator", "incident_timestamp", versions, "start_timestamp",
                            "end_timestamp", ["start_timestamp", "peril_characteristics_locator"], ["premium"])
    known = F.col("incident_timestamp").isNotNull()
    after = F.coalesce(F.col("cancellation_timestamp") <= F.col("incident_timestamp"), F.lit(False))
    return (subs.join(cover, "sub_claim_locator", "left").join(cancelled, "policy_locator", "left")
            .select("sub_claim_locator", "claim_locator", "policy_locator", "peril_locator", "incident_timestamp",
                    F.when(known, F.col("peril_characteristics_locator").isNotNull()).alias("covered"),
                    F.when(known, after).alias("after_cancellation"), "peril_characteristics_locator", "premium"))


def ultimate_loss_by_accident_year(m: Mart, valuation_year: int = D.VALUATION_YEAR, offset: str = D.REPORT_OFFSET) -> DataFrame:
    """Expected final cost of each accident year's claims, by the chain ladder.

    Payments up to the end of ``valuation_year`` are cumulated by accident year and
    years since. What older accident years paid from one year of age to the next
    gives a factor for each age (1 where they had paid nothing); a year's paid loss
    times the factors of the ages to come, up to the oldest year's, is its ultimate
    loss. Accident years as in :func:`loss_development_triangle`, discarded claims
    included; currencies are added.

    Payments are summed by accident and payment year first. That triangle, a few
    years wide, is one row from then on, so the factors need no further shuffle.
    """
    latest = latest_element(F.col("versions"), ["id"])
    accident = (m.claim.select(F.col("locator").alias("claim_locator"), local_year(latest["incident_timestamp"], offset).alias("a"))
                .filter(F.col("a") <= valuation_year))
    per_sub = (m.claim_payable.select("sub_claim_locator", "amount", local_year("created_timestamp", offset).alias("y"))
               .filter(F.col("y") <= valuation_year).groupBy("sub_claim_locator", "y").agg(F.sum("amount").alias("paid")))
    subs = m.sub_claim.select(F.col("locator").alias("sub_claim_locator"), "claim_locator")
    paid = per_sub.join(subs, "sub_claim_locator").join(accident, "claim_locator").groupBy("a", "y").agg(F.sum("paid").cast(SUM).alias("paid"))
    years = paid.groupBy("a").agg(F.collect_list(F.struct("y", "paid")).alias("paid"))
    triangle = years.groupBy().agg(F.array_sort(F.collect_list(F.struct("a", "paid"))).alias("years"))

    def total(amounts: Column) -> Column:
        return F.aggregate(amounts, _zero(), lambda s, x: (s + x).cast(SUM))

    def cumulated(year: Column, age: Column) -> Column:
        return total(F.transform(F.filter(year["paid"], lambda p: p["y"] <= year["a"] + age), lambda p: p["paid"]))

    def factor(age: Column) -> Column:
        older = F.filter("years", lambda year: year["a"] < valuation_year - age)
        before = total(F.transform(older, lambda year: cumulated(year, age)))
        after = total(F.transform(older, lambda year: cumulated(year, age + 1)))
        return F.when(before == 0, 1.0).otherwise(after.cast("double") / before.cast("double"))

    oldest = F.col("years")[0]["a"]
    ages = F.when(oldest < valuation_year, F.sequence(F.lit(0), valuation_year - 1 - oldest)).otherwise(F.array().cast("array<int>"))
    rows = (triangle.filter(F.size("years") > 0).withColumn("factors", F.transform(ages, factor))
            .select(oldest.alias("oldest"), "factors", F.explode("years").alias("year"))
            .select(F.col("year.a").alias("accident_year"), cumulated(F.col("year"), valuation_year - F.col("year.a")).alias("paid_loss"),
                    F.aggregate(F.slice("factors", valuation_year - F.col("year.a") + 1, F.col("year.a") - F.col("oldest")),
                                F.lit(1.0), lambda product, f: product * f).alias("development_factor")))
    ultimate = F.col("paid_loss").cast("double") * F.col("development_factor")
    return rows.select("accident_year", "paid_loss", "development_factor", ultimate.alias("ultimate_loss"),
                       (ultimate - F.col("paid_loss").cast("double")).alias("unpaid_loss"))


def claims_incurred(m: Mart, as_of: int = D.AS_OF) -> DataFrame:
    """What each live claim costs as of an instant: paid, still reserved, and both.

    Paid amounts include reversals. A reserve holds the amount of its newest revision,
    whatever has been paid since; one that several sub-claims name counts for each.
    """
    def known(table: DataFrame) -> DataFrame:
        return table.filter(F.col("created_timestamp") <= F.lit(as_of))

    subs = known(m.sub_claim).select("claim_locator", F.col("locator").alias("sub_claim_locator"), "loss_reserve_id", "expense_reserve_id")
    paid = (known(m.claim_payable).groupBy("sub_claim_locator", F.concat(F.lit("paid_"), "reserve_type").alias("part"))
            .agg(F.sum("amount").alias("amount")).join(subs, "sub_claim_locator"))
    reserves = latest_per_key(known(m.reserve_revision), ["reserve_id"], ["created_timestamp", "id"], ["amount"])
    named = F.array(*(F.struct(F.lit(f"reserved_{kind}").alias("part"), F.col(f"{kind}_reserve_id").alias("reserve_id"))
                      for kind in ("loss", "expense")))
    reserved = subs.select("claim_locator", F.inline(named)).join(reserves, "reserve_id")
    parts = ("paid_loss", "paid_expense", "reserved_loss", "reserved_expense")
    costs = (paid.select("claim_locator", "part", "amount").union(reserved.select("claim_locator", "part", "amount"))
             .groupBy("claim_locator").agg(*(F.sum(F.when(F.col("part") == p, F.col("amount"))).alias(p) for p in parts)))
    claims = known(m.claim).filter(~F.col("discarded")).select(F.col("locator").alias("claim_locator"), "policy_locator", "product_name")
    currencies = m.policy.select(F.col("locator").alias("policy_locator"), "currency")
    return (claims.join(costs, "claim_locator", "left").join(currencies, "policy_locator", "left")
            .select("claim_locator", "policy_locator", "product_name", "currency", *(F.coalesce(p, _zero()).cast(SUM).alias(p) for p in parts))
            .withColumn("incurred", sum((F.col(p) for p in parts[1:]), F.col(parts[0])).cast(SUM)))

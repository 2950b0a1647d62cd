"""Policy-level queries: counts, in-effect lists, lifecycle events, status and grace.

Grace periods live inside the policy row as an array, so every grace test is
a higher-order function on that row: no explode, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermart import defaults as D
from covermart.functions.temporal import floor_div, format_month, now_millis
from covermart.operators.intervals import first_instant, month_label, months_touched
from covermart.operators.latest import latest_per_key
from covermart.operators.lookup import Keys, restrict
from covermart.sources.mart import Mart

# Status-bearing modification types and the policy status each one sets.
STATUS_BY_TYPE = {"create": "issued", "cancel": "cancelled", "lapse": "lapsed",
                  "reinstate": "reinstated"}
IN_GRACE = "in grace period"


def policyholder_count(m: Mart) -> DataFrame:
    """Number of distinct policyholders (holders exist through their policies)."""
    return m.policy.agg(F.count_distinct("policyholder_locator").alias("policyholder_count"))


def policy_count(m: Mart) -> DataFrame:
    """Number of policies, issued or not."""
    return m.policy.agg(F.count(F.lit(1)).alias("policy_count"))


def approx_distinct_holders_by_product(m: Mart, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct holders per product (relative error ``rsd``)."""
    return (m.policy.groupBy("product_name")
            .agg(F.approx_count_distinct("policyholder_locator", rsd).cast("double").alias("holders")))


def in_effect_policies(m: Mart, as_of: int | None = D.AS_OF, schedule: str = D.SCHEDULE) -> DataFrame:
    """Issued, never-cancelled policies on ``schedule`` (case-insensitive, blanks
    significant) whose term strictly contains ``as_of`` (None: now)."""
    as_of = now_millis() if as_of is None else as_of
    p = m.policy
    return p.filter(
        F.col("issued_timestamp").isNotNull() & F.col("cancellation_timestamp").isNull()
        & (F.lower("payment_schedule_name") == F.lit(schedule.lower()))
        & (F.col("policy_start_timestamp") < F.lit(as_of))
        & (F.col("policy_end_timestamp") > F.lit(as_of))
    ).select(*m.policy.columns)


def modification_counts(m: Mart, policies: Keys = None) -> DataFrame:
    """Modifications per (policy, type); a NULL type forms a group counting 0.
    ``policies`` (a locator, list or DataFrame) restricts it to those policies."""
    mods = restrict(m.policy_modification, "policy_locator", policies)
    return (mods.groupBy("policy_locator", F.col("type").alias("modification_type"))
            .agg(F.count("type").alias("count")))


def policy_grace_periods(m: Mart, policies: Keys = None) -> DataFrame:
    """Every grace period of every policy (or of ``policies``), as stored."""
    return restrict(m.grace_periods(), "policy_locator", policies).select(
        "policy_locator", "locator", "start_timestamp", "end_timestamp", "settled_timestamp")


def _open_graces(t: Column | int) -> Column:
    """Unsettled grace periods of the policy row containing ``t`` (ends inclusive)."""
    tl = F.lit(t) if isinstance(t, int) else t
    return F.filter("grace_periods", lambda g: (g["start_timestamp"] <= tl)
                    & (g["end_timestamp"] >= tl) & g["settled_timestamp"].isNull())


def grace_periods_active(m: Mart, as_of: int = D.AS_OF) -> DataFrame:
    """Policies in an unsettled grace period at ``as_of``, one row each."""
    open_ = _open_graces(as_of)
    return (m.policy.select(F.col("locator").alias("policy_locator"), "product_name",
                            open_.alias("_g"))
            .filter(F.size("_g") > 0)
            .select("policy_locator", "product_name",
                    F.size("_g").alias("grace_count"),
                    F.array_min(F.transform("_g", lambda g: g["start_timestamp"])).alias("grace_start"),
                    F.array_max(F.transform("_g", lambda g: g["end_timestamp"])).alias("grace_end"))
            .withColumn("days_left", floor_div(F.col("grace_end") - F.lit(as_of), D.DAY_MS)))


def grace_outcome_by_product(m: Mart) -> DataFrame:
    """How grace periods end, per product and month of their start: settled, in
    a lapse, in a cancellation, or still open. An unsettled period ends as the
    last lapse, cancellation or reinstatement in effect within it says."""
    graces = m.policy.select(F.col("locator").alias("policy_locator"), "product_name", F.posexplode("grace_periods").alias("n", "g"))
    events = (m.policy_modification.filter(F.col("type").isin("lapse", "cancel", "reinstate"))
              .select("policy_locator", F.struct("effective_timestamp", "issued_timestamp", "locator", "type").alias("event")))
    last = (graces.filter(F.col("g.settled_timestamp").isNull()).join(events, "policy_locator")
            .filter(F.col("event.effective_timestamp").between(F.col("g.start_timestamp"), F.col("g.end_timestamp")))
            .groupBy("policy_locator", "n").agg(F.max("event")["type"].alias("ending")))
    ending = F.when(F.col("g.settled_timestamp").isNotNull(), "settled").otherwise(
        F.when(F.col("ending") == "lapse", "lapsed").when(F.col("ending") == "cancel", "cancelled").otherwise("open"))
    return (graces.join(last, ["policy_locator", "n"], "left")
            .select("product_name", format_month(F.col("g.start_timestamp")).alias("month"), ending.alias("ending"))
            .groupBy("product_name", "month").agg(
                F.count(F.lit(1)).alias("grace_count"),
                *(F.count_if(F.col("ending") == e).alias(f"{e}_count") for e in ("settled", "lapsed", "cancelled", "open"))))


def _status_label(mod_type: Column) -> Column:
    expr = None
    for t, label in STATUS_BY_TYPE.items():
        expr = (F.when(mod_type == t, label) if expr is None else expr.when(mod_type == t, label))
    return expr


def _status_mods(m: Mart) -> DataFrame:
    return (m.policy_modification
            .filter(F.col("type").isin(*STATUS_BY_TYPE))
            .select("policy_locator", "effective_timestamp", "issued_timestamp", "locator", "type"))


def policy_status(m: Mart, as_of: int | None = D.AS_OF) -> DataFrame:
    """Status of each policy at ``as_of`` (None: now).

    The latest status-bearing modification effective by then (greatest
    effective time, then issued time with NULL lowest, then locator) sets the
    status; an unsettled grace period containing ``as_of`` overrides it.
    """
    as_of = now_millis() if as_of is None else as_of
    mods = _status_mods(m).filter(F.col("effective_timestamp") <= F.lit(as_of))
    latest = latest_per_key(mods, ["policy_locator"],
                            ["effective_timestamp", "issued_timestamp", "locator"], ["type"])
    grace = m.policy.select(F.col("locator").alias("policy_locator"),
                            (F.size(_open_graces(as_of)) > 0).alias("_in_grace"))
    return (latest.join(grace, "policy_locator", "left")
            .select("policy_locator",
                    F.when(F.coalesce("_in_grace", F.lit(False)), F.lit(IN_GRACE))
                    .otherwise(_status_label(F.col("type"))).alias("current_status")))


def policy_status_counts(m: Mart, as_of: int = D.AS_OF) -> DataFrame:
    """Policies per product and status at ``as_of``."""
    products = m.policy.select(F.col("locator").alias("policy_locator"), "product_name")
    return (policy_status(m, as_of).join(products, "policy_locator", "left")
            .groupBy("product_name", "current_status")
            .agg(F.count(F.lit(1)).alias("policy_count")))


def _status_events(m: Mart, first_month: str, months: int) -> DataFrame:
    """Each policy's status events as an array of ``i, type`` in order of ``i``, the
    first month start (from ``first_month``, 0 to ``months``) by which it is in effect.

    Of the events between two month starts only the last shows at the second, so each
    policy keeps at most one a month, chosen before the shuffle.
    """
    i = F.greatest(first_instant(F.col("effective_timestamp"), first_month), F.lit(0))
    last = F.max(F.struct("effective_timestamp", "issued_timestamp", "locator", "type"))
    return (_status_mods(m).filter(F.col("effective_timestamp").isNotNull()).withColumn("i", i).filter(F.col("i") <= months)
            .groupBy("policy_locator", "i").agg(last["type"].alias("type"))
            .groupBy("policy_locator").agg(F.array_sort(F.collect_list(F.struct("i", "type"))).alias("events")))


def policy_status_by_month(m: Mart, first_month: str = D.FIRST_MONTH,
                           months: int = D.MONTH_COUNT) -> DataFrame:
    """Policy status counts per product at the start of each reported month.

    A status holds until the policy's next status event, so only its beginning and end
    are counted, and running totals give the months between. An open grace period
    takes the place of the status at the month starts within it.
    """
    events = _status_events(m, first_month, months - 1)
    policies = m.policy.select(F.col("locator").alias("policy_locator"), "product_name", "grace_periods")

    def in_grace(g: Column) -> Column:
        low = F.greatest(first_instant(g["start_timestamp"], first_month), F.get("events", F.lit(0))["i"])
        high = F.least(first_instant(g["end_timestamp"] + F.lit(1), first_month) - 1, F.lit(months - 1))
        return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))

    def step(i: Column, status: Column, n: int) -> Column:
        return F.struct(i.cast("int").alias("i"), status.alias("current_status"), F.lit(n).alias("n"))

    def holds(event: Column, n: Column) -> Column:
        status, following = _status_label(event["type"]), F.get("events", n + 1)
        return F.array(step(event["i"], status, 1), step(following["i"], status, -1))

    def replaced(i: Column) -> Column:
        status = _status_label(F.array_max(F.filter("events", lambda e: e["i"] <= i))["type"])
        return F.array(step(i, status, -1), step(i + 1, status, 1), step(i, F.lit(IN_GRACE), 1), step(i + 1, F.lit(IN_GRACE), -1))

    unsettled = F.filter("grace_periods", lambda g: g["settled_timestamp"].isNull() & g["start_timestamp"].isNotNull() & g["end_timestamp"].isNotNull())
    instants = F.array_distinct(F.flatten(F.transform(F.coalesce(unsettled, F.array()), in_grace)))
    steps = F.flatten(F.concat(F.transform("events", holds), F.transform(instants, replaced)))
    series = (events.join(policies, "policy_locator", "left").select("product_name", F.inline(steps)).filter(F.col("i") < months)
              .groupBy("product_name", "current_status", "i").agg(F.sum("n").alias("n"))
              .groupBy("product_name", "current_status").agg(F.collect_list(F.struct("i", "n")).alias("steps"))
              .select("product_name", "current_status", "steps", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("i")))
    so_far = F.aggregate(F.filter("steps", lambda s: s["i"] <= F.col("i")), F.lit(0).cast("bigint"), lambda total, s: total + s["n"])
    year, month = map(int, first_month.split("-"))
    return (series.select(month_label(F.col("i") + F.lit(year * 12 + month - 1)).alias("month"), "product_name", "current_status",
                          so_far.alias("policy_count"))
            .filter(F.col("policy_count") > 0))


def modification_counts_by_month(m: Mart) -> DataFrame:
    """Lifecycle events per month of effect, product and type."""
    per_policy = (m.policy_modification
                  .groupBy("policy_locator", format_month("effective_timestamp").alias("month"),
                           F.col("type").alias("modification_type"))
                  .agg(F.count(F.lit(1)).alias("n"), F.count("issued_timestamp").alias("issued")))
    pol = m.policy.select(F.col("locator").alias("policy_locator"), "product_name")
    return (per_policy.join(pol, "policy_locator")
            .groupBy("month", "product_name", "modification_type")
            .agg(F.sum("n").alias("modification_count"), F.sum("issued").alias("issued_count"),
                 F.count(F.lit(1)).alias("policy_count")))


def holder_portfolio(m: Mart) -> DataFrame:
    """One profile row per policyholder.

    Premium and claims are first reduced to one row per policy (partial
    aggregates absorb a policy with a large share of rows), then joined to
    the policies and rolled up per holder.
    """
    premium = (m.peril_characteristics
               .filter(F.col("replaced_timestamp").isNull() & F.col("issued_timestamp").isNotNull())
               .groupBy("policy_locator").agg(F.sum("premium").alias("_premium")))
    claims = m.claim.groupBy("policy_locator").agg(F.count(F.lit(1)).alias("_claims"))
    pol = m.policy.select(F.col("locator").alias("policy_locator"), "policyholder_locator",
                          "product_name", "issued_timestamp", "policy_start_timestamp")
    joined = pol.join(premium, "policy_locator", "left").join(claims, "policy_locator", "left")
    return joined.groupBy("policyholder_locator").agg(
        F.count(F.lit(1)).alias("policy_count"),
        F.count("issued_timestamp").alias("issued_policy_count"),
        F.count_distinct("product_name").alias("product_count"),
        F.coalesce(F.sum("_premium"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
        .alias("current_premium"),
        F.coalesce(F.sum("_claims"), F.lit(0)).cast("bigint").alias("claim_count"),
        F.min("policy_start_timestamp").alias("first_start"))


def policy_term_summary(m: Mart) -> DataFrame:
    """One profile row per policy: counts of what refers to it and its current premium."""
    exposures = m.exposure.groupBy("policy_locator").agg(
        F.count(F.lit(1)).alias("exposure_count"),
        F.sum(F.coalesce(F.size("perils"), F.lit(0))).cast("bigint").alias("peril_count"))
    versions = m.peril_characteristics.groupBy("policy_locator").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.sum(F.when(F.col("replaced_timestamp").isNull(), F.col("premium"))).alias("current_premium"))
    mods = m.policy_modification.groupBy("policy_locator").agg(
        F.count(F.lit(1)).alias("modification_count"))
    invoices = m.invoice.groupBy("policy_locator").agg(F.count(F.lit(1)).alias("invoice_count"))
    claims = m.claim.groupBy("policy_locator").agg(F.count(F.lit(1)).alias("claim_count"))
    out = m.policy.select(
        F.col("locator").alias("policy_locator"), "product_name",
        floor_div(F.col("policy_end_timestamp") - F.col("policy_start_timestamp"), D.DAY_MS)
        .alias("term_days"))
    for part in (exposures, versions, mods, invoices, claims):
        out = out.join(part, "policy_locator", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "policy_locator", "product_name", "term_days",
        F.coalesce("exposure_count", zero).alias("exposure_count"),
        F.coalesce("peril_count", zero).alias("peril_count"),
        F.coalesce("version_count", zero).alias("version_count"),
        F.coalesce("current_premium", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
        .alias("current_premium"),
        F.coalesce("modification_count", zero).alias("modification_count"),
        F.coalesce("invoice_count", zero).alias("invoice_count"),
        F.coalesce("claim_count", zero).alias("claim_count"))


def policy_movement_by_month(m: Mart, first_month: str = D.FIRST_MONTH, months: int = D.MONTH_COUNT) -> DataFrame:
    """How the number of policies in force moved in each month, per product.

    A policy is in force at an instant if it is issued, within its term, and its
    latest status event by then is no cancellation or lapse. Policies in force only
    at a month's end are new (the term began in the month) or reinstated; those in
    force only at its start are cancelled, lapsed or expired.

    Between two of its events a policy's status holds for a run of month starts, and
    only the ends of a run are counted as movements.
    """
    def at(ms: str) -> Column:
        return first_instant(F.col(ms), first_month)

    events = _status_events(m, first_month, months)
    before = F.array(F.struct(F.lit(-1).alias("i"), F.lit(None).cast("string").alias("type")))
    policies = (m.policy.filter(F.col("issued_timestamp").isNotNull())
                .select(F.col("locator").alias("policy_locator"), "product_name", at("policy_start_timestamp").alias("begin"),
                        (at("policy_end_timestamp") - 1).alias("last"))
                .filter((F.col("begin") <= F.col("last")) & (F.col("begin") <= months) & (F.col("last") >= 0)))
    runs = (policies.join(events, "policy_locator", "left")
            .withColumn("events", F.concat(before, F.coalesce("events", F.array().cast("array<struct<i:int,type:string>>"))))
            .select("product_name", "begin", "last", "events", F.posexplode("events").alias("n", "event")))

    def active(event: Column) -> Column:
        return F.coalesce(~event["type"].isin("cancel", "lapse"), F.lit(True))

    previous, following = F.get("events", F.col("n") - 1), F.get("events", F.col("n") + 1)
    runs = (runs.filter(active(F.col("event")))
            .select("product_name", "begin", "last", F.col("event.i").alias("since"), F.coalesce(following["i"] - 1, F.lit(months)).alias("until"),
                    (previous.isNotNull() & active(previous)).alias("active_before"), following["type"].alias("next"),
                    (following.isNotNull() & active(following)).alias("active_after"))
            .withColumn("low", F.greatest("since", "begin", F.lit(0))).withColumn("high", F.least("until", "last", F.lit(months)))
            .filter(F.col("low") <= F.col("high")))
    stayed = F.col("active_before") & (F.col("low") == F.col("since")) & (F.col("low") > F.col("begin"))
    stays = F.col("active_after") & (F.col("high") == F.col("until")) & (F.col("high") < F.col("last"))
    ending = F.when((F.col("high") == F.col("until")) & (F.col("next") == "cancel"), "cancelled").when(
        (F.col("high") == F.col("until")) & (F.col("next") == "lapse"), "lapsed").otherwise("expired")

    def step(i: Column, kind: Column | str, n: int = 1) -> Column:
        return F.struct(i.alias("i"), (F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), F.lit(n).alias("n"))

    steps = F.array(step(F.col("low"), "change"), step(F.col("high") + 1, "change", -1),
                    F.when(~stayed, step(F.col("low") - 1, F.when(F.col("low") == F.col("begin"), "new").otherwise("reinstated"))),
                    F.when(~stays, step(F.col("high"), ending)))
    moved = (runs.select("product_name", F.explode(steps).alias("step")).filter("step is not null").select("product_name", "step.*")
             .groupBy("product_name", "i", "kind").agg(F.sum("n").alias("n")))
    # A row for each month, so that the running count has no gaps.
    calendar = moved.select("product_name").distinct().select("product_name", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("i"))
    kinds = ("new", "reinstated", "cancelled", "lapsed", "expired")
    by_month = (moved.unionByName(calendar, allowMissingColumns=True).groupBy("product_name", "i")
                .agg(*(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(k) for k in ("change", *kinds))))
    order = Window.partitionBy("product_name").orderBy("i")
    counted = (by_month.withColumn("opening", F.sum("change").over(order)).withColumn("closing", F.lead("opening").over(order))
               .filter(F.col("i").between(0, months - 1)))
    year, month = map(int, first_month.split("-"))
    return (counted.filter(sum((F.col(k) for k in ("opening", "closing", *kinds)), F.lit(0)) > 0)
            .select(month_label(F.col("i") + F.lit(year * 12 + month - 1)).alias("month"), "product_name",
                    F.col("opening").alias("opening_count"), *(F.col(k).alias(f"{k}_count") for k in kinds), F.col("closing").alias("closing_count")))


def holder_retention_by_cohort(m: Mart) -> DataFrame:
    """How many policyholders have cover in each month after their first.

    Cover runs from a policy's start to its end or cancellation, if it was issued. A
    holder is active in the months that any of their policies covers; their first
    one is their cohort, also if they leave and return. Each task reduces a holder's
    policies to distinct months, so a holder with very many is one short list.
    """
    cover = (m.policy.filter(F.col("issued_timestamp").isNotNull())
             .select("policyholder_locator", "policy_start_timestamp", F.least("policy_end_timestamp", "cancellation_timestamp").alias("cover_end")))
    active = (cover.select("policyholder_locator", F.explode(months_touched("policy_start_timestamp", "cover_end")).alias("month"))
              .groupBy("policyholder_locator").agg(F.collect_set("month").alias("months")))
    since = (active.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
             .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count(F.lit(1)).alias("active_holders")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_holders"))).over(Window.partitionBy("cohort"))
    return (since.withColumn("cohort_size", size)
            .select(month_label(F.col("cohort")).alias("cohort"), "months_since", "active_holders", "cohort_size",
                    (F.col("active_holders") / F.col("cohort_size")).alias("retention")))

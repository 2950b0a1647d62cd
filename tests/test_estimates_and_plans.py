"""Approximate reports stay within their error bounds; plans keep work in the JVM
and push filters into the scans."""

import contextlib
import io
import math

from pyspark.sql import functions as F

from covermart import jobs
from covermart.plans import claims, policies, premium
from covermart.sources.mart import Mart
from tests.conftest import data_root


def test_approx_holders_within_five_percent(spark):
    m = Mart.from_parquet(spark, data_root("sf0.01"))
    est = {r.product_name: r.holders for r in policies.approx_distinct_holders_by_product(m).collect()}
    exact = {r.product_name: r.n for r in m.policy.groupBy("product_name")
             .agg(F.count_distinct("policyholder_locator").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark):
    m = Mart.from_parquet(spark, data_root("sf0.01"))
    got = premium.approx_premium_quantiles(m).collect()
    pop = (m.peril_characteristics.filter("issued_timestamp IS NOT NULL AND replaced_timestamp IS NULL")
           .join(m.perils(), "peril_locator").groupBy("peril_name")
           .agg(F.sort_array(F.collect_list("premium")).alias("v")).collect())
    values = {r.peril_name: r.v for r in pop}
    for r in got:
        v = values[r.peril_name]
        n = len(v)
        assert r.n == n
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for y in v if y < x) + 1
            hi = sum(1 for y in v if y <= x)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_top_k_is_a_group_limit(spark):
    df = jobs.top_policies_by_gwp(spark, data_root("sf0.01"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_other_invoices_lines_dropped_before_the_shuffle(spark):
    # The size from which Spark adds the filter is lowered to that of the test tables.
    size = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    spark.conf.set(size, "0")
    try:
        for job in (jobs.payable_commissions, jobs.paid_financial_transactions, jobs.unearned_premium_receivable):
            plan = plan_of(job(spark, data_root("sf0.01")))
            assert "might_contain" in plan
            # Copies are then removed by id, which spreads a large invoice.
            assert "REPARTITION_BY_COL" in plan
    finally:
        spark.conf.unset(size)


def test_commissions_read_the_ledger_once(spark):
    plan = jobs.payable_commissions(spark, data_root("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("commission_recipient#") > 0
    assert sum("Relation" in line and "tax_name" in line for line in plan.splitlines()) == 1


def test_as_of_now_runs(spark):
    m = Mart.from_parquet(spark, data_root("sf0.001"))
    assert policies.policy_status(m, None).count() >= 0
    assert premium.earned_premium(m, None).count() >= 0

"""Laws that tie reports together, and invariance to session settings."""

from collections import Counter

from pyspark.sql import functions as F

from covermart import defaults as D
from covermart.plans import  policies, premium
from covermart.sources.mart import Mart
from tests.conftest import data_root
from tests.oracle_compare import normalize


def rows(df):
    return Counter(tuple(normalize(v) for v in r) for r in df.collect())


def test_written_premium_totals_agree(spark):
    m = Mart.from_parquet(spark, data_root("sf0.01"))
    start, end = D.H1_START, D.YEAR_END
    total = lambda df, c: df.agg(F.sum(c)).first()[0]
    by_product = total(premium.gwp_by_product(m, start, end), "gwp")
    assert by_product == total(premium.gwp_by_policy(m, start, end), "gwp")
    assert by_product == total(premium.gwp_detail(m, start, end), "premium")
    monthly = total(premium.written_premium_by_month(m), "gwp")
    assert monthly == total(premium.gwp_by_product(m, 0, 1 << 62), "gwp")


def test_earned_plus_unearned_is_total(spark):
    m = Mart.from_parquet(spark, data_root("sf0.01"))
    # Per line earned = amount - unearned, so per policy the sums add up
    # whenever no line has an empty period (whose earned and unearned are NULL).
    empty = (m.financial_transaction.filter("type = 'premium' AND end_timestamp <= start_timestamp")
             .join(m.invoice.withColumnRenamed("locator", "invoice_locator")
                   .withColumnRenamed("policy_locator", "_p"), "invoice_locator")
             .select("_p").distinct())
    skip = {r._p for r in empty.collect()}
    checked = 0
    for r in premium.unearned_premium_receivable(m, include_fully_earned=True).collect():
        if r.policy_locator not in skip:
            assert r.earned_amount + r.unearned_amount == r.total_amount
            checked += 1
    assert checked > 0
    per_product = premium.unearned_premium_by_product(m).agg(F.sum("total_amount")).first()[0]
    per_policy = premium.unearned_premium_receivable(m, include_fully_earned=True).agg(
        F.sum("total_amount")).first()[0]
    assert per_product == per_policy


def test_status_one_row_per_policy(spark):
    m = Mart.from_parquet(spark, data_root("odd"))
    status = policies.policy_status(m)
    assert status.count() == status.select("policy_locator").distinct().count()
    counts = policies.policy_status_counts(m).agg(F.sum("policy_count")).first()[0]
    assert counts == status.count()

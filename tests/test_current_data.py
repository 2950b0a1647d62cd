"""Reports read the tables as they are, and loading keeps what it should.

Every row here is made up for the test.
"""

import subprocess
import sys
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from covermart import jobs
from covermart.plans import conform, policies, premium
from covermart.sources.mart import Mart
from covermart.sources.schemas import TABLES
from tests.conftest import data_root
from tests.helpers import DAY, make_mart, money

T0 = 1_700_000_000_000


@pytest.mark.parametrize("job, source", [
    (jobs.on_risk_report, "peril_characteristics"), (jobs.all_policies_report, "peril_characteristics"),
    (jobs.financial_transactions_report, "financial_transaction"), (jobs.transaction_financial_impact_report, "financial_transaction")])
def test_report_follows_its_tables(spark, tmp_path, job, source):
    tables = {t: spark.read.parquet(f"{data_root('sf0.01')}/{t}.parquet") for t in TABLES}
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() > 0
    tables[source].limit(0).write.mode("overwrite").parquet(f"{tmp_path}/{source}.parquet")
    assert job(spark, str(tmp_path)).count() == 0


def test_load_keeps_rows_with_added_locators(spark, tmp_path):
    m = make_mart(spark, policy=[dict(locator="P1", policyholder_locator="H1")],
                  claim=[dict(locator="C1", policy_locator="P1"), dict(locator="C2", policy_locator="gone")])
    frames = {t: m.table(t) for t in TABLES}
    frames["claim"] = frames["claim"].withColumn("broker_locator", F.lit("B9"))
    stats = {r.table_name: r for r in conform.mart_load(Mart.from_frames(frames), str(tmp_path)).collect()}
    assert (stats["claim"].rows_kept, stats["claim"].rows_quarantined) == (1, 1)
    assert [r.broker_locator for r in spark.read.parquet(f"{tmp_path}/claim").collect()] == ["B9"]


def test_load_keeps_added_columns_of_any_name(spark, tmp_path):
    m = make_mart(spark, policy=[dict(locator="P1", policyholder_locator="H1")],
                  claim=[dict(locator="C1", policy_locator="P1")] * 4 + [dict(locator="C2", policy_locator="gone")])
    frames = {t: m.table(t) for t in TABLES}
    added = ["_tenant", "_key", "_reason", "reason", "target_0", "value_0", "dangling_0", "a.b"]
    half = F.when(F.monotonically_increasing_id() % 2 == 0, "x").otherwise("y")
    frames["claim"] = spark.createDataFrame(frames["claim"].withColumn("n", half).collect(), frames["claim"].withColumn("n", half).schema)
    frames["claim"] = frames["claim"].select("*", *(F.col("n").alias(c) for c in added)).drop("n")
    copies = frames["claim"].filter("locator = 'C1'").distinct().count()
    stats = {r.table_name: tuple(r)[1:] for r in conform.mart_load(Mart.from_frames(frames), str(tmp_path)).collect()}
    assert stats["claim"] == (5, 4 - copies, 1, copies)
    kept, bad = spark.read.parquet(f"{tmp_path}/claim"), spark.read.parquet(f"{tmp_path}/_quarantine/claim").first()
    assert kept.columns == frames["claim"].columns and kept.exceptAll(frames["claim"]).isEmpty() and kept.count() == copies
    assert bad["reason"] in ("x", "y") and bad["reason_2"] == "dangling:policy_locator"


@pytest.mark.parametrize("decimals, unearned", [(0, "34"), (2, "33.67"), (3, "33.667")])
def test_unearned_premium_rounds_the_quotient_alone(spark, decimals, unearned):
    m = make_mart(spark, policy=[dict(locator="P1", product_name="renters")],
                  invoice=[dict(locator="I1", id=1, policy_locator="P1", created_timestamp=T0)],
                  financial_transaction=[dict(id=1, policy_locator="P1", invoice_locator="I1", type="premium", amount=money("101.00"),
                                              posted_timestamp=T0, start_timestamp=T0, end_timestamp=T0 + 3 * DAY)])
    row = premium.unearned_premium_receivable(m, T0 + 2 * DAY, decimals).first()
    assert row.total_amount == Decimal("101") and row.unearned_amount == Decimal(unearned)
    assert row.earned_amount == Decimal("101") - Decimal(unearned)


def test_grace_outcomes(spark):
    grace = [("G1", T0, T0 + 10 * DAY, T0 + DAY), ("G2", T0, T0 + 10 * DAY, None), ("G3", T0 + 20 * DAY, T0 + 30 * DAY, None),
             ("G4", T0 + 20 * DAY, T0 + 20 * DAY, None), (None, None, None, None)]
    event = dict(policy_locator="P1", name="change")
    m = make_mart(spark, policy=[dict(locator="P1", product_name="renters", grace_periods=grace), dict(locator="P2", product_name="renters")],
                  policy_modification=[
                      event | dict(locator="M1", type="cancel", effective_timestamp=T0 + 10 * DAY, issued_timestamp=None),
                      event | dict(locator="M0", type="lapse", effective_timestamp=T0 + 10 * DAY, issued_timestamp=T0),
                      event | dict(locator="M2", type="lapse", effective_timestamp=T0 + 21 * DAY),
                      event | dict(locator="M3", type="cancel", effective_timestamp=T0 + 22 * DAY)])
    rows = policies.grace_outcome_by_product(m).collect()
    total = {c: sum(r[c] for r in rows) for c in rows[0].asDict() if c.endswith("_count")}
    assert total == dict(grace_count=5, settled_count=1, lapsed_count=1, cancelled_count=1, open_count=2)
    assert {r.month for r in rows} == {"2023-11", "2023-12", None}


def test_writing_job_in_a_plain_session():
    code = ("import sys; from pyspark.sql import SparkSession; from covermart import jobs; "
            "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate(); "
            "jobs.field_type_violations(s, sys.argv[1]).count()")
    done = subprocess.run([sys.executable, "-c", code, data_root("sf0.001")], cwd=Path(__file__).parents[1], capture_output=True, text=True, timeout=200)
    assert done.returncode == 0, done.stderr[-2000:]

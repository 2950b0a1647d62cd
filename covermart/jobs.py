"""Runnable jobs: every report over a mart stored as Parquet under one folder.

Each job takes ``(spark, root)``, reads the tables at ``root/<table>.parquet``
and runs one report with its default parameters (see :mod:`covermart.defaults`). Jobs that write tables put them
under :func:`covermart.session.work_dir` and return what they wrote.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from covermart import defaults as D
from covermart.plans import claims, conform, coverage, fields, holders, ledger, policies, premium, privacy, quality, rating, renewals, timeline
from covermart.session import work_dir
from covermart.sinks.csv import store_rows, write_csv_file, write_csv_folder
from covermart.sinks.pack import pack_files
from covermart.sinks.pack import report_pack as _report_pack
from covermart.sources.mart import Mart
from covermart.streaming import claims as claim_state
from covermart.streaming import ledger as ledger_stream


def _mart(spark: SparkSession, root: str) -> Mart:
    return Mart.from_parquet(spark, root)


# ---- coverage -------------------------------------------------------------
def _written(spark: SparkSession, root: str, report: str, df: DataFrame, ordered: bool = False) -> DataFrame:
    """Compute a report once, write it as its stamped CSV file and return the rows
    that were written."""
    file_name = dict(pack_files(D.WINDOW_START, D.WINDOW_END))[report]
    folder = work_dir(spark, "reports", root)
    rows = store_rows(df, f"{folder}/{report}.parquet", ordered)
    write_csv_file(rows, f"{folder}/{file_name}")
    return rows


def _written_wide(spark: SparkSession, root: str, report: str, df: DataFrame, ordered: bool = False) -> DataFrame:
    """As :func:`_written`, with a folder of CSV parts."""
    folder = work_dir(spark, "reports", root)
    rows = store_rows(df, f"{folder}/{report}.parquet", ordered)
    write_csv_folder(rows, f"{folder}/{report}.csv")
    return rows


def on_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """The on-risk report at the default instant, also written as ``on_risk_report_<as_of>.csv``."""
    return _written(spark, root, "on_risk_report", coverage.on_risk_report(_mart(spark, root)), ordered=True)


def all_policies_report(spark: SparkSession, root: str) -> DataFrame:
    """The all-policies report of the default window, also written as a stamped CSV file."""
    return _written(spark, root, "all_policies_report", coverage.all_policies_report(_mart(spark, root)))


def on_risk_wide(spark: SparkSession, root: str) -> DataFrame:
    """The on-risk report with a column per custom field, for spreadsheets; also written as CSV parts."""
    return _written_wide(spark, root, "on_risk_wide",
                         coverage.on_risk_report(_mart(spark, root), shown=coverage.WIDE_FIELDS), ordered=True)


def all_policies_wide(spark: SparkSession, root: str) -> DataFrame:
    """The all-policies report with a column per custom field; also written as CSV parts."""
    return _written_wide(spark, root, "all_policies_wide",
                         coverage.all_policies_report(_mart(spark, root), shown=coverage.WIDE_FIELDS))


def in_force_by_month(spark: SparkSession, root: str) -> DataFrame:
    return coverage.in_force_by_month(_mart(spark, root))


def coverage_as_known(spark: SparkSession, root: str) -> DataFrame:
    return coverage.coverage_as_known(_mart(spark, root))


def in_force_vehicles_by_make(spark: SparkSession, root: str) -> DataFrame:
    return coverage.in_force_vehicles_by_make(_mart(spark, root))


# ---- policies -------------------------------------------------------------
def policyholder_count(spark: SparkSession, root: str) -> DataFrame:
    return policies.policyholder_count(_mart(spark, root))


def policy_count(spark: SparkSession, root: str) -> DataFrame:
    return policies.policy_count(_mart(spark, root))


def approx_distinct_holders_by_product(spark: SparkSession, root: str) -> DataFrame:
    return policies.approx_distinct_holders_by_product(_mart(spark, root))


def in_effect_policies(spark: SparkSession, root: str) -> DataFrame:
    return policies.in_effect_policies(_mart(spark, root))


def modification_counts(spark: SparkSession, root: str) -> DataFrame:
    return policies.modification_counts(_mart(spark, root))


def modification_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    return policies.modification_counts_by_month(_mart(spark, root))


def policy_grace_periods(spark: SparkSession, root: str) -> DataFrame:
    return policies.policy_grace_periods(_mart(spark, root))


def grace_outcome_by_product(spark: SparkSession, root: str) -> DataFrame:
    return policies.grace_outcome_by_product(_mart(spark, root))


def grace_periods_active(spark: SparkSession, root: str) -> DataFrame:
    return policies.grace_periods_active(_mart(spark, root))


def policy_status(spark: SparkSession, root: str) -> DataFrame:
    return policies.policy_status(_mart(spark, root))


def policy_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return policies.policy_status_counts(_mart(spark, root))


def policy_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    return policies.policy_status_by_month(_mart(spark, root))


def policy_movement_by_month(spark: SparkSession, root: str) -> DataFrame:
    return policies.policy_movement_by_month(_mart(spark, root))


def holder_retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return policies.holder_retention_by_cohort(_mart(spark, root))


def holder_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return policies.holder_portfolio(_mart(spark, root))


def policy_term_summary(spark: SparkSession, root: str) -> DataFrame:
    return policies.policy_term_summary(_mart(spark, root))


def policy_timeline(spark: SparkSession, root: str) -> DataFrame:
    return timeline.policy_timeline(_mart(spark, root))


def policyholder_match(spark: SparkSession, root: str) -> DataFrame:
    return holders.policyholder_match(_mart(spark, root))


def renewal_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    return renewals.renewal_rate_by_month(_mart(spark, root))


# ---- premium --------------------------------------------------------------
def earned_premium(spark: SparkSession, root: str) -> DataFrame:
    return premium.earned_premium(_mart(spark, root))


def earned_premium_by_month(spark: SparkSession, root: str) -> DataFrame:
    return premium.earned_premium_by_month(_mart(spark, root))


def gwp_by_product(spark: SparkSession, root: str) -> DataFrame:
    return premium.gwp_by_product(_mart(spark, root))


def gwp_by_policy(spark: SparkSession, root: str) -> DataFrame:
    return premium.gwp_by_policy(_mart(spark, root))


def gwp_detail(spark: SparkSession, root: str) -> DataFrame:
    return premium.gwp_detail(_mart(spark, root))


def top_policies_by_gwp(spark: SparkSession, root: str) -> DataFrame:
    return premium.top_policies_by_gwp(_mart(spark, root))


def written_premium_by_month(spark: SparkSession, root: str) -> DataFrame:
    return premium.written_premium_by_month(_mart(spark, root))


def issued_written_premium(spark: SparkSession, root: str) -> DataFrame:
    return premium.issued_written_premium(_mart(spark, root))


def unearned_premium_receivable(spark: SparkSession, root: str) -> DataFrame:
    return premium.unearned_premium_receivable(_mart(spark, root))


def unearned_premium_by_product(spark: SparkSession, root: str) -> DataFrame:
    return premium.unearned_premium_by_product(_mart(spark, root))


def unearned_premium_rollforward(spark: SparkSession, root: str) -> DataFrame:
    return premium.unearned_premium_rollforward(_mart(spark, root))


def retroactive_premium_changes(spark: SparkSession, root: str) -> DataFrame:
    return premium.retroactive_premium_changes(_mart(spark, root))


def premium_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return premium.premium_ledger_reconciliation(_mart(spark, root))


def approx_premium_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return premium.approx_premium_quantiles(_mart(spark, root))


def booked_earned_premium_by_month(spark: SparkSession, root: str) -> DataFrame:
    return premium.booked_earned_premium_by_month(_mart(spark, root))


# ---- ledger and billing ---------------------------------------------------
def financial_transactions_report(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines of the default window, also written as ``financial_txns_<start>-<end>.csv``."""
    return _written(spark, root, "financial_transactions_report",
                    ledger.financial_transactions_report(_mart(spark, root)))


def transaction_financial_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Financial impact of the default window, also written as a stamped CSV file."""
    return _written(spark, root, "transaction_financial_impact_report",
                    ledger.transaction_financial_impact_report(_mart(spark, root)))


def paid_financial_transactions(spark: SparkSession, root: str) -> DataFrame:
    return ledger.paid_financial_transactions(_mart(spark, root))


def payable_commissions(spark: SparkSession, root: str) -> DataFrame:
    return ledger.payable_commissions(_mart(spark, root))


def policy_invoice_transactions(spark: SparkSession, root: str) -> DataFrame:
    return ledger.policy_invoice_transactions(_mart(spark, root))


def invoices_as_of(spark: SparkSession, root: str) -> DataFrame:
    return ledger.invoices_as_of(_mart(spark, root))


def invoice_premium_transactions(spark: SparkSession, root: str) -> DataFrame:
    return ledger.invoice_premium_transactions(_mart(spark, root))


def invoice_balance(spark: SparkSession, root: str) -> DataFrame:
    return ledger.invoice_balance(_mart(spark, root))


def receivables_aging(spark: SparkSession, root: str) -> DataFrame:
    return ledger.receivables_aging(_mart(spark, root))


def commission_statement(spark: SparkSession, root: str) -> DataFrame:
    return ledger.commission_statement(_mart(spark, root))


def commission_by_product_month(spark: SparkSession, root: str) -> DataFrame:
    return ledger.commission_by_product_month(_mart(spark, root))


def ledger_summary_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ledger.ledger_summary_by_month(_mart(spark, root))


def invoice_payment_lag(spark: SparkSession, root: str) -> DataFrame:
    return ledger.invoice_payment_lag(_mart(spark, root))


# ---- claims ---------------------------------------------------------------
def claims_report(spark: SparkSession, root: str) -> DataFrame:
    return claims.claims_report(_mart(spark, root))


def claim_reserves(spark: SparkSession, root: str) -> DataFrame:
    return claims.claim_reserves(_mart(spark, root))


def claim_reserve_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return claims.claim_reserve_status_counts(_mart(spark, root))


def claims_payables(spark: SparkSession, root: str) -> DataFrame:
    return claims.claims_payables(_mart(spark, root))


def claim_payments_net(spark: SparkSession, root: str) -> DataFrame:
    return claims.claim_payments_net(_mart(spark, root))


def loss_development_triangle(spark: SparkSession, root: str) -> DataFrame:
    return claims.loss_development_triangle(_mart(spark, root))


def claim_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return claims.claim_lifecycle(_mart(spark, root))


def claim_severity_by_peril(spark: SparkSession, root: str) -> DataFrame:
    return claims.claim_severity_by_peril(_mart(spark, root))


def claim_frequency_by_product(spark: SparkSession, root: str) -> DataFrame:
    return claims.claim_frequency_by_product(_mart(spark, root))


def loss_ratio_by_product(spark: SparkSession, root: str) -> DataFrame:
    return claims.loss_ratio_by_product(_mart(spark, root))


def claim_cover_check(spark: SparkSession, root: str) -> DataFrame:
    return claims.claim_cover_check(_mart(spark, root))


def ultimate_loss_by_accident_year(spark: SparkSession, root: str) -> DataFrame:
    return claims.ultimate_loss_by_accident_year(_mart(spark, root))


def claims_incurred(spark: SparkSession, root: str) -> DataFrame:
    return claims.claims_incurred(_mart(spark, root))


def claim_frequency_rating(spark: SparkSession, root: str) -> DataFrame:
    return rating.claim_frequency_rating(_mart(spark, root))


# ---- custom fields --------------------------------------------------------
def custom_field_changes(spark: SparkSession, root: str) -> DataFrame:
    return fields.custom_field_changes(_mart(spark, root))


def fields_json_by_version(spark: SparkSession, root: str) -> DataFrame:
    return fields.fields_json_by_version(_mart(spark, root))


def fields_flatten(spark: SparkSession, root: str) -> DataFrame:
    return fields.fields_flatten(_mart(spark, root))


def field_catalog(spark: SparkSession, root: str) -> DataFrame:
    return fields.field_catalog(_mart(spark, root))


def driver_group_summary(spark: SparkSession, root: str) -> DataFrame:
    return fields.driver_group_summary(_mart(spark, root))


def field_type_violations(spark: SparkSession, root: str) -> DataFrame:
    """Writes the quarantine table of failing field rows and returns it."""
    path = work_dir(spark, "field_type_violations", root)
    fields.field_type_violations(_mart(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- data checks and conforming -------------------------------------------
def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.dangling_references(_mart(spark, root))


def overlapping_current_versions(spark: SparkSession, root: str) -> DataFrame:
    return quality.overlapping_current_versions(_mart(spark, root))


def ledger_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return conform.write_ledger_dedupe(_mart(spark, root), work_dir(spark, "ledger_dedupe", root))


def mart_load(spark: SparkSession, root: str) -> DataFrame:
    return conform.mart_load(_mart(spark, root), work_dir(spark, "mart_load", root))


def mart_pseudonymise(spark: SparkSession, root: str) -> DataFrame:
    """A copy of the mart without personal data. The secret is the setting
    ``covermart.pseudonym.secret``; without one a new secret is drawn and forgotten, so
    the pseudonyms of two copies have nothing in common."""
    secret = spark.conf.get("covermart.pseudonym.secret", None) or secrets.token_hex(32)
    return privacy.mart_pseudonymise(_mart(spark, root), work_dir(spark, "mart_pseudonymise", root), secret)


# ---- writers and streams --------------------------------------------------
def report_pack(spark: SparkSession, root: str) -> DataFrame:
    return _report_pack(_mart(spark, root), work_dir(spark, "report_pack", root))


def ledger_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streams the ledger file into a deduplicated table, then returns the table."""
    base = work_dir(spark, "ledger_stream_ingest", root)
    lines = ledger_stream.read_ledger_stream(spark, f"{root.rstrip('/')}/financial_transaction.parquet")
    query = ledger_stream.ingest_ledger(lines, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return ledger_stream.read_ingested(spark, f"{base}/table")


def posted_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streams the ledger into running daily totals, then returns the current totals."""
    base = work_dir(spark, "posted_totals_stream", root)
    lines = ledger_stream.read_ledger_stream(spark, f"{root.rstrip('/')}/financial_transaction.parquet")
    query = ledger_stream.run_daily_totals(lines, f"{base}/updates", f"{base}/checkpoint")
    query.awaitTermination()
    return ledger_stream.current_daily_totals(spark, f"{base}/updates")


def claim_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upserts every claim's current revision into the claim-state table and returns it."""
    return claim_state.upsert_claim_state(_mart(spark, root).claim, work_dir(spark, "claim_state", root))

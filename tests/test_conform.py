"""The conforming load and the ledger de-duplication against DuckDB counts."""

from collections import Counter

import duckdb
from pyspark.sql import functions as F

from covermart.operators.dedupe import repeated_keys, split_conflicts
from covermart.plans import conform
from covermart.sources.mart import Mart

# Tables with their reference checks written out by hand: column, target table, target key.
CHECKS = {
    "policy": [],
    "claim_payable": [("sub_claim_locator", "sub_claim", "locator"),
                      ("reversed_locator", "claim_payable", "locator")],
    "financial_transaction": [("policy_locator", "policy", "locator"),
                              ("invoice_locator", "invoice", "locator"),
                              ("policy_modification_locator", "policy_modification", "locator"),
                              ("peril_characteristics_locator", "peril_characteristics", "locator")],
}


def expected_counts(root, table):
    con = duckdb.connect()
    for t in ("policy", "sub_claim", "claim_payable", "invoice", "policy_modification",
              "peril_characteristics", "financial_transaction"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    key = "id" if table == "financial_transaction" else "locator"
    bad = [f"{key} IS NULL"] + [
        f"({c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {t} x WHERE x.{k} = d.{c}))"
        for c, t, k in CHECKS[table]]
    read = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
    distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {table})").fetchone()[0]
    quarantined = con.execute(
        f"SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d WHERE {' OR '.join(bad)}").fetchone()[0]
    return read, read - distinct, quarantined, distinct - quarantined


def test_ledger_dedupe_conflicts_quarantined(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None), (3, None)]
    df = spark.createDataFrame(rows, "id bigint, policy_locator string")
    m = Mart.from_frames({"financial_transaction": df})
    clean, quarantine = conform.ledger_dedupe(m)
    assert sorted(r.id for r in clean.collect()) == [1, 3]
    assert sorted((r.id, r.policy_locator) for r in quarantine.collect()) == [(2, "b"), (2, "c")]


def test_rows_of_single_keys_are_not_shuffled(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None), (4, "d"), (None, "n"), (None, "n")]
    df = spark.createDataFrame(rows, "id bigint, policy_locator string")
    repeated = repeated_keys(df, "id")
    assert Counter(r.id for r in repeated.collect()) == Counter([1, 2, None])
    for keys in (None, repeated, F.broadcast(repeated)):
        clean, conflicting = split_conflicts(df, "id", keys)
        assert Counter(map(tuple, clean.collect())) == Counter([(1, "a"), (3, None), (4, "d"), (None, "n")])
        assert [r.id for r in conflicting.collect()] == [2]
    single = clean._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "LeftAnti" in single and "rightHint=(strategy=broadcast)" in single

"""CSV reports, the report pack, and reading the mart from other sources."""

import csv
import os
import tempfile
from covermart.sources.mart import Mart
from tests.conftest import data_root


def test_mart_from_jdbc_in_memory_derby(spark):
    url = "jdbc:derby:memory:mart;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    policy = Mart.from_parquet(spark, data_root("sf0.001")).policy.drop("grace_periods")
    policy.write.jdbc(url, "policy", mode="overwrite", properties=props)
    m = Mart.from_jdbc(spark, url, props, partitioning={
        "policy": {"predicates": ['"created_timestamp" < 1650000000000', '"created_timestamp" >= 1650000000000']}})
    got = m.policy
    assert got.count() == policy.count()
    assert got.schema["created_timestamp"].dataType.typeName() == "long"
    assert got.rdd.getNumPartitions() == 2
    ranged = Mart.from_jdbc(spark, url, props, partitioning={
        "policy": {"column": "created_timestamp", "lowerBound": 1600000000000,
                   "upperBound": 1700000000000, "numPartitions": 3}}).policy
    assert ranged.count() == policy.count() and ranged.rdd.getNumPartitions() == 3


def test_conform_fills_missing_and_keeps_extra(spark):
    df = spark.createDataFrame([("C1", "P1", 5)], "locator string, policy_locator string, extra int")
    m = Mart.from_frames({"claim": df})
    assert m.claim.columns[-1] == "extra"
    assert m.claim.first().versions is None


def test_mart_from_catalog_and_deduplicated_flag(spark):
    m = Mart.from_parquet(spark, data_root("odd"))
    m.financial_transaction.createOrReplaceGlobalTempView("financial_transaction")
    m.policy.createOrReplaceGlobalTempView("policy")
    from_catalog = Mart.from_catalog(spark, "global_temp")
    assert from_catalog.policy.count() == m.policy.count()
    lines = m.financial_transaction
    # Conformed input: the ledger is used as it is; raw input: one row per id.
    assert Mart.from_frames({"financial_transaction": lines}, deduplicated=True).ledger("amount").count() == lines.count()
    assert from_catalog.ledger("amount").count() == lines.select("id").distinct().count()

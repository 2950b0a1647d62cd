"""Copies without personal data. Every name and contact here is made up for the test."""

import hashlib
import hmac

from pyspark.sql import functions as F

from covermart.plans.privacy import mart_pseudonymise, pseudonym
from covermart.sources.schemas import ALL_TABLES
from tests.helpers import make_mart, money


def test_pseudonym_is_a_keyed_hash(spark):
    values = ["", "Åsa", "x" * 500, None]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", pseudonym(F.col("v"), "made-up secret", "email").alias("p"))
    key = hashlib.sha256(b"email\0made-up secret").digest()
    assert {r.v: r.p for r in df.collect()} == {
        v: v if v is None else hmac.new(key, v.encode(), hashlib.sha256).hexdigest()[:32] for v in values}


def sample(spark):
    def field(i, name, value):
        return dict(id=i, level="policy", field_name=name, field_value=value, is_group=False)
    return make_mart(
        spark,
        policyholder=[dict(locator="H1", first_name="Ann", last_name="Ann", birth_date="1990-01-01", email="Ann@x.test", phone="1", address="Here", segment="private"),
                      dict(locator="H2", first_name="ann", last_name=None, email="Ann@x.test", segment="private")],
        policy=[dict(locator="P1", policyholder_locator="H1"), dict(locator="P2", policyholder_locator="H1")],
        characteristics_field=[field(1, "driver_firstname", "Ann"), field(1, "driver_firstname", "Ann"), field(2, "driver_lastname", "Ann"),
                               field(3, "notes", "Ann called"), field(4, "vin", None), field(5, "make", "Ann")],
        claim_payable=[dict(locator="Y", amount=money(3), comment="to Ann")])


def test_copy_keeps_joins_and_no_original_values(spark, tmp_path):
    m = sample(spark)
    out = [str(tmp_path / n) for n in ("a", "b", "c")]
    counts = {tuple(r)[:3]: tuple(r)[3:] for r in mart_pseudonymise(m, out[0], "s1").collect()}
    assert len(counts) == 13
    assert counts["policy", "policyholder_locator", None] == (2, 1, 1)
    assert counts["policyholder", "first_name", None] == (2, 2, 2)  # case counts
    assert counts["policyholder", "email", None] == (2, 1, 1)
    assert counts["policyholder", "address", None] == (1, 1, 0)
    assert counts["characteristics_field", "field_value", "driver_firstname"] == (2, 1, 1)
    assert counts["characteristics_field", "field_value", "notes"] == (1, 1, 0)
    assert counts["characteristics_field", "field_value", "vin"] == (0, 0, 0)

    def rows(folder, table):
        return sorted(map(str, spark.read.parquet(f"{folder}/{table}").collect()))
    for secret, folder in (("s1", out[1]), ("s2", out[2])):
        mart_pseudonymise(m, folder, secret)
    assert all(rows(out[0], t) == rows(out[1], t) for t in ALL_TABLES)
    assert rows(out[0], "policyholder") != rows(out[2], "policyholder")
    holders, policies, fields = (spark.read.parquet(f"{out[0]}/{t}") for t in ("policyholder", "policy", "characteristics_field"))
    assert policies.join(holders, policies.policyholder_locator == holders.locator).count() == 2
    assert "Ann" not in str(holders.collect()) + str(spark.read.parquet(f"{out[0]}/claim_payable").collect())
    assert [r.field_value for r in fields.collect() if r.field_value == "Ann"] == ["Ann"]  # the make is no personal data


def test_empty_mart_lists_all_columns(spark, tmp_path):
    found = mart_pseudonymise(make_mart(spark), str(tmp_path / "copy"), "s").collect()
    assert [tuple(r)[3:] for r in found] == [(0, 0, 0)] * 13

"""Hand-worked cases of cover checks, portfolio movements, field changes, expected
losses and retention. Every row here is made up for the test."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from covermart.functions.temporal import to_millis
from covermart.plans import claims, fields, policies
from covermart.sources.mart import Mart
from tests.conftest import data_root
from tests.helpers import DAY, make_mart, money

T0 = 1_700_000_000_000


def version(locator, start, end, **kw):
    return dict(locator=locator, peril_locator="R1", policy_locator="P1", premium=money(5), start_timestamp=T0 + start * DAY,
                end_timestamp=T0 + end * DAY, issued_timestamp=T0) | kw


def test_cover_at_the_incident(spark):
    def claim(name, day):
        revisions = None if day is None else [(2, "open", T0, T0 + day * DAY, T0), (1, "closed", T0 + DAY, T0, T0)]
        return dict(locator=name, policy_locator="P1", discarded=name == "C1", versions=revisions)
    days = {"C1": 10, "C2": 9, "C3": 25, "C4": None, "C5": 40, "C6": 30}
    m = make_mart(spark, policy=[dict(locator="P1", cancellation_timestamp=T0 + 25 * DAY)], claim=[claim(c, d) for c, d in days.items()],
                  sub_claim=[dict(locator="S" + c, claim_locator=c, policy_locator="P1", peril_locator="R1") for c in days],
                  peril_characteristics=[version("V1", 0, 10), version("V2", 10, 30), version("V3", 20, 30), version("V4", 20, 30),
                                         version("V5", 24, 50, replaced_timestamp=T0), version("V6", 24, 50, issued_timestamp=None)])
    found = {r.sub_claim_locator: (r.covered, r.after_cancellation, r.peril_characteristics_locator) for r in claims.claim_cover_check(m).collect()}
    assert found == {"SC1": (True, False, "V2"), "SC2": (True, False, "V1"), "SC3": (True, True, "V4"), "SC4": (None, None, None),
                     "SC5": (False, True, None), "SC6": (False, True, None)}


def test_movements_of_single_policies(spark):
    def at(date):
        return to_millis(date)
    def event(policy, date, type, issued=None, locator=None):
        return dict(locator=locator or policy + date + type, policy_locator=policy, name=type, type=type, effective_timestamp=at(date), issued_timestamp=issued)
    term = dict(product_name="renters", issued_timestamp=1, policy_start_timestamp=at("2021-01-15"), policy_end_timestamp=at("2021-06-01"))
    m = make_mart(spark, policy=[dict(locator=p, **term) for p in "ABCDE"] + [dict(locator="F", **term | {"issued_timestamp": None})],
                  policy_modification=[
                      event("A", "2021-03-01", "cancel"), event("A", "2021-04-10", "reinstate"),  # cancelled at the first instant of March
                      event("B", "2021-03-05", "lapse", None, "B1"), event("B", "2021-03-05", "create", None, "B0"),  # the last by locator counts
                      event("C", "2021-03-05", "cancel", 5), event("C", "2021-03-05", "reinstate", 6),
                      event("D", "2021-02-10", "cancel"), event("D", "2021-02-20", "reinstate"), event("D", "2021-05-20", "cancel")])
    rows = policies.policy_movement_by_month(m, "2021-01", 7).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [  # opening, new, reinstated, cancelled, lapsed, expired, closing
        ("2021-01", "renters", 0, 5, 0, 0, 0, 0, 5), ("2021-02", "renters", 5, 0, 0, 1, 0, 0, 4), ("2021-03", "renters", 4, 0, 0, 0, 1, 0, 3),
        ("2021-04", "renters", 3, 0, 1, 0, 0, 0, 4), ("2021-05", "renters", 4, 0, 0, 1, 0, 3, 0)]


@pytest.mark.parametrize("root", ["odd", "sf0.01"])
def test_movements_add_up(spark, root):
    rows = policies.policy_movement_by_month(Mart.from_parquet(spark, data_root(root))).collect()
    opening = {(r.product_name, r.month): r.opening_count for r in rows}
    for r in rows:
        assert r.opening_count + r.new_count + r.reinstated_count - r.cancelled_count - r.lapsed_count - r.expired_count == r.closing_count
        year, month = map(int, r.month.split("-"))
        following = f"{year + month // 12}-{month % 12 + 1:02d}"
        assert opening.get((r.product_name, following), 0 if following < "2026" else r.closing_count) == r.closing_count


def test_field_changes(spark):
    def field(owner, id, name, value, **kw):
        return dict(id=id, level="peril", characteristics_locator=owner, field_name=name, field_value=value, is_group=False) | kw
    m = make_mart(spark, peril_characteristics=[version("V1", 0, 1), version("V3", 1, 2), version("V2", 1, 2), version("V0", 0, 9, replaced_timestamp=T0), version("W1", 0, 1, peril_locator="R2")],
                  characteristics_field=[
                      field("V1", 1, "gone", "1"), field("V1", 2, "same", "1"), field("V1", 3, "null", None), field("V1", 4, "two", "b"), field("V1", 5, "two", "a"),
                      field("V2", 10, "same", "1"), field("V2", 11, "null", "x"), field("V2", 11, "null", "x"), field("V2", 12, "two", "a"), field("V2", 13, "two", "b"),
                      field("V2", 14, "new", ""), field("V2", 15, "same", "1", parent_name="g", parent_locator="G"), field("V2", 16, "empty", None),
                      field("V0", 20, "gone", "2"), field("W1", 21, "gone", "2")])
    found = {(r.characteristics_locator, r.parent_name, r.field_name): (r.old_value, r.new_value) for r in fields.custom_field_changes(m).collect()}
    assert found == {
        ("V2", None, "gone"): ("1", None), ("V2", None, "null"): (None, "x"), ("V2", None, "two"): ("b,a", "a,b"), ("V2", None, "new"): (None, ""), ("V2", "g", "same"): (None, "1"),
        # V3 starts with V2, comes after it by locator and has no fields.
        ("V3", None, "same"): ("1", None), ("V3", None, "null"): ("x", None), ("V3", None, "two"): ("a,b", None), ("V3", None, "new"): ("", None), ("V3", "g", "same"): ("1", None)}


def test_chain_ladder_worked_out_by_hand(spark):
    paid = {2021: [100, 50, 0, 15], 2022: [200, 60, 26], 2023: [0, 0], 2024: [80], 2025: [999]}  # by year since the accident
    def at(year):
        return to_millis(f"{year}-06-01")
    m = make_mart(spark, claim=[dict(locator=f"C{a}", discarded=a == 2022, versions=[(1, "open", at(a), at(a), at(a))]) for a in paid] + [dict(locator="none", discarded=False)],
                  sub_claim=[dict(locator=f"S{a}", claim_locator=f"C{a}") for a in paid] + [dict(locator="Snone", claim_locator="none")],
                  claim_payable=[dict(locator=f"{a}-{d}-{part}", sub_claim_locator=f"S{a}", amount=money(x), created_timestamp=at(a + d))
                                 for a, amounts in paid.items() for d, amount in enumerate(amounts) for part, x in enumerate((amount + 7, -7))]
                  + [dict(locator="late", sub_claim_locator="S2022", amount=money(5), created_timestamp=at(2025)),
                     dict(locator="lost", sub_claim_locator="Snone", amount=money(5), created_timestamp=at(2022))])
    rows = {r.accident_year: r for r in claims.ultimate_loss_by_accident_year(m, 2024).collect()}
    ages = [(150 + 260 + 0) / (100 + 200 + 0), (150 + 286) / (150 + 260), 165 / 150]
    factors = {2021: 1.0, 2022: ages[2], 2023: ages[1] * ages[2], 2024: ages[0] * ages[1] * ages[2]}
    assert {a: r.paid_loss for a, r in rows.items()} == {2021: Decimal(165), 2022: Decimal(286), 2023: Decimal(0), 2024: Decimal(80)}
    for a, r in rows.items():
        assert r.development_factor == pytest.approx(factors[a]) and r.ultimate_loss == pytest.approx(float(r.paid_loss) * factors[a])
        assert r.unpaid_loss == pytest.approx(r.ultimate_loss - float(r.paid_loss))
    assert claims.ultimate_loss_by_accident_year(m, 2020).collect() == []
    assert [tuple(r)[:3] for r in claims.ultimate_loss_by_accident_year(m, 2021).collect()] == [(2021, Decimal(100), 1.0)]


def test_retention_of_a_holder_who_returns(spark):
    def policy(locator, holder, start, end, **kw):
        return dict(locator=locator, policyholder_locator=holder, issued_timestamp=1, policy_start_timestamp=to_millis(start), policy_end_timestamp=to_millis(end)) | kw
    m = make_mart(spark, policy=[
        policy("1", "A", "2022-01-31", "2022-03-01"), policy("2", "A", "2022-01-31", "2022-02-02"), policy("3", "A", "2022-05-01", "2022-05-02"),
        policy("4", "B", "2022-01-01", "2023-01-01", cancellation_timestamp=to_millis("2022-02-01")),
        policy("5", "C", "2022-01-01", "2023-01-01", cancellation_timestamp=to_millis("2022-01-01")), policy("6", "D", "2022-01-01", "2023-01-01", issued_timestamp=None)])
    rows = policies.holder_retention_by_cohort(m).orderBy("months_since").collect()
    assert [tuple(r) for r in rows] == [("2022-01", 0, 2, 2, 1.0), ("2022-01", 1, 1, 2, 0.5), ("2022-01", 4, 1, 2, 0.5)]
    everyone = policies.holder_retention_by_cohort(Mart.from_parquet(spark, data_root("odd")))
    assert everyone.filter((F.col("retention") > 1) | ((F.col("months_since") == 0) & (F.col("retention") != 1))).isEmpty()

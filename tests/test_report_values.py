"""Reports over one small portfolio, with every row of their results worked out by
hand. All names, numbers and rows are made up for the test.

The portfolio: policy P1 (renters) is issued, changed on day 40 and has two claims;
P2 (motorcycle) is never issued; invoice I3 names a policy that is missing.
"""

import pytest

from covermart.functions.temporal import to_millis
from covermart.plans import claims, fields, premium, quality
from tests.helpers import DAY, make_mart, money


def d(day):
    """Midnight of a day counted from 2023-01-01."""
    return to_millis("2023-01-01") + day * DAY


def rows(columns, *values):
    return [dict(zip(columns.split(), v)) for v in values]


def field(id, level, owner, name, value, parent=None, group=None, is_group=False):
    return dict(id=id, level=level, characteristics_locator=owner, field_name=name, field_value=value, parent_name=parent, parent_locator=group, is_group=is_group)


@pytest.fixture(scope="module")
def mart(spark):
    year = dict(start_timestamp=d(0), end_timestamp=d(365))
    month = dict(start_timestamp=d(0), end_timestamp=d(31))
    line = rows("id type amount policy_locator invoice_locator policy_modification_locator peril_characteristics_locator posted_timestamp commission_recipient tax_name fee_name",
                (1, "premium", money(100), "P1", "I1", "M1", "V1", d(1)), (1, "premium", money(100), "P1", "I1", "M1", "V1", d(1)),
                (2, "commission", money(-10), "P1", "I1", "M1", "V1", d(1), "B1"), (3, "tax", money(5), "P1", "I1", "M1", "V1", d(1), None, "vat"),
                (4, "fee", money(3), "P1", None, "M2", None, d(40), None, None, "admin"), (5, "premium", money(-100), "P1", "I2", "M2", "V1", d(40)),
                (6, "premium", money(60), "P1", "I2", "M2", "V2", d(40)), (7, "premium", money(7), "P2", None, None, "V4", d(0)))
    return make_mart(
        spark,
        policy=[dict(locator="P1", policyholder_locator="H1", product_name="renters", currency="USD", issued_timestamp=d(-5), policy_start_timestamp=d(0),
                     policy_end_timestamp=d(365), grace_periods=[("G1", d(10), d(20), None)]),
                dict(locator="P2", policyholder_locator="H1", product_name="motorcycle", currency="EUR", policy_start_timestamp=d(0), policy_end_timestamp=d(31))],
        exposure=rows("locator policy_locator name perils", ("E1", "P1", "vehicle", [("R1", "collision"), ("R2", "theft")]), ("E2", "P2", "motorcycle", [("R3", "theft")])),
        policy_characteristics=[dict(locator="C1", policy_locator="P1", **year), dict(locator="C0", policy_locator="P1", replaced_timestamp=d(40), **year)],
        exposure_characteristics=[dict(locator="X1", exposure_locator="E1", policy_locator="P1", issued_timestamp=d(-5), **year), dict(locator="X2", exposure_locator="E2", policy_locator="P2", **month)],
        peril_characteristics=[
            dict(locator="V1", peril_locator="R1", policy_locator="P1", premium=money(100), created_timestamp=d(-10), issued_timestamp=d(-5), replaced_timestamp=d(40), **year),
            dict(locator="V2", peril_locator="R1", policy_locator="P1", premium=money(60), created_timestamp=d(40), issued_timestamp=d(40), **year),
            dict(locator="V3", peril_locator="R2", policy_locator="P1", premium=money(10), created_timestamp=d(-10), issued_timestamp=d(-5), **year),
            dict(locator="V4", peril_locator="R3", policy_locator="P2", premium=money(7), created_timestamp=d(0), **month)],
        policy_modification=rows("locator policy_locator name type effective_timestamp issued_timestamp", ("M1", "P1", "New", "create", d(0), d(-5)),
                                 ("M2", "P1", "Change", "endorse", d(40), d(40)), ("M3", "P2", "Draft", None, d(0))),
        invoice=rows("locator id policy_locator status settlement_status settlement_type created_timestamp due_timestamp payments",
                     ("I1", 2, "P1", "paid", "settled", "payment", d(1), d(15), [(d(20), None), (d(10), d(12))]),
                     ("I2", 1, "P1", "outstanding", "open", None, d(40), d(45)), ("I3", 3, "gone", "outstanding", "open", None, d(2), d(2))),
        financial_transaction=[r | year for r in line],
        claim=[dict(locator="K1", policy_locator="P1", product_name="renters", created_timestamp=d(50), discarded=False,
                    versions=[(1, "open", d(50), d(45), d(50)), (2, "closed", d(60), d(45), d(50))]),
               dict(locator="K2", policy_locator="P1", product_name="renters", created_timestamp=d(70), discarded=True)],
        sub_claim=rows("locator claim_locator policy_locator peril_locator created_timestamp", ("S1", "K1", "P1", "R1", d(50)), ("S2", "K1", "P1", "R2", d(51)), ("S3", "K2", "P1", "R1", d(70))),
        claim_payable=rows("locator sub_claim_locator amount reserve_type reversed_locator created_timestamp", ("Y1", "S1", money(40), "loss", None, d(55)),
                           ("Y2", "S1", money(-40), "loss", "Y1", d(56)), ("Y3", "S2", money(9), "expense", None, d(400))),
        characteristics_field=[
            field(1, "policy", "C1", "drivers", "G1", is_group=True), field(2, "policy", "C1", "driver_firstname", "Ann", "drivers", "G1"),
            field(3, "policy", "C1", "driver_firstname", "Bea", "drivers", "G1"), field(4, "policy", "C1", "driver_designation", None, "drivers", "G1"),
            field(5, "policy", "C0", "driver_lastname", "Cox", "drivers", "G2"), field(6, "exposure", "X1", "make", "Old"), field(7, "exposure", "X1", "make", " Audi\t"), field(7, "exposure", "X1", "make", " Audi\t")])
ORDERED = {"drivers", "invoices by day 40"}


def test_references_that_name_nothing(mart):
    found = {(r.table_name, r.column_name): (r.checked, r.dangling) for r in quality.dangling_references(mart).collect()}
    assert found["invoice", "policy_locator"] == (3, 1)
    assert found["financial_transaction", "policy_locator"] == (8, 0) and found["claim_payable", "reversed_locator"] == (1, 0)
    # G2 has members, but no row that marks the group.
    assert found["characteristics_field", "parent_locator"] == (4, 1)


def test_unearned_premium_rolls_forward(mart):
    months = premium.unearned_premium_rollforward(mart).orderBy("month").collect()
    assert [r.month for r in months] == ["2022-12"] + [f"2023-{m:02d}" for m in range(1, 13)]
    first, january, february = months[:3]
    assert (first.opening_unearned, first.written_premium, first.earned_premium, first.closing_unearned) == (0, 10, 0, 10)
    assert january.earned_premium == pytest.approx(70 * 31 / 365) and january.closing_unearned == pytest.approx(10 - 70 * 31 / 365, abs=1e-6)
    assert february.written_premium == 60 and months[-1].closing_unearned == 0

"""Hand-worked cases of matching policyholders, timelines, renewals, incurred claims,
booked premium and rating. Every row here, names and contacts included, is made up for
the test."""

import numpy as np
import pytest

from covermart.functions.temporal import to_millis
from covermart.plans import claims, holders, premium, rating, renewals, timeline
from tests.helpers import DAY, make_mart, money

T0 = 1_600_000_000_000


def test_people_linked_over_several_records(spark):
    def holder(locator, first, last, born, email=None, phone=None):
        return dict(locator=locator, first_name=first, last_name=last, birth_date=born, email=email, phone=phone)
    rows = [
        holder("D", "Åsa", " Berg", "1990-01-01", "a@x.test"),
        holder("C", "ÅSA ", "berg", "1990-01-01", None, "+1 (55) 5"),   # same name as D
        holder("B", "Other", "Name", "1990-01-01", "", "15 55"),        # same digits as C, linked to D through it
        holder("A", "Åsa", "Berg", "1990-01-02", "a@x.test", "1555"),   # born on another day
        holder("E", "Asa", "Berg", "1990-01-01", "", "none"),           # the accent counts; nothing else is known
        holder("F", None, "Firm", None, "f@x.test"), holder("G", None, "Firm", None, "f@x.test"),
        holder("H", None, "Lee", "1980-05-05"), holder("I", None, "Lee", "1980-05-05")]  # half a name is none
    m = make_mart(spark, policyholder=rows, policy=[dict(locator=f"P{i}", policyholder_locator=h) for i, h in enumerate("BBDAX")])
    found = {r[0]: tuple(r)[1:] for r in holders.policyholder_match(m).collect()}
    assert found == {"B": ("B", 3, 3), "C": ("B", 3, 3), "D": ("B", 3, 3), "A": ("A", 1, 1), "E": ("E", 1, 0),
                     **{h: (h, 1, 0) for h in "FGHI"}}
    assert holders.policyholder_match(make_mart(spark)).count() == 0


def test_timeline_orders_ties_and_leaves_out_what_has_no_time(spark):
    m = make_mart(
        spark,
        policy=[dict(locator="P", grace_periods=[("G", T0, T0 + DAY, None)]), dict(locator="Q")],
        policy_modification=[dict(locator=x, policy_locator="P", name=n, effective_timestamp=T0) for x, n in (("M2", "b"), ("M1", None), ("M1", "a"))],
        invoice=[dict(locator="I", policy_locator="P", status="paid", created_timestamp=T0 - 400 * DAY, payments=[(T0, None), (T0, T0 + 1), None])],
        claim=[dict(locator="C", policy_locator="P", discarded=True, created_timestamp=T0 + 2, versions=[(1, "open", T0 + 3, T0, T0)])],
        sub_claim=[dict(locator="S", claim_locator="C", policy_locator="P")],
        claim_payable=[dict(locator="Y1", sub_claim_locator="S", amount=money(-5), reserve_type="loss", created_timestamp=T0 + 900 * DAY),
                       dict(locator="Y2", sub_claim_locator="gone", amount=money(5), reserve_type="loss", created_timestamp=T0)],
        renewal_offer=[dict(locator="R", policy_locator="Q", premium=money(7), created_timestamp=T0)])
    rows = timeline.policy_timeline(m).orderBy("policy_locator", "event_number").collect()
    assert [(r.policy_locator, r.event_number, r.event, r.source_locator, r.detail, r.amount) for r in rows] == [
        ("P", 1, "invoiced", "I", "paid", None), ("P", 2, "grace started", "G", None, None),
        ("P", 3, "modified", "M1", None, None), ("P", 4, "modified", "M1", "a", None), ("P", 5, "modified", "M2", "b", None),
        ("P", 6, "paid", "I", None, None), ("P", 7, "paid", "I", None, None), ("P", 8, "payment reversed", "I", None, None),
        ("P", 9, "claimed", "C", None, None), ("P", 10, "claim status", "C", "open", None),
        ("P", 11, "claim paid", "Y1", "loss", money(-5)), ("Q", 1, "renewal offered", "R", None, money(7))]


def test_renewals_take_the_offer_accepted_last(spark):
    end = to_millis("2023-03-01") - 1  # still February
    def policy(locator, **kw):
        return dict(locator=locator, product_name="renters", issued_timestamp=1, policy_end_timestamp=end) | kw
    def offer(locator, policy, amount, accepted=None):
        return dict(locator=locator, policy_locator=policy, premium=money(amount), accepted_timestamp=accepted)
    m = make_mart(
        spark, policy=[policy("A"), policy("B", cancellation_timestamp=end), policy("C"), policy("D", cancellation_timestamp=end - 1),
                       policy("E", issued_timestamp=None), policy("F", policy_end_timestamp=end + 1)],
        renewal_offer=[offer("O1", "A", 50, 5), offer("O2", "A", 120, 6), offer("O3", "A", 110, 6), offer("O4", "A", 999), offer("O5", "B", 70),
                       offer("O6", "D", 70, 1), offer("O7", "F", 10, 1)],
        peril_characteristics=[dict(policy_locator="A", premium=money(60), issued_timestamp=1), dict(policy_locator="A", premium=money(40), issued_timestamp=1),
                               dict(policy_locator="A", premium=money(9), issued_timestamp=1, replaced_timestamp=2),
                               dict(policy_locator="B", premium=money(9), issued_timestamp=1)])
    rows = [tuple(r) for r in renewals.renewal_rate_by_month(m).orderBy("month").collect()]
    assert rows == [("renters", "2023-02", 3, 2, 1, pytest.approx(1 / 3), money(100), money(110), pytest.approx(0.1)),
                    ("renters", "2023-03", 1, 1, 1, 1.0, money(0), money(10), None)]


def test_incurred_takes_the_newest_reserve_and_all_payments(spark):
    at = dict(created_timestamp=T0)
    m = make_mart(
        spark, policy=[dict(locator="P", currency="EUR")],
        claim=[dict(locator=c, policy_locator=p, product_name="x", discarded=c == "C3", created_timestamp=T0 + (c == "C4"))
               for c, p in (("C1", "P"), ("C2", "gone"), ("C3", "P"), ("C4", "P"))],
        sub_claim=[dict(locator="S1", claim_locator="C1", loss_reserve_id="L", expense_reserve_id="E", **at),
                   dict(locator="S2", claim_locator="C1", loss_reserve_id="L", **at),  # the same reserve again
                   dict(locator="S3", claim_locator="C1", loss_reserve_id="L", created_timestamp=T0 + 1)],
        claim_payable=[dict(sub_claim_locator="S1", amount=money(a), reserve_type=t, created_timestamp=T0 + late)
                       for a, t, late in ((30, "loss", 0), (-10, "loss", 0), (4, "expense", 0), (500, "loss", 1))],
        reserve_revision=[dict(id=i, reserve_id=r, amount=money(a), created_timestamp=t) for i, r, a, t in
                          ((2, "L", 100, T0), (1, "L", 900, T0), (3, "L", 800, T0 - 1), (4, "L", 700, T0 + 1), (5, "other", 1, T0))])
    rows = {r[0]: tuple(r)[3:] for r in claims.claims_incurred(m, T0).collect()}
    assert rows == {"C1": ("EUR", money(20), money(4), money(200), money(0), money(224)), "C2": (None, *[money(0)] * 5)}


def test_booked_premium_corrects_earlier_months(spark):
    begin, end = to_millis("2021-01-01"), to_millis("2021-05-01")  # 120 days
    def version(amount, issued, replaced=None, policy="P"):
        return dict(policy_locator=policy, premium=money(amount), start_timestamp=begin, end_timestamp=end,
                    issued_timestamp=to_millis(issued), replaced_timestamp=replaced and to_millis(replaced))
    m = make_mart(spark, policy=[dict(locator="P", product_name="a", currency="EUR"), dict(locator="Q", product_name="b", currency="EUR")],
                  peril_characteristics=[
                      version(120, "2020-12-01", "2021-03-01"),  # off record from March's first instant
                      version(240, "2021-03-01"),                # on record only after it
                      version(999, "2021-02-02", "2021-02-03"), version(999, "2021-01-02", policy="gone"), version(5, "2030-01-01", policy="Q")])
    rows = premium.booked_earned_premium_by_month(m, "2021-01", 5).orderBy("product_name", "month")
    assert [tuple(map(int, r[3:])) for r in rows.filter("product_name = 'a'").collect()] == [
        (31, 0, 31), (0, -31, -31), (62, 118, 180), (60, 0, 60), (0, 0, 0)]
    assert [tuple(map(int, r[3:])) for r in rows.filter("product_name = 'b'").collect()] == [(0, 0, 0)] * 5


def _sums(level, values):
    return np.bincount(level, values)


@pytest.mark.parametrize("claims_found", [[4, 1, 0, 6], [5, 0, 0, 7], [3, 2, 0, 0], [0, 0, 0, 0]])
def test_expected_claims_add_up_for_each_factor_value(claims_found):
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    exposure, found = np.array([10.0, 2.0, 5.0, 8.0]), np.array(claims_found)
    expected = rating.fit_factors(levels, exposure, found)
    for level in levels:
        assert _sums(level, expected) == pytest.approx(_sums(level, found), rel=1e-6)
    if found.min() > 0 or claims_found == [4, 1, 0, 6]:
        rate = expected / exposure  # one number per value: rates of two rows differ by the same ratio
        assert rate[0] * rate[3] == pytest.approx(rate[1] * rate[2])


def test_expected_claims_settle_where_combinations_are_missing():
    # Without the fourth combination only the actual claims fit, one of them zero.
    levels = [np.array([0, 0, 1]), np.array([0, 1, 0])]
    expected = rating.fit_factors(levels, np.array([1.0, 50.0, 3.0]), np.array([0, 4, 9]))
    assert expected == pytest.approx([0, 4, 9], abs=1e-5)


def test_rating_table_keeps_unknown_channels(spark):
    def policy(locator, schedule):
        return dict(locator=locator, product_name="x", payment_schedule_name=schedule)
    year = dict(start_timestamp=T0, end_timestamp=T0 + 365 * DAY, issued_timestamp=T0)
    m = make_mart(
        spark, policy=[policy("A", "Monthly "), policy("B", "monthly"), policy("C", "monthly")],
        exposure_characteristics=[dict(policy_locator=p, **year) for p in "AAB"] + [dict(policy_locator="C", **year | {"replaced_timestamp": 1})],
        policy_characteristics=[dict(locator="V1", policy_locator="A"), dict(locator="V2", policy_locator="A", replaced_timestamp=1)],
        characteristics_field=[dict(id=i, level="policy", characteristics_locator=v, field_name="channel", field_value=c, is_group=False)
                               for i, (v, c) in enumerate([("V1", "Agent "), ("V1", "agency"), ("V2", "web")])],
        claim=[dict(locator=f"C{i}", policy_locator=p, discarded=i == 0) for i, p in enumerate("AAABC")])
    rows = {r.channel: (r.schedule, r.exposure_years, r.claims, r.expected_claims) for r in rating.claim_frequency_rating(m).collect()}
    assert rows == {"agent": ("monthly", 2.0, 2, pytest.approx(2)), None: ("monthly", 1.0, 1, pytest.approx(1))}
    assert rating.claim_frequency_rating(make_mart(spark)).count() == 0

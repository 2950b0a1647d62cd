"""Hand-worked cases for the reports' boundaries and tie rules.

Every row here is made up for the test; locators are short readable names.
"""

from decimal import Decimal
from covermart.plans import claims, fields, policies, premium, quality
from tests.helpers import DAY, make_mart, money

T0 = 1_700_000_000_000  # an arbitrary origin; times below are T0 + days


def d(n):
    return T0 + int(n * DAY)


def policy(loc, **kw):
    row = dict(locator=loc, policyholder_locator="H" + loc, product_name="personal-auto",
               payment_schedule_name="monthly", currency="USD", created_timestamp=d(-10),
               issued_timestamp=d(-5), policy_start_timestamp=d(0), policy_end_timestamp=d(360))
    row.update(kw)
    return row


def test_unearned_premium_cases(spark):
    inv = [dict(locator="I1", id=1, policy_locator="P1", status="paid", settlement_status="s",
                created_timestamp=d(-40), updated_timestamp=d(-40), due_timestamp=d(-30))]
    lines = [
        dict(id=1, policy_locator="P1", invoice_locator="I1", type="premium", amount=money(1200),
             posted_timestamp=d(-40), start_timestamp=d(0), end_timestamp=d(360)),
        dict(id=1, policy_locator="P1", invoice_locator="I1", type="premium", amount=money(1200),
             posted_timestamp=d(-40), start_timestamp=d(0), end_timestamp=d(360)),
        dict(id=2, policy_locator="P1", invoice_locator="I1", type="premium", amount=money(50),
             posted_timestamp=d(-40), start_timestamp=d(10), end_timestamp=d(10))]
    m = make_mart(spark, policy=[policy("P1")], invoice=inv, financial_transaction=lines)
    row = premium.unearned_premium_receivable(m, d(90)).collect()[0]
    assert (row.total_amount, row.earned_amount, row.unearned_amount) == (
        Decimal("1250.00"), Decimal("300.00"), Decimal("900.00"))
    early = premium.unearned_premium_receivable(m, d(-30)).collect()[0]
    assert (early.earned_amount, early.unearned_amount) == (Decimal("-100.00"), Decimal("1300.00"))


def test_earned_premium_whole_days_and_replacement(spark):
    pcs = [dict(locator="V1", peril_locator="R1", policy_locator="P1", premium=money(1200),
                start_timestamp=d(0), end_timestamp=d(360), created_timestamp=d(-10), issued_timestamp=d(-10)),
           dict(locator="V2", peril_locator="R2", policy_locator="P1", premium=money(10),
                start_timestamp=d(0), end_timestamp=d(360), created_timestamp=d(-10), issued_timestamp=d(-10),
                replaced_timestamp=d(90.9))]
    m = make_mart(spark, policy=[policy("P1")], peril_characteristics=pcs)
    rows = {r.peril_locator: r.earned_premium for r in premium.earned_premium(m, d(90.9)).collect()}
    assert rows == {"R1": Decimal("300.000000")}


def test_policy_status_ties_and_grace(spark):
    graces = [("G1", d(100), d(130), None), ("G2", d(110), d(140), None)]
    m = make_mart(
        spark,
        policy=[policy("P1"), policy("P2", grace_periods=graces)],
        policy_modification=[
            dict(locator="a", policy_locator="P1", name="n", type="lapse", effective_timestamp=d(150),
                 issued_timestamp=d(150)),
            dict(locator="b", policy_locator="P1", name="n", type="reinstate", effective_timestamp=d(150),
                 issued_timestamp=d(160)),
            dict(locator="c", policy_locator="P1", name="n", type="endorse", effective_timestamp=d(170)),
            dict(locator="d", policy_locator="P2", name="n", type="cancel", effective_timestamp=d(50)),
            dict(locator="e", policy_locator="P3", name="n", type=None, effective_timestamp=d(50))])
    status = {r.policy_locator: r.current_status for r in policies.policy_status(m, d(120)).collect()}
    assert status == {"P2": "in grace period"}
    status = {r.policy_locator: r.current_status for r in policies.policy_status(m, d(200)).collect()}
    assert status == {"P1": "reinstated", "P2": "cancelled"}
    counts = {(r.policy_locator, r.modification_type): r["count"]
              for r in policies.modification_counts(m).collect()}
    assert counts[("P3", None)] == 0
    active = policies.grace_periods_active(m, d(120)).collect()
    assert [(r.policy_locator, r.grace_count, r.days_left) for r in active] == [("P2", 2, 20)]


def test_in_effect_schedule_case_and_strict_term(spark):
    pols = [policy("P1", payment_schedule_name="Monthly"), policy("P2", payment_schedule_name="monthly "),
            policy("P3", cancellation_timestamp=d(900)), policy("P4", issued_timestamp=None)]
    m = make_mart(spark, policy=pols)
    assert [r.locator for r in policies.in_effect_policies(m, d(10)).collect()] == ["P1"]
    assert policies.in_effect_policies(m, d(0)).count() == 0


def _claims_mart(spark):
    versions = [(1, "open", d(5), d(1), d(2)), (2, "closed", d(4), d(1), d(2))]
    tied = [(5, "open", d(5), d(1), d(2)), (6, "review", d(5), d(1), d(3))]
    return make_mart(
        spark,
        policy=[policy("P1")],
        exposure=[dict(locator="E1", policy_locator="P1", name="vehicle", perils=[("R1", "collision")])],
        claim=[dict(locator="C1", policy_locator="P1", product_name="personal-auto", created_timestamp=d(1),
                    discarded=False, versions=versions),
               dict(locator="C2", policy_locator="P1", product_name="personal-auto", created_timestamp=d(2),
                    discarded=False, versions=tied)],
        sub_claim=[dict(locator=f"S{i}", claim_locator=c, policy_locator="P1", peril_locator="R1",
                        loss_reserve_id="L", created_timestamp=d(1)) for i, c in ((1, "C1"), (2, "C2"), (3, "C2"))],
        claim_payable=[
            dict(locator="Y1", sub_claim_locator="S1", amount=money(100), reserve_type="loss", recipient="r",
                 created_timestamp=d(-5)),
            dict(locator="Y2", sub_claim_locator="S1", amount=money(-100), reserve_type="loss", recipient="r",
                 reversed_locator="Y1", comment="undo", created_timestamp=d(6)),
            dict(locator="Y3", sub_claim_locator="S2", amount=money(40), reserve_type="loss", recipient="r",
                 created_timestamp=d(2)),
            dict(locator="Y4", sub_claim_locator="S2", amount=money(-40), reserve_type="loss", recipient="r",
                 reversed_locator="Y3", comment="undo", created_timestamp=d(3))])


def test_claims_latest_version_rules(spark):
    m = _claims_mart(spark)
    report = claims.claims_report(m, d(10)).collect()
    c1 = [r.claim_status for r in report if r.claim_locator == "C1"]
    assert c1 == ["open"]
    c2 = sorted((r.claim_version_id, r.sub_claim_locator) for r in report if r.claim_locator == "C2")
    assert c2 == [(5, "S2"), (5, "S3"), (6, "S2"), (6, "S3")]
    reserves = {r.sub_claim_locator: r.claim_status for r in claims.claim_reserves(m, d(10)).collect()}
    assert reserves == {"S1": "closed", "S2": "review", "S3": "review"}
    assert claims.claim_reserves(m, d(4.5)).filter("claim_locator = 'C2'").first().claim_status is None


def test_claims_payables_window_inside_outer_join(spark):
    m = _claims_mart(spark)
    rows = {r.payable_id: (r.was_reversed, r.reversal_comment)
            for r in claims.claims_payables(m, d(0), d(10)).collect()}
    assert rows == {"Y1": ("false", None), "Y2": ("false", None), "Y3": ("true", "undo"), "Y4": ("false", None)}
    only = claims.claims_payables(m, d(0), d(10), restrict_to_window=True).collect()
    assert [r.payable_id for r in only] == ["Y3"]
    net = {r.claim_locator: (r.gross_amount, r.reversed_amount, r.net_amount)
           for r in claims.claim_payments_net(m).collect()}
    assert net["C1"] == (Decimal("100.00"), Decimal("-100.00"), Decimal("0.00"))


def test_overlapping_pairs_match_brute_force(spark):
    import itertools
    import random

    rnd = random.Random(7)
    pcs = []
    for i in range(60):
        s = rnd.randrange(0, 2000)
        e = s + rnd.choice([0, 1, 30, 200, 900])
        pcs.append(dict(locator=f"V{i:02d}", peril_locator=f"R{i % 4}", policy_locator="P1",
                        premium=money(1), start_timestamp=d(s), end_timestamp=d(e),
                        replaced_timestamp=d(1) if i % 9 == 0 else None))
    m = make_mart(spark, peril_characteristics=pcs)
    got = {(r.locator_a, r.locator_b, r.overlap_ms)
           for r in quality.overlapping_current_versions(m).collect()}
    cur = [p for p in pcs if p["replaced_timestamp"] is None and p["end_timestamp"] > p["start_timestamp"]]
    want = set()
    for a, b in itertools.combinations(cur, 2):
        if a["peril_locator"] != b["peril_locator"]:
            continue
        if a["start_timestamp"] < b["end_timestamp"] and b["start_timestamp"] < a["end_timestamp"]:
            x, y = sorted([a["locator"], b["locator"]])
            want.add((x, y, min(a["end_timestamp"], b["end_timestamp"])
                      - max(a["start_timestamp"], b["start_timestamp"])))
    assert got == want and want


def test_monthly_earning_sums_to_premium(spark):
    pcs = [dict(locator=f"V{i}", peril_locator=f"R{i}", policy_locator="P1", premium=money(100 + i),
                start_timestamp=d(3 * i), end_timestamp=d(3 * i + 17 + 40 * i), issued_timestamp=d(0))
           for i in range(8)]
    m = make_mart(spark, policy=[policy("P1")], peril_characteristics=pcs)
    total = sum(r.earned_premium for r in premium.earned_premium_by_month(m).collect())
    assert abs(total - sum(float(p["premium"]) for p in pcs)) < 1e-6


def test_lookups_and_clamp(spark):
    mods = [dict(locator=f"M{i}", policy_locator=p, name="n", type="create", effective_timestamp=d(0))
            for i, p in enumerate(["P1", "P2", "P2"])]
    m = make_mart(spark, policy_modification=mods)
    one = policies.modification_counts(m, "P2").collect()
    assert [(r.policy_locator, r["count"]) for r in one] == [("P2", 2)]
    keys = spark.createDataFrame([("P1",)], "policy_locator string")
    assert [r.policy_locator for r in policies.modification_counts(m, keys).collect()] == ["P1"]
    assert policies.modification_counts(m, ["P1", "P2"]).count() == 2
    inv = [dict(locator="I1", id=1, policy_locator="P1", status="paid", settlement_status="s",
                created_timestamp=d(-40), updated_timestamp=d(-40), due_timestamp=d(-30))]
    lines = [dict(id=1, policy_locator="P1", invoice_locator="I1", type="premium", amount=money(1200),
                  posted_timestamp=d(-40), start_timestamp=d(0), end_timestamp=d(360))]
    m = make_mart(spark, policy=[policy("P1")], invoice=inv, financial_transaction=lines)
    capped = premium.unearned_premium_receivable(m, d(-30), clamp=True).collect()[0]
    assert (capped.earned_amount, capped.unearned_amount) == (Decimal("0.00"), Decimal("1200.00"))

"""Everything that happened on a policy, in order of time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.operators.numbering import number_in_time
from covermart.sources.mart import Mart
from covermart.sources.schemas import MONEY


def _event(name: str, source: Column, at: Column, detail: Column | None = None, amount: Column | None = None) -> Column:
    def value(column, kind):
        return (F.lit(None) if column is None else column).cast(kind)
    return F.struct(source.alias("source_locator"), at.alias("event_timestamp"), F.lit(name).alias("event"),
                    value(detail, "string").alias("detail"), value(amount, MONEY).alias("amount"))


def _each(elements: str, *events) -> Column:
    """The events of each element of an array column; none where it is NULL."""
    return F.concat(*(F.coalesce(F.transform(elements, event), F.array()) for event in events))


def policy_events(m: Mart) -> DataFrame:
    """Changes, bills, payments, grace periods, claims and renewal offers as rows of
    ``policy_locator, source_locator, event_timestamp, event, detail, amount``.

    Each table is read once: the events of a row and of its nested elements are one
    array. Events without a time are left out.
    """
    own, created = F.col("locator"), F.col("created_timestamp")
    payables = m.claim_payable.join(
        m.sub_claim.select(F.col("locator").alias("sub_claim_locator"), "policy_locator"), "sub_claim_locator")
    events = [
        (m.policy_modification, F.array(_event("modified", own, F.col("effective_timestamp"), F.col("name")))),
        (m.policy.withColumn("policy_locator", own), _each(
            "grace_periods",
            lambda g: _event("grace started", g["locator"], g["start_timestamp"]),
            lambda g: _event("grace settled", g["locator"], g["settled_timestamp"]))),
        (m.invoice, F.concat(F.array(_event("invoiced", own, created, F.col("status"))), _each(
            "payments",
            lambda p: _event("paid", own, p["posted_timestamp"]),
            lambda p: _event("payment reversed", own, p["reverse_timestamp"])))),
        (m.claim, F.concat(F.array(_event("claimed", own, created)), _each(
            "versions", lambda v: _event("claim status", own, v["created_timestamp"], v["claim_status"])))),
        (payables, F.array(_event("claim paid", own, created, F.col("reserve_type"), F.col("amount")))),
        (m.renewal_offer, F.array(
            _event("renewal offered", own, created, amount=F.col("premium")),
            _event("renewal accepted", own, F.col("accepted_timestamp"), amount=F.col("premium")))),
    ]
    rows = reduce(DataFrame.unionByName, [table.select("policy_locator", F.inline(found)) for table, found in events])
    return rows.filter(F.col("event_timestamp").isNotNull())


def policy_timeline(m: Mart) -> DataFrame:
    """Each policy's events, numbered from 1 in order of time.

    Events of one instant are ordered by name, source, detail and amount, NULL first.
    Discarded claims and equal events are kept; payables of unknown sub-claims are not.
    """
    return number_in_time(policy_events(m), "policy_locator", "event_timestamp",
                          ["event", "source_locator", "detail", "amount"], "event_number").select(
        "policy_locator", F.col("event_number").cast("bigint").alias("event_number"), "event_timestamp", "event",
        "source_locator", "detail", "amount")

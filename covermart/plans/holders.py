"""Policyholders that are on record several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.operators.components import connected_components
from covermart.sources.mart import Mart


def _filled(value: Column) -> Column:
    return F.when(value != "", value)


def _same_person_keys() -> Column:
    """What two records of one person share: the birth date and the full name, the
    e-mail address or the phone number. A key with an unknown part is NULL."""
    born = _filled(F.col("birth_date"))

    def text(column: str) -> Column:
        return _filled(F.lower(F.trim(column)))

    details = {"name": [text("first_name"), text("last_name")], "email": [text("email")],
               "phone": [_filled(F.regexp_replace("phone", "[^0-9]", ""))]}
    keys = []
    for kind, parts in details.items():
        known = born.isNotNull()
        for part in parts:
            known = known & part.isNotNull()
        keys.append(F.when(known, F.array(F.lit(kind), born, *parts)))
    return F.array(*keys)


def policyholder_match(m: Mart) -> DataFrame:
    """The person behind each policyholder record, with their records and policies.

    Records are linked by a key they share (:func:`_same_person_keys`), and all that
    are reachable over links are one person, named by the least locator. Each record
    is linked to the least one with its key, so links grow with the records, not with
    their pairs.
    """
    holders = m.policyholder.select("locator", F.explode(_same_person_keys()).alias("key")).filter(F.col("key").isNotNull())
    first = holders.groupBy("key").agg(F.min("locator").alias("b"), F.max("locator").alias("last")).filter(F.col("b") != F.col("last"))
    links = holders.join(first, "key").select(F.col("locator").alias("a"), "b")
    people = connected_components(links).select(F.col("node").alias("policyholder_locator"), "root")
    policies = m.policy.groupBy("policyholder_locator").agg(F.count(F.lit(1)).alias("policies"))
    records = (m.policyholder.select(F.col("locator").alias("policyholder_locator"))
               .join(people, "policyholder_locator", "left").join(policies, "policyholder_locator", "left")
               .select("policyholder_locator", F.coalesce("root", "policyholder_locator").alias("person_locator"), "policies"))
    totals = records.groupBy("person_locator").agg(
        F.count(F.lit(1)).alias("record_count"), F.coalesce(F.sum("policies"), F.lit(0)).cast("bigint").alias("policy_count"))
    return (records.join(totals, "person_locator")
            .select("policyholder_locator", "person_locator", "record_count", "policy_count"))

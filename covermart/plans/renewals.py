"""Renewal of expiring policies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from covermart import defaults as D
from covermart.functions.temporal import format_month
from covermart.sources.mart import Mart

SUM = DecimalType(28, 2)


def renewal_rate_by_month(m: Mart, offset: str = D.REPORT_OFFSET) -> DataFrame:
    """How many expiring policies are renewed, and at what change in premium, per
    product and month of expiry.

    A policy expires if it was issued and not cancelled before its term's end. It is
    renewed if an offer was accepted; of several, the one accepted last (then the
    greatest locator) gives the new premium. The old one is that of the policy's
    issued, current versions. Offers and versions are reduced to a row per policy
    before they are joined.
    """
    expiring = m.policy.filter(
        F.col("issued_timestamp").isNotNull()
        & (F.col("cancellation_timestamp").isNull() | (F.col("cancellation_timestamp") >= F.col("policy_end_timestamp")))
    ).select(F.col("locator").alias("policy_locator"), "product_name", format_month("policy_end_timestamp", offset).alias("month"))
    accepted = F.when(F.col("accepted_timestamp").isNotNull(), F.struct("accepted_timestamp", "locator", "premium"))
    offers = m.renewal_offer.groupBy("policy_locator").agg(
        F.max(accepted)["premium"].alias("new"), F.count("accepted_timestamp").alias("accepted"))
    current = (m.peril_characteristics.filter(F.col("issued_timestamp").isNotNull() & F.col("replaced_timestamp").isNull())
               .groupBy("policy_locator").agg(F.sum("premium").alias("old")))
    renewed = F.col("accepted") > 0

    def total(column: str):
        return F.coalesce(F.sum(F.when(renewed, F.col(column))), F.lit(0)).cast(SUM)

    return (expiring.join(offers, "policy_locator", "left").join(current, "policy_locator", "left")
            .groupBy("product_name", "month").agg(
                F.count(F.lit(1)).alias("expiring_count"), F.count("accepted").alias("offered_count"),
                F.count_if(renewed).alias("renewed_count"), total("old").alias("old_premium"), total("new").alias("new_premium"))
            .select("product_name", "month", "expiring_count", "offered_count", "renewed_count",
                    (F.col("renewed_count") / F.col("expiring_count")).alias("renewal_rate"), "old_premium", "new_premium",
                    F.when(F.col("old_premium") != 0, F.col("new_premium").cast("double") / F.col("old_premium").cast("double") - 1)
                    .alias("premium_change")))

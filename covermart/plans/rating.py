"""Claim frequency by rating factor, for pricing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covermart import defaults as D
from covermart.sources.mart import Mart

FACTORS = ["product_name", "schedule", "channel"]
#: Expected and actual claims of each factor value agree to this share.
TOLERANCE = 1e-9


def fit_factors(levels: list[np.ndarray], exposure: np.ndarray, claims: np.ndarray, steps: int = 500) -> np.ndarray:
    """Expected claims: exposure times one number per factor value, such that each
    value's expected claims add up to its actual ones.

    ``levels`` holds, for each factor, the value number of every row. These numbers
    maximise the likelihood of Poisson claims, which is concave in their logarithms,
    so Newton steps that never lower it lead there. Values without claims have
    none expected.
    """
    claims = claims.astype(float)
    live = exposure > 0
    for level in levels:
        live &= np.bincount(level, claims)[level] > 0
    expected = np.zeros(len(claims))
    if not live.any():
        return expected
    levels = [np.unique(level[live], return_inverse=True)[1] for level in levels]
    e, n = exposure[live], claims[live]
    sizes = [level.max() + 1 for level in levels]
    ends = np.cumsum([0, *sizes])
    actual = np.concatenate([np.bincount(level, n) for level in levels])

    def sums(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(level, values) for level in levels])

    eta = np.full(len(e), np.log(n.sum() / e.sum()))
    mu = e * np.exp(eta)
    for _ in range(steps):
        gap = actual - sums(mu)
        if np.all(np.abs(gap) <= TOLERANCE * actual):
            break
        curve = np.zeros((ends[-1], ends[-1]))
        for a, left in enumerate(levels):
            for b, right in enumerate(levels):
                np.add.at(curve, (ends[a] + left, ends[b] + right), mu)
        # Scaled to a unit diagonal, so that values with few claims count as well.
        scale = 1 / np.sqrt(np.diag(curve))
        step = scale * np.linalg.lstsq(curve * np.outer(scale, scale), gap * scale, rcond=1e-13)[0]
        change = sum(step[ends[a] + level] for a, level in enumerate(levels))
        size, likelihood = 1.0, n @ eta - mu.sum()
        while size > 1e-6:
            moved = eta + size * change
            with np.errstate(over="ignore"):
                new = e * np.exp(moved)
            if n @ moved - new.sum() >= likelihood - 1e-12 * abs(likelihood):
                break
            size /= 2
        eta, mu = moved, new
    else:
        raise ArithmeticError("expected claims don't settle")
    expected[live] = mu
    return expected


def _rated(cells: pd.DataFrame) -> pd.DataFrame:
    levels = [pd.factorize(cells[f], use_na_sentinel=False)[0] for f in FACTORS]
    cells["expected_claims"] = fit_factors(levels, cells["exposure_years"].to_numpy(), cells["claims"].to_numpy())
    cells["expected_frequency"] = cells["expected_claims"] / cells["exposure_years"]
    return cells


def claim_frequency_rating(m: Mart) -> DataFrame:
    """Expected claim frequency per product, payment schedule and sales channel, each
    factor's effect separated from the others.

    Exposure and claims are summed per combination in parallel. One task then fits the
    factors to these sums (:func:`fit_factors`): its rows are the rating table, which
    has as many as there are combinations, however many policies there are.
    """
    def clean(column: str):
        return F.lower(F.trim(column))

    channels = (m.characteristics_field.filter((F.col("level") == "policy") & (F.col("field_name") == "channel") & ~F.col("is_group"))
                .select(F.col("characteristics_locator").alias("locator"), clean("field_value").alias("channel"))
                .join(m.policy_characteristics.filter(F.col("replaced_timestamp").isNull()).select("locator", "policy_locator"), "locator")
                .groupBy("policy_locator").agg(F.max("channel").alias("channel")))
    exposure = (m.exposure_characteristics
                .filter(F.col("issued_timestamp").isNotNull() & F.col("replaced_timestamp").isNull() & (F.col("end_timestamp") > F.col("start_timestamp")))
                .groupBy("policy_locator").agg(F.sum(F.col("end_timestamp") - F.col("start_timestamp")).alias("covered_ms")))
    claims = m.claim.filter(~F.col("discarded")).groupBy("policy_locator").agg(F.count(F.lit(1)).alias("claims"))
    policies = m.policy.select(F.col("locator").alias("policy_locator"), "product_name", clean("payment_schedule_name").alias("schedule"))
    cells = (policies.join(exposure, "policy_locator").join(claims, "policy_locator", "left").join(channels, "policy_locator", "left")
             .groupBy(*FACTORS).agg((F.sum(F.col("covered_ms").cast("decimal(28,0)")).cast("double") / F.lit(365.0 * D.DAY_MS)).alias("exposure_years"),
                                    F.coalesce(F.sum("claims"), F.lit(0)).cast("bigint").alias("claims")))
    return cells.groupBy().applyInPandas(
        _rated, "product_name string, schedule string, channel string, exposure_years double, claims bigint, "
                "expected_claims double, expected_frequency double")

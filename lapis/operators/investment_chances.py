"""How likely each company is to be the best investment."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapis.functions.numeric import log_normal_cdf
from lapis.functions.small import materialize
from lapis.operators.revenue import company_revenue_stats, latest_year_revenue

# Largest step of the logarithm of the chance that all profits stay below a point.  A
# company's chance is then wrong by at most half this share of it.
STEP = 0.004
# Points that the greatest profit stays below with a chance under e^LOWEST are left out.
LOWEST = -10.0
PIECES = 16
# Deviations from the mean beyond which a normal variable has no chance worth counting.
REACH = 9.0


def _log_below(point: Column) -> Column:
    """Logarithm of the chance that a company's profit is at most ``point``."""
    return log_normal_cdf((point - F.col("expected_profit")) / F.col("std_revenue"))


def _steps(profits: DataFrame, low: float, high: float) -> list[tuple[float, float, float, float]]:
    """Steps (from, to, and the logarithm of the chance that all profits stay below each end)."""
    known: dict[float, float] = {}

    def look_up(points: list[float]) -> None:
        every = profits.withColumn("point", F.explode(F.array(*map(F.lit, points))))
        known.update(every.groupBy("point").agg(F.sum(_log_below(F.col("point")))).collect())

    done, coarse = [], [(low, high)]
    while coarse:
        cuts = [np.linspace(a, b, PIECES + 1).tolist() for a, b in coarse]
        look_up(sorted({p for some in cuts for p in some} - known.keys()))
        coarse = []
        for a, b in (step for some in cuts for step in zip(some, some[1:])):
            if known[b] < LOWEST or a == b:
                continue
            fine = known[b] - max(known[a], LOWEST - 1) <= STEP or math.nextafter(a, b) == b
            (done if fine else coarse).append((a, b))
    return [(a, b, known[a], known[b]) for a, b in done]


def best_investment_chances(catalog: DataFrame) -> DataFrame:
    """Expected profit of each company and the chance that its profit is the greatest of all.

    A forecast is a normal variable with the mean and deviation of the company's row revenue;
    profit is the forecast less the revenue of the company's latest year.  The chance is an
    integral, not a simulation: over the range of the greatest profit, each company's chance
    to land in a step times the chance that all others stay below.  Steps are split where the
    latter moves, so their number is bounded whatever the number of companies.  Companies
    without a deviation always make their expected profit; of equal ones the first by name counts.
    Chances are rounded to six decimals.
    """
    profits = materialize(
        company_revenue_stats(catalog).join(latest_year_revenue(catalog), "company")
        .select("company", (F.col("mean_revenue") - F.col("latest_revenue")).alias("expected_profit"), "std_revenue")
    ).df
    fixed, varying = profits.where("std_revenue = 0"), profits.where("std_revenue > 0")
    surest = fixed.orderBy(F.desc("expected_profit"), "company").first()
    reach = F.lit(REACH) * F.col("std_revenue")
    low, high = varying.agg(F.max(F.col("expected_profit") - reach), F.max(F.col("expected_profit") + reach)).first()
    chance = F.lit(0.0)
    if surest is not None:
        low = None if low is None else max(low, surest["expected_profit"])
        others_below = varying.agg(F.sum(_log_below(F.lit(surest["expected_profit"])))).first()[0]
        chance = F.when(F.col("company") == surest["company"], F.lit(math.exp(others_below or 0.0))).otherwise(chance)
    certain = fixed.select("company", "expected_profit", chance.alias("best_chance"))
    if low is None:
        return certain.select("company", "expected_profit", F.round("best_chance", 6).alias("best_chance"))
    steps = _steps(varying, low, high) if low < high else []
    table = catalog.sparkSession.createDataFrame(steps, "low double, high double, all_low double, all_high double")
    lands = F.exp(_log_below(F.col("high"))) - F.exp(_log_below(F.col("low")))
    others = (F.exp(F.col("all_low") - _log_below(F.col("low"))) + F.exp(F.col("all_high") - _log_below(F.col("high")))) / 2
    sums = varying.join(F.broadcast(table), how="left").groupBy("company", "expected_profit").agg(F.sum(lands * others).alias("best_chance"))
    both = certain.union(sums)
    return both.select("company", "expected_profit", F.round(F.coalesce("best_chance", F.lit(0.0)), 6).alias("best_chance"))

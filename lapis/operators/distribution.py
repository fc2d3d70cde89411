"""Price and sales distributions per company: quantiles and outliers.

Exact quantiles never gather a company's rows in one place: rows are first
counted per (company, value), partially on the map side, and the window that
finds the ranks runs over those distinct values.  Approximate variants use
Spark's mergeable quantile and distinct-count sketches, which also keep one
bounded summary per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapis.functions.numeric import mean_of_long
from lapis.functions.schema import COMPONENTS
from lapis.functions.small import materialize

# Accuracy of the quantile sketch: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# Relative standard error of the distinct-count sketch.
DISTINCT_RSD = 0.01


def exact_quantiles(
    df: DataFrame, key: str, value: str, quantiles: dict[str, float]
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``key``.

    The quantile q of n sorted values is the value at position (n - 1) q,
    interpolated between its two neighbours when the position is fractional.
    Null values are left out.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return quantiles_from_counts(counts, key, value, "_c", quantiles)


def quantiles_from_counts(
    counts: DataFrame, key: str, value: str, count: str, quantiles: dict[str, float]
) -> DataFrame:
    """Quantiles per ``key`` from rows of (key, distinct value, its row count).

    The window runs over distinct values of a key, never over its rows.
    """
    by_key = Window.partitionBy(key)
    ordered = by_key.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        key,
        value,
        F.sum(count).over(ordered).alias("_end"),
        F.sum(count).over(by_key).alias("_n"),
    )
    aggs = []
    for name, q in quantiles.items():
        pos = (F.col("_n") - 1) * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        # The value at 0-based rank r is the least value whose running count exceeds r.
        aggs += [
            F.min(F.when(F.col("_end") > lo, F.col(value))).alias(f"_{name}_lo"),
            F.min(F.when(F.col("_end") > hi, F.col(value))).alias(f"_{name}_hi"),
            F.first(pos - lo).alias(f"_{name}_frac"),
        ]
    picked = ranked.groupBy(key).agg(*aggs)
    out = [key]
    for name in quantiles:
        lo_v = F.col(f"_{name}_lo").cast("double")
        hi_v = F.col(f"_{name}_hi").cast("double")
        out.append((lo_v + (hi_v - lo_v) * F.col(f"_{name}_frac")).alias(name))
    return picked.select(*out)


def price_quantiles_by_company(catalog: DataFrame) -> DataFrame:
    """Exact lower quartile, median and upper quartile of price per company."""
    return exact_quantiles(catalog, "company", "price", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


PRICE_QUANTILES_BY_COMPANY_SQL = """
SELECT company, QUANTILE_CONT(price, 0.25) AS p25, QUANTILE_CONT(price, 0.5) AS p50,
       QUANTILE_CONT(price, 0.75) AS p75
FROM listings GROUP BY company
"""


def approx_median_sales_by_company(catalog: DataFrame) -> DataFrame:
    """Approximate median units per row for each company, rank error under 1%."""
    rows = catalog.where(F.col("sales").isNotNull())
    return rows.groupBy("company").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.percentile_approx("sales", 0.5, QUANTILE_ACCURACY).cast("double").alias("median_sales"),
    )


def approx_price_quantiles_by_company(catalog: DataFrame) -> DataFrame:
    """Approximate price quartiles per company, rank error under 1%."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    stats = catalog.groupBy("company").agg(F.count(F.lit(1)).alias("listing_rows"), q.alias("_q"))
    return stats.select(
        "company",
        "listing_rows",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def approx_distinct_configurations(catalog: DataFrame) -> DataFrame:
    """Approximate distinct configurations per company (HyperLogLog++, 1% error).

    The configuration is a struct of the seven labels, so null labels are part
    of the configuration and compare equal to each other.
    """
    config = F.struct(*[F.col(c) for c in COMPONENTS])
    return catalog.groupBy("company").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.approx_count_distinct(config, DISTINCT_RSD).alias("configurations"),
    )


def price_outliers(catalog: DataFrame) -> DataFrame:
    """Rows priced more than three deviations from their (company, type) mean.

    The per-group statistics are a small aggregate: they are materialized,
    size-checked and broadcast, so the catalog is compared to them without
    being shuffled.
    """
    stats = catalog.groupBy("company", "type_name").agg(
        mean_of_long(F.sum("price"), F.count(F.lit(1))).alias("group_mean"),
        F.stddev_pop("price").alias("group_std"),
    ).where(F.col("group_std") > 0)
    groups = materialize(stats)
    scored = catalog.select("listing_id", "company", "type_name", "price").join(
        groups.side(), on=["company", "type_name"], how="inner"
    )
    z = (F.col("price") - F.col("group_mean")) / F.col("group_std")
    return scored.where(
        F.abs(F.col("price") - F.col("group_mean")) > F.lit(3.0) * F.col("group_std")
    ).select("listing_id", "company", "type_name", "price", "group_mean", "group_std", z.alias("z"))


PRICE_OUTLIERS_SQL = """
WITH g AS (SELECT company, type_name, CAST(SUM(price) AS DOUBLE) / COUNT(*) AS group_mean,
                  STDDEV_POP(price) AS group_std FROM listings GROUP BY company, type_name)
SELECT l.listing_id, l.company, l.type_name, l.price, g.group_mean, g.group_std,
       (l.price - g.group_mean) / g.group_std AS z
FROM listings l JOIN g ON l.company = g.company AND l.type_name = g.type_name
WHERE g.group_std > 0 AND ABS(l.price - g.group_mean) > 3 * g.group_std
"""

"""Unit-sales and list-price aggregates of the catalog.

All of them are grouped aggregates with partial (map-side) aggregation, so a
hot company costs no more shuffle than a cold one: each task sends at most one
partial row per group.  Labels compare exactly: nothing is trimmed or folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapis.functions.numeric import int_div, mean_of_long
from lapis.functions.schema import COMPONENTS
from lapis.operators.distribution import exact_quantiles


def model_sales_ranking(catalog: DataFrame) -> DataFrame:
    """Units sold per (company, model type), best-selling first.

    Ties are ordered by company then model type; null sales are ignored and a
    group with only null sales has a null total, ranked last.
    """
    return (
        catalog.groupBy("company", "type_name")
        .agg(F.sum("sales").alias("total_sales"))
        .orderBy(F.desc_nulls_last("total_sales"), "company", "type_name")
    )


MODEL_SALES_RANKING_SQL = """
SELECT company, type_name, CAST(SUM(sales) AS BIGINT) AS total_sales
FROM listings
GROUP BY company, type_name
ORDER BY total_sales DESC NULLS LAST, company, type_name
"""


def top_model_per_company(catalog: DataFrame) -> DataFrame:
    """The best-selling model type of each company, every tied type kept."""
    totals = catalog.groupBy("company", "type_name").agg(
        F.sum("sales").alias("total_sales")
    )
    # The window runs over the aggregated totals: a few rows per company.
    best = F.max("total_sales").over(Window.partitionBy("company"))
    return (
        totals.withColumn("_best", best)
        .where(F.col("total_sales") == F.col("_best"))
        .drop("_best")
    )


TOP_MODEL_PER_COMPANY_SQL = """
WITH t AS (
  SELECT company, type_name, CAST(SUM(sales) AS BIGINT) AS total_sales
  FROM listings GROUP BY company, type_name
)
SELECT company, type_name, total_sales FROM t
WHERE total_sales = (SELECT MAX(total_sales) FROM t t2 WHERE t2.company = t.company)
"""


def company_sales_stats(catalog: DataFrame) -> DataFrame:
    """Per company: truncated mean, exact median and population deviation of sales.

    Rows with null sales are left out.  The median comes from row counts per distinct
    sales value, so a company's rows are never gathered.
    """
    rows = catalog.where(F.col("sales").isNotNull())
    stats = rows.groupBy("company").agg(
        int_div(F.sum("sales"), F.count("sales")).alias("mean_sales"),
        F.stddev_pop("sales").alias("std_sales"),
    )
    medians = exact_quantiles(rows, "company", "sales", {"median_sales": 0.5})
    return stats.join(medians, stats["company"].eqNullSafe(medians["company"])).select(
        stats["company"], "mean_sales", "median_sales", "std_sales"
    )


COMPANY_SALES_STATS_SQL = """
SELECT company,
       CAST(SUM(sales) // COUNT(sales) AS BIGINT) AS mean_sales,
       CAST(MEDIAN(sales) AS DOUBLE) AS median_sales,
       STDDEV_POP(sales) AS std_sales
FROM listings WHERE sales IS NOT NULL
GROUP BY company
"""


def avg_price_by_resolution(catalog: DataFrame) -> DataFrame:
    """Mean list price per (company, screen resolution), truncated to an integer."""
    return catalog.groupBy("company", "screen_resolution").agg(
        int_div(F.sum("price"), F.count(F.lit(1))).alias("avg_price")
    )


AVG_PRICE_BY_RESOLUTION_SQL = """
SELECT company, screen_resolution, CAST(SUM(price) // COUNT(*) AS BIGINT) AS avg_price
FROM listings GROUP BY company, screen_resolution
"""


def price_range_by_year(catalog: DataFrame) -> DataFrame:
    """Highest and lowest price per (company, year), company then year descending."""
    return (
        catalog.groupBy("company", "year")
        .agg(F.max("price").alias("max_price"), F.min("price").alias("min_price"))
        .orderBy(F.desc("company"), F.desc("year"))
    )


PRICE_RANGE_BY_YEAR_SQL = """
SELECT company, year, MAX(price) AS max_price, MIN(price) AS min_price
FROM listings GROUP BY company, year
ORDER BY company DESC, year DESC
"""


def company_sales_share(catalog: DataFrame) -> DataFrame:
    """Units sold per company and its share of all units in the catalog."""
    totals = catalog.groupBy("company").agg(F.sum("sales").alias("total_sales"))
    # The grand total is a scalar subquery over the per-company totals.
    grand = totals.agg(F.sum("total_sales")).scalar()
    return totals.withColumn(
        "share",
        F.when(grand != 0, F.col("total_sales").cast("double") / grand.cast("double")),
    )


COMPANY_SALES_SHARE_SQL = """
WITH t AS (SELECT company, CAST(SUM(sales) AS BIGINT) AS total_sales FROM listings GROUP BY company),
     g AS (SELECT SUM(sales) AS grand FROM listings)
SELECT company, total_sales,
       CASE WHEN g.grand <> 0 THEN CAST(total_sales AS DOUBLE) / CAST(g.grand AS DOUBLE) END AS share
FROM t, g
"""


def model_sales_rollup(catalog: DataFrame) -> DataFrame:
    """Units and rows by (company, type, year) with rollup subtotals.

    ``grouping_level`` counts the rolled-up columns: 0 for the finest groups,
    1 per (company, type), 2 per company, 3 for the grand total.  One Expand
    feeds one partial aggregation, so the rollup is a single shuffle.
    """
    level = (
        F.grouping("company") + F.grouping("type_name") + F.grouping("year")
    ).cast("int")
    return catalog.rollup("company", "type_name", "year").agg(
        level.alias("grouping_level"),
        F.count(F.lit(1)).alias("listing_rows"),
        F.sum("sales").alias("total_sales"),
    ).select("grouping_level", "company", "type_name", "year", "listing_rows", "total_sales")


MODEL_SALES_ROLLUP_SQL = """
SELECT CAST(GROUPING(company) + GROUPING(type_name) + GROUPING(year) AS INTEGER) AS grouping_level,
       company, type_name, year, COUNT(*) AS listing_rows, CAST(SUM(sales) AS BIGINT) AS total_sales
FROM listings
GROUP BY ROLLUP (company, type_name, year)
"""


def model_lifespans(catalog: DataFrame) -> DataFrame:
    """First and last model year, distinct years and rows per (company, type)."""
    return catalog.groupBy("company", "type_name").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").cast("int").alias("years_active"),
        F.count(F.lit(1)).alias("listing_rows"),
    )


MODEL_LIFESPANS_SQL = """
SELECT company, type_name, MIN(year) AS first_year, MAX(year) AS last_year,
       CAST(COUNT(DISTINCT year) AS INTEGER) AS years_active, COUNT(*) AS listing_rows
FROM listings GROUP BY company, type_name
"""


def yearly_market_summary(catalog: DataFrame) -> DataFrame:
    """One row per model year: rows, brands, units, revenue and mean prices."""
    revenue = F.when(F.col("sales").isNotNull(), F.col("price") * F.col("sales"))
    summary = catalog.groupBy("year").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.count_distinct("company").alias("companies"),
        F.sum("sales").alias("total_sales"),
        F.sum(revenue).alias("revenue"),
        F.sum("price").alias("_price_sum"),
    )
    return summary.select(
        "year",
        "listing_rows",
        "companies",
        "total_sales",
        "revenue",
        mean_of_long(F.col("_price_sum"), F.col("listing_rows")).alias("avg_price"),
        F.when(
            F.col("total_sales") != 0,
            F.col("revenue").cast("double") / F.col("total_sales").cast("double"),
        ).alias("unit_price"),
    )


YEARLY_MARKET_SUMMARY_SQL = """
SELECT year, COUNT(*) AS listing_rows, COUNT(DISTINCT company) AS companies,
       CAST(SUM(sales) AS BIGINT) AS total_sales,
       CAST(SUM(price * sales) AS BIGINT) AS revenue,
       CAST(SUM(price) AS DOUBLE) / COUNT(*) AS avg_price,
       CASE WHEN SUM(sales) <> 0 THEN CAST(SUM(price * sales) AS DOUBLE) / CAST(SUM(sales) AS DOUBLE) END AS unit_price
FROM listings GROUP BY year
"""


def price_histogram(catalog: DataFrame, width: int = 10000) -> DataFrame:
    """Rows and units per company in fixed-width price bands.

    ``band_start`` is the greatest multiple of ``width`` not above the price,
    computed in integers so that negative prices fall in negative bands.
    """
    if width <= 0:
        raise ValueError("width must be a positive integer")
    band = (F.col("price") - F.pmod(F.col("price"), F.lit(width).cast("long"))).alias(
        "band_start"
    )
    return catalog.groupBy("company", band).agg(
        F.count(F.lit(1)).alias("listing_rows"), F.sum("sales").alias("total_sales")
    )


PRICE_HISTOGRAM_SQL = """
SELECT company, price - (((price % 10000) + 10000) % 10000) AS band_start,
       COUNT(*) AS listing_rows, CAST(SUM(sales) AS BIGINT) AS total_sales
FROM listings GROUP BY ALL
"""


def company_os_pivot(catalog: DataFrame) -> DataFrame:
    """Units sold as a wide table: one row per company, one column per OS label.

    The OS labels become column names, so they are listed first (a small
    distinct aggregate); a null OS label becomes the column ``null``.
    """
    return catalog.groupBy("company").pivot("os").agg(F.sum("sales"))


def distinct_configurations(catalog: DataFrame) -> DataFrame:
    """Every distinct seven-label configuration with rows, units and price range.

    Null labels group together, as in SQL GROUP BY.
    """
    stats = catalog.groupBy(*COMPONENTS).agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.sum("sales").alias("total_sales"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("price").alias("_price_sum"),
    )
    return stats.select(
        *COMPONENTS,
        "listing_rows",
        "total_sales",
        "min_price",
        "max_price",
        mean_of_long(F.col("_price_sum"), F.col("listing_rows")).alias("avg_price"),
    )


DISTINCT_CONFIGURATIONS_SQL = """
SELECT inches, screen_resolution, cpu, ram, memory, gpu, os,
       COUNT(*) AS listing_rows, CAST(SUM(sales) AS BIGINT) AS total_sales,
       MIN(price) AS min_price, MAX(price) AS max_price,
       CAST(SUM(price) AS DOUBLE) / COUNT(*) AS avg_price
FROM listings GROUP BY inches, screen_resolution, cpu, ram, memory, gpu, os
"""

"""One row per company gathering its sales, revenue, forecast and profit figures.

Three aggregations of the catalog suffice: one per company (sales statistics and
revenue moments together), one per (company, sales value) for the median and one per
(company, year) for the latest year.  The rest is a join of per-company tables and
column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapis.functions.numeric import int_div, mean_of_long, round_cents, standard_normal_draw
from lapis.operators.distribution import exact_quantiles
from lapis.operators.revenue import latest_year_revenue


def company_scorecard(catalog: DataFrame, seed: int = 42, z: float | None = None) -> DataFrame:
    """Sales statistics, revenue statistics, latest year, forecast and profit per company."""
    rows = catalog.where(F.col("sales").isNotNull()).withColumn(
        "_revenue", F.col("price") * F.col("sales")
    )
    stats = rows.groupBy("company").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.sum("sales").alias("total_sales"),
        int_div(F.sum("sales"), F.count(F.lit(1))).alias("mean_sales"),
        F.stddev_pop("sales").alias("std_sales"),
        mean_of_long(F.sum("_revenue"), F.count(F.lit(1))).alias("mean_revenue"),
        F.stddev_pop("_revenue").alias("std_revenue"),
    )
    draw = (
        F.lit(float(z))
        if z is not None
        else standard_normal_draw(F.concat(F.lit(f"{int(seed)}:"), F.col("company")))
    )
    forecast = F.col("mean_revenue") + F.col("std_revenue") * draw
    medians = exact_quantiles(rows, "company", "sales", {"median_sales": 0.5})
    joined = stats.join(medians, "company").join(latest_year_revenue(catalog), "company")
    return joined.select(
        "company",
        "listing_rows",
        "total_sales",
        "mean_sales",
        "median_sales",
        "std_sales",
        "mean_revenue",
        "std_revenue",
        "latest_year",
        "latest_revenue",
        round_cents(forecast).alias("forecast_scaled"),
        round_cents(forecast - F.col("latest_revenue")).alias("profit"),
    )

"""Revenue analyses: row revenue, yearly totals, forecasts and investment picks.

A row's revenue is ``price * sales``, exact in 64 bits (ANSI mode raises on
overflow instead of wrapping).  Rows with null sales carry no revenue and are
left out.  Every per-company result is an aggregate, so joins between them are
joins of small tables keyed by company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapis.functions.numeric import (
    mean_of_long,
    mean_share,
    round_cents,
    standard_normal_draw,
)


def _revenue_rows(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("sales").isNotNull()).withColumn(
        "revenue", F.col("price") * F.col("sales")
    )


def company_revenue_stats(catalog: DataFrame) -> DataFrame:
    """Mean and population standard deviation of row revenue per company.

    This describes one catalog row's revenue, not a yearly total.  Values are
    not rounded.
    """
    rows = _revenue_rows(catalog)
    return rows.groupBy("company").agg(
        mean_of_long(F.sum("revenue"), F.count(F.lit(1))).alias("mean_revenue"),
        F.stddev_pop("revenue").alias("std_revenue"),
    )


COMPANY_REVENUE_STATS_SQL = """
SELECT company, CAST(SUM(price * sales) AS DOUBLE) / COUNT(*) AS mean_revenue,
       STDDEV_POP(price * sales) AS std_revenue
FROM listings WHERE sales IS NOT NULL GROUP BY company
"""


def _draw(seed: int, z: float | None, company: Column | None) -> Column:
    if z is not None:
        return F.lit(float(z))
    key = F.lit(f"{int(seed)}:")
    if company is not None:
        key = F.concat(key, company)
    return standard_normal_draw(key)


def _scaled_forecast(stats: DataFrame, seed: int, z: float | None) -> Column:
    return F.col("mean_revenue") + F.col("std_revenue") * _draw(seed, z, F.col("company"))


def revenue_forecast(catalog: DataFrame, seed: int = 42, z: float | None = None) -> DataFrame:
    """Next row revenue per company, in two variants, rounded to cents.

    ``forecast_jitter`` adds half of one draw shared by all companies to the
    mean; ``forecast_scaled`` adds the company's own draw times its deviation.
    Draws are keyed on ``"<seed>:"`` and ``"<seed>:<company>"``, so they repeat
    exactly; ``z`` replaces every draw when given.
    """
    stats = company_revenue_stats(catalog)
    jitter = F.col("mean_revenue") + F.lit(0.5) * _draw(seed, z, None)
    return stats.select(
        "company",
        round_cents(jitter).alias("forecast_jitter"),
        round_cents(_scaled_forecast(stats, seed, z)).alias("forecast_scaled"),
    )


def _draw_sql(key_sql: str) -> str:
    return (
        f"SQRT(-2 * LN((CAST(('0x' || SUBSTR(MD5({key_sql}), 1, 8)) AS UBIGINT) + 0.5e0) / 4294967296e0))"
        f" * COS(2 * PI() * ((CAST(('0x' || SUBSTR(MD5({key_sql}), 9, 8)) AS UBIGINT) + 0.5e0) / 4294967296e0))"
    )


REVENUE_FORECAST_SQL = f"""
WITH s AS ({COMPANY_REVENUE_STATS_SQL})
SELECT company,
       FLOOR((mean_revenue + 0.5e0 * {_draw_sql("'42:'")}) * 100 + 0.5e0) / 100 AS forecast_jitter,
       FLOOR((mean_revenue + std_revenue * {_draw_sql("'42:' || company")}) * 100 + 0.5e0) / 100 AS forecast_scaled
FROM s
"""


def _yearly(catalog: DataFrame) -> DataFrame:
    return _revenue_rows(catalog).groupBy("company", "year").agg(
        F.sum("revenue").alias("revenue")
    )


def yearly_revenue(catalog: DataFrame) -> DataFrame:
    """Total revenue per (company, model year), company then year descending."""
    return _yearly(catalog).orderBy(F.desc("company"), F.desc("year"))


YEARLY_REVENUE_SQL = """
SELECT company, year, CAST(SUM(price * sales) AS BIGINT) AS revenue
FROM listings WHERE sales IS NOT NULL
GROUP BY company, year ORDER BY company DESC, year DESC
"""


def latest_year_revenue(catalog: DataFrame) -> DataFrame:
    """Revenue in each company's own latest model year."""
    return _yearly(catalog).groupBy("company").agg(
        F.max("year").alias("latest_year"),
        F.max_by("revenue", "year").alias("latest_revenue"),
    )


LATEST_YEAR_REVENUE_SQL = """
WITH y AS (SELECT company, year, CAST(SUM(price * sales) AS BIGINT) AS revenue
           FROM listings WHERE sales IS NOT NULL GROUP BY company, year)
SELECT company, MAX(year) AS latest_year, ARG_MAX(revenue, year) AS latest_revenue
FROM y GROUP BY company
"""


def investment_ranking(
    catalog: DataFrame, seed: int = 42, z: float | None = None, order: str = "numeric"
) -> DataFrame:
    """Companies ranked by profit: scaled forecast minus latest-year revenue.

    The forecast is of one row's revenue while the subtrahend is a whole
    year's total, so profits are usually negative; that is the intended
    measure.  ``order="text"`` ranks profits by their two-decimal text instead
    of their value, reproducing the ranking of the original desktop tool.
    """
    if order not in ("numeric", "text"):
        raise ValueError("order must be 'numeric' or 'text'")
    stats = company_revenue_stats(catalog)
    forecast = stats.select("company", _scaled_forecast(stats, seed, z).alias("_forecast"))
    ranked = forecast.join(latest_year_revenue(catalog), "company").select(
        "company",
        round_cents(F.col("_forecast") - F.col("latest_revenue")).alias("profit"),
    )
    key = (
        F.col("profit")
        if order == "numeric"
        else F.format_string("%.2f", F.col("profit"))
    )
    return ranked.orderBy(key.desc(), F.col("company").asc())


INVESTMENT_RANKING_SQL = f"""
WITH s AS ({COMPANY_REVENUE_STATS_SQL}),
     l AS ({LATEST_YEAR_REVENUE_SQL})
SELECT s.company,
       FLOOR((mean_revenue + std_revenue * {_draw_sql("'42:' || s.company")} - latest_revenue) * 100 + 0.5e0) / 100 AS profit
FROM s JOIN l ON s.company = l.company
ORDER BY profit DESC, s.company
"""


def best_investment(
    catalog: DataFrame, seed: int = 42, z: float | None = None, order: str = "numeric"
) -> DataFrame:
    """The company with the highest profit, even when negative; none if empty."""
    return investment_ranking(catalog, seed, z, order).limit(1)


BEST_INVESTMENT_SQL = f"SELECT * FROM ({INVESTMENT_RANKING_SQL}) ORDER BY profit DESC, company LIMIT 1"


def _os_revenue(groups: DataFrame, pct: int) -> DataFrame:
    return groups.withColumn(
        "revenue",
        round_cents(
            F.col("total_sales").cast("double")
            * mean_share(F.col("_price_sum"), F.col("_rows"), pct)
        ),
    ).drop("_price_sum", "_rows")


def os_revenue(catalog: DataFrame, shares: dict[str, int]) -> DataFrame:
    """Estimated revenue of each OS vendor.

    Units sold with the OS times the OS share of the OS's mean price: a product
    of two aggregates, not a sum of per-row products.  The mean covers rows with
    null sales too.
    """
    groups = catalog.groupBy("os").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("price").alias("_price_sum"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return _os_revenue(groups, shares["os"])


OS_REVENUE_SQL = """
SELECT os, CAST(SUM(sales) AS BIGINT) AS total_sales,
       FLOOR(CAST(SUM(sales) AS DOUBLE)
             * (CAST(SUM(price) * (SELECT share_pct FROM cost_shares WHERE component = 'os') AS DOUBLE)
                / (100 * COUNT(*))) * 100 + 0.5e0) / 100 AS revenue
FROM listings GROUP BY os
"""


def os_revenue_by_year(catalog: DataFrame, shares: dict[str, int]) -> DataFrame:
    """OS vendor revenue as in :func:`os_revenue`, each year on its own mean price."""
    groups = catalog.groupBy("os", "year").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("price").alias("_price_sum"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return _os_revenue(groups, shares["os"])


OS_REVENUE_BY_YEAR_SQL = """
SELECT os, year, CAST(SUM(sales) AS BIGINT) AS total_sales,
       FLOOR(CAST(SUM(sales) AS DOUBLE)
             * (CAST(SUM(price) * (SELECT share_pct FROM cost_shares WHERE component = 'os') AS DOUBLE)
                / (100 * COUNT(*))) * 100 + 0.5e0) / 100 AS revenue
FROM listings GROUP BY os, year
"""


def yearly_revenue_growth(catalog: DataFrame) -> DataFrame:
    """Revenue change against the company's previous model year in the catalog.

    The window runs over yearly totals, a few rows per company.
    """
    w = Window.partitionBy("company").orderBy("year")
    yearly = _yearly(catalog)
    return (
        yearly.withColumn("prev_year", F.lag("year").over(w))
        .withColumn("prev_revenue", F.lag("revenue").over(w))
        .withColumn(
            "growth",
            F.when(
                F.col("prev_revenue") != 0,
                (F.col("revenue") - F.col("prev_revenue")).cast("double")
                / F.col("prev_revenue").cast("double"),
            ),
        )
    )


YEARLY_REVENUE_GROWTH_SQL = """
WITH y AS (SELECT company, year, CAST(SUM(price * sales) AS BIGINT) AS revenue
           FROM listings WHERE sales IS NOT NULL GROUP BY company, year),
     p AS (SELECT company, year, revenue,
                  LAG(year) OVER (PARTITION BY company ORDER BY year) AS prev_year,
                  LAG(revenue) OVER (PARTITION BY company ORDER BY year) AS prev_revenue FROM y)
SELECT company, year, revenue, prev_year, prev_revenue,
       CASE WHEN prev_revenue <> 0 THEN CAST(revenue - prev_revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) END AS growth
FROM p
"""


def yearly_revenue_rank(catalog: DataFrame) -> DataFrame:
    """Companies ranked by revenue within each year, with their share of it."""
    yearly = _yearly(catalog)
    by_year = Window.partitionBy("year")
    total = F.sum("revenue").over(by_year)
    return yearly.select(
        "year",
        "company",
        "revenue",
        F.rank().over(by_year.orderBy(F.desc("revenue"))).cast("int").alias("revenue_rank"),
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias("share"),
    )


YEARLY_REVENUE_RANK_SQL = """
WITH y AS (SELECT company, year, CAST(SUM(price * sales) AS BIGINT) AS revenue
           FROM listings WHERE sales IS NOT NULL GROUP BY company, year)
SELECT year, company, revenue,
       CAST(RANK() OVER (PARTITION BY year ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       CASE WHEN SUM(revenue) OVER (PARTITION BY year) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM y
"""


def revenue_concentration(catalog: DataFrame) -> DataFrame:
    """Per year: companies, total revenue, Herfindahl index and the leader's share."""
    yearly = _yearly(catalog)
    total = F.sum("revenue").over(Window.partitionBy("year"))
    shares = yearly.withColumn("_total", total).withColumn(
        "_share",
        F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total").cast("double")),
    )
    # Leader: greatest revenue, ties to the first company in code-point order.
    leader_key = F.struct((-F.col("revenue")).alias("r"), F.col("company").alias("c"))
    return shares.groupBy("year").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("revenue").alias("total_revenue"),
        F.sum(F.col("_share") * F.col("_share")).alias("hhi"),
        F.min_by("company", leader_key).alias("top_company"),
        F.min_by("_share", leader_key).alias("top_share"),
    )


REVENUE_CONCENTRATION_SQL = """
WITH y AS (SELECT company, year, CAST(SUM(price * sales) AS BIGINT) AS revenue
           FROM listings WHERE sales IS NOT NULL GROUP BY company, year),
     t AS (SELECT year, SUM(revenue) AS total FROM y GROUP BY year)
SELECT y.year, COUNT(*) AS companies, CAST(SUM(revenue) AS BIGINT) AS total_revenue,
       CASE WHEN MAX(t.total) <> 0 THEN SUM((CAST(revenue AS DOUBLE) / CAST(t.total AS DOUBLE)) ** 2) END AS hhi,
       ARG_MIN(company, (-revenue, company)) AS top_company,
       CASE WHEN MAX(t.total) <> 0 THEN CAST(MAX(revenue) AS DOUBLE) / CAST(MAX(t.total) AS DOUBLE) END AS top_share
FROM y JOIN t ON y.year = t.year GROUP BY y.year
"""


def revenue_trend_forecast(catalog: DataFrame) -> DataFrame:
    """Straight-line trend of yearly revenue, projected one year past the last.

    One least-squares point per (company, year); companies with a single year
    give no row.  Uses Spark's regression aggregates, which accumulate centered
    moments and so stay stable for large revenues.
    """
    yearly = _yearly(catalog).select(
        "company", F.col("year").cast("double").alias("x"), F.col("revenue").cast("double").alias("y"), "year"
    )
    fit = yearly.groupBy("company").agg(
        F.count(F.lit(1)).cast("int").alias("years_used"),
        F.regr_slope("y", "x").alias("slope"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
        (F.max("year") + 1).cast("int").alias("forecast_year"),
    )
    return fit.where(F.col("years_used") >= 2).select(
        "company",
        "years_used",
        "slope",
        "forecast_year",
        (F.col("_my") + F.col("slope") * (F.col("forecast_year") - F.col("_mx"))).alias(
            "trend_forecast"
        ),
    )


REVENUE_TREND_FORECAST_SQL = """
WITH y AS (SELECT company, year, CAST(SUM(price * sales) AS DOUBLE) AS revenue
           FROM listings WHERE sales IS NOT NULL GROUP BY company, year)
SELECT company, CAST(COUNT(*) AS INTEGER) AS years_used,
       REGR_SLOPE(revenue, year) AS slope,
       CAST(MAX(year) + 1 AS INTEGER) AS forecast_year,
       AVG(revenue) + REGR_SLOPE(revenue, year) * (MAX(year) + 1 - AVG(year)) AS trend_forecast
FROM y GROUP BY company HAVING COUNT(*) >= 2
"""


def revenue_forecast_backtest(catalog: DataFrame) -> DataFrame:
    """The trend forecast of each past year from earlier years only, beside what happened.

    A company's years are few, so its window holds a handful of yearly sums; the
    regression moments grow with the window instead of being fitted anew.
    """
    earlier = Window.partitionBy("company").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    x, y = F.col("year").cast("double"), F.col("revenue").cast("double")
    slope = F.regr_slope(y, x).over(earlier)
    forecast = F.avg(y).over(earlier) + slope * (x - F.avg(x).over(earlier))
    told = _yearly(catalog).select(
        "company", "year", F.count(F.lit(1)).over(earlier).cast("int").alias("years_used"), "revenue", forecast.alias("trend_forecast")
    )
    error = F.when(F.col("revenue") != 0, (F.col("trend_forecast") - F.col("revenue")) / F.col("revenue"))
    return told.where("years_used >= 2").withColumn("relative_error", error)


REVENUE_FORECAST_BACKTEST_SQL = """
WITH y AS (SELECT company, year, CAST(SUM(price * sales) AS BIGINT) AS revenue
           FROM listings WHERE sales IS NOT NULL GROUP BY company, year),
     f AS (SELECT a.company, a.year, CAST(COUNT(*) AS INTEGER) AS years_used, a.revenue,
                  AVG(b.revenue) + REGR_SLOPE(b.revenue, b.year) * (a.year - AVG(b.year)) AS trend_forecast
           FROM y a JOIN y b ON b.company = a.company AND b.year < a.year
           GROUP BY a.company, a.year, a.revenue HAVING COUNT(*) >= 2)
SELECT *, CASE WHEN revenue <> 0 THEN (trend_forecast - revenue) / revenue END AS relative_error FROM f
"""

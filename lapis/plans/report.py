"""The catalog report: every analysis rendered as text and written as one file set.

Sections, in order:

1. next-revenue forecast per company (the shared-draw variant)
2-8. cost of each value of each component, then the overhead
9. investment ranking, then the recommended company
10. units per company and model type
11. sales statistics per company
12. mean price per company and resolution
13. price range per company and year
14. OS vendor revenue

The catalog is read once.  Each row is expanded into the groups the sections
need (its company; company and model; company and resolution; company and year;
its OS; each of its seven labels; the whole catalog) and one aggregation, partial
on the map side, computes every measure of every group.  That summary is small
(bounded by the label vocabulary and the companies), so it is checkpointed and
all sections are derived from it.  ``summary_tables`` exposes the derived
analyses under the names and columns of the standalone jobs.

Lines carry their section and position within it, since a union promises no
order; the writer sorts by both, so the part files read back in report order.
Money prints with two decimals after rounding half up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapis.functions.numeric import int_div, mean_of_long, mean_share, round_cents, standard_normal_draw
from lapis.functions.schema import COMPONENTS
from lapis.functions.small import materialize
from lapis.operators.distribution import quantiles_from_counts

_TITLES = {
    "inches": "screen size",
    "screen_resolution": "screen resolution",
    "cpu": "processor",
    "ram": "memory (RAM)",
    "memory": "storage",
    "gpu": "graphics",
    "os": "operating system",
}

# Group kinds of the summary, besides one kind per component.
COMPANY, MODEL, RESOLUTION, YEAR, OS, ALL = "company", "model", "resolution", "year", "os_vendor", "all"
# Rows per (company, sales value), for the exact median of sales.
SALES_VALUE = "sales_value"


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """Every measure the report needs, per group, from one pass over the catalog."""
    null_text = F.lit(None).cast("string")
    null_year = F.lit(None).cast("int")

    null_value = F.lit(None).cast("long")

    def group(kind: str, company: Column, key: Column, year: Column, value: Column = null_value) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), company.alias("company"), key.alias("key"),
            year.alias("year"), value.alias("value"),
        )

    company, year = F.col("company"), F.col("year")
    groups = [
        group(COMPANY, company, null_text, null_year),
        group(MODEL, company, F.col("type_name"), null_year),
        group(RESOLUTION, company, F.col("screen_resolution"), null_year),
        group(YEAR, company, null_text, year),
        group(OS, null_text, F.col("os"), null_year),
        group(ALL, null_text, null_text, null_year),
        group(SALES_VALUE, company, null_text, null_year, F.col("sales")),
    ] + [group(c, null_text, F.col(c), null_year) for c in COMPONENTS]
    revenue = F.when(F.col("sales").isNotNull(), F.col("price") * F.col("sales"))
    expanded = catalog.select(
        F.explode(F.array(*groups)).alias("g"), "price", "sales", revenue.alias("revenue")
    ).select("g.*", "price", "sales", "revenue")
    unlabelled = F.col("kind").isin(*COMPONENTS) & F.col("key").isNull()
    no_sales = (F.col("kind") == SALES_VALUE) & F.col("value").isNull()
    labelled = expanded.where(~(unlabelled | no_sales))
    per_company = F.col("kind") == COMPANY
    summary = labelled.groupBy("kind", "company", "key", "year", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("price").alias("price_sum"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.sum("sales").alias("sales_sum"),
        F.count("sales").alias("sales_rows"),
        F.stddev_pop(F.when(per_company, F.col("sales"))).alias("sales_std"),
        F.sum("revenue").alias("revenue_sum"),
        F.count("revenue").alias("revenue_rows"),
        F.stddev_pop(F.when(per_company, F.col("revenue"))).alias("revenue_std"),
    )
    return materialize(summary).df


def summary_tables(summary: DataFrame, shares: dict[str, int], seed: int = 42) -> dict[str, DataFrame]:
    """The report's analyses derived from the summary, named as the standalone jobs."""
    kind = F.col("kind")
    companies = summary.where(kind == COMPANY)
    stats = companies.where(F.col("revenue_rows") > 0).select(
        "company",
        mean_of_long(F.col("revenue_sum"), F.col("revenue_rows")).alias("mean_revenue"),
        F.col("revenue_std").alias("std_revenue"),
    )
    shared = standard_normal_draw(F.lit(f"{int(seed)}:"))
    own = standard_normal_draw(F.concat(F.lit(f"{int(seed)}:"), F.col("company")))
    scaled = F.col("mean_revenue") + F.col("std_revenue") * own
    forecast = stats.select(
        "company",
        round_cents(F.col("mean_revenue") + F.lit(0.5) * shared).alias("forecast_jitter"),
        round_cents(scaled).alias("forecast_scaled"),
        scaled.alias("_scaled"),
    )
    yearly = summary.where((kind == YEAR) & (F.col("revenue_rows") > 0)).select(
        "company", "year", F.col("revenue_sum").alias("revenue")
    )
    latest = yearly.groupBy("company").agg(
        F.max("year").alias("latest_year"), F.max_by("revenue", "year").alias("latest_revenue")
    )
    ranking = forecast.join(latest, "company").select(
        "company", round_cents(F.col("_scaled") - F.col("latest_revenue")).alias("profit")
    )
    medians = quantiles_from_counts(
        summary.where(kind == SALES_VALUE), "company", "value", "rows", {"median_sales": 0.5}
    )
    pct = F.create_map(*[x for c in COMPONENTS for x in (F.lit(c), F.lit(int(shares[c])))])
    costs = summary.where(kind.isin(*COMPONENTS)).select(
        F.col("kind").alias("component"),
        F.col("key").alias("value"),
        F.col("rows").alias("listing_rows"),
        mean_share(F.col("price_sum"), F.col("rows"), pct[F.col("kind")]).alias("cost"),
    )
    overhead = summary.where(kind == ALL).select(
        mean_share(F.col("price_sum"), F.col("rows"), int(shares["overhead"])).alias("overhead")
    )
    return {
        "revenue_forecast": forecast.drop("_scaled"),
        "component_costs": costs,
        "overhead_cost": overhead,
        "investment_ranking": ranking,
        "model_sales_ranking": summary.where(kind == MODEL).select(
            "company", F.col("key").alias("type_name"), F.col("sales_sum").alias("total_sales")
        ),
        "company_sales_stats": companies.where(F.col("sales_rows") > 0)
        .join(medians, "company")
        .select(
            "company",
            int_div(F.col("sales_sum"), F.col("sales_rows")).alias("mean_sales"),
            "median_sales",
            F.col("sales_std").alias("std_sales"),
        ),
        "avg_price_by_resolution": summary.where(kind == RESOLUTION).select(
            "company", F.col("key").alias("screen_resolution"), int_div(F.col("price_sum"), F.col("rows")).alias("avg_price")
        ),
        "price_range_by_year": summary.where(kind == YEAR).select("company", "year", "max_price", "min_price"),
        "os_revenue": summary.where(kind == OS).select(
            F.col("key").alias("os"),
            F.col("sales_sum").alias("total_sales"),
            round_cents(
                F.col("sales_sum").cast("double") * mean_share(F.col("price_sum"), F.col("rows"), int(shares["os"]))
            ).alias("revenue"),
        ),
    }


def _money(x: Column) -> Column:
    return F.format_string("%.2f", round_cents(x))


# Sort keys shared by all sections: within a section, lines order by the first
# numeric key descending, the first text key descending, the second numeric key
# descending, then the two ascending text keys.  A section fills only the keys
# it needs.  ``pos`` puts a heading (0) before the lines (1) and a note (2) after.
_KEYS = (
    ("n1", "double"),
    ("s1", "string"),
    ("n2", "double"),
    ("s2", "string"),
    ("s3", "string"),
)
def report_order() -> list[Column]:
    """Sort expressions that put report lines in report order."""
    return [
        F.col("section").asc(),
        F.col("pos").asc(),
        F.col("n1").desc_nulls_last(),
        F.col("s1").desc_nulls_last(),
        F.col("n2").desc_nulls_last(),
        F.col("s2").asc_nulls_last(),
        F.col("s3").asc_nulls_last(),
    ]


def _lines(df: DataFrame, section, pos: int, line: Column, **keys: Column) -> DataFrame:
    unknown = set(keys) - {k for k, _ in _KEYS}
    if unknown:
        raise ValueError(f"unknown sort keys {sorted(unknown)}")
    number = section if isinstance(section, Column) else F.lit(section)
    cols = [number.cast("int").alias("section"), F.lit(pos).cast("int").alias("pos")]
    for name, dtype in _KEYS:
        cols.append((keys[name] if name in keys else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols, line.alias("line"))


def _headings(spark, titles: dict[int, str]) -> DataFrame:
    rows = [(n, f"== {n}. {t} ==") for n, t in sorted(titles.items())]
    table = spark.createDataFrame(rows, "section int, heading string")
    return _lines(table, F.col("section"), 0, F.col("heading"))


def report_lines(catalog: DataFrame, shares: dict[str, int], seed: int = 42) -> DataFrame:
    """All report lines with their section, position and sort keys.

    Columns: ``section, pos, n1, s1, n2, s2, s3, line``; ``ordered_lines`` gives
    them in report order.
    """
    t = summary_tables(catalog_summary(catalog), shares, seed)
    company = F.col("company")
    titles = {1: "Projected next revenue per company"}
    titles.update({2 + i: f"Cost of {_TITLES[c]} options" for i, c in enumerate(COMPONENTS)})
    titles.update(
        {
            9: "Investment ranking by profit",
            10: "Units sold per company and model",
            11: "Sales statistics per company: mean, median, deviation",
            12: "Mean price per company and screen resolution",
            13: "Highest and lowest price per company and year",
            14: "Estimated revenue per operating system vendor",
        }
    )
    section_of = F.create_map(*[x for i, c in enumerate(COMPONENTS) for x in (F.lit(c), F.lit(2 + i))])
    ranking = t["investment_ranking"]
    best = ranking.orderBy(F.desc("profit"), F.asc("company")).limit(1)
    parts = [
        _headings(catalog.sparkSession, titles),
        _lines(
            t["revenue_forecast"], 1, 1,
            F.concat_ws(" | ", _money(F.col("forecast_jitter")), company), s1=company,
        ),
        _lines(
            t["component_costs"], section_of[F.col("component")], 1,
            F.concat_ws(" | ", _money(F.col("cost")), F.col("value")), s1=F.col("value"),
        ),
        _lines(
            t["overhead_cost"], 8, 2,
            F.concat(F.lit("Brand, design and build overhead: "), _money(F.col("overhead"))),
        ),
        _lines(
            ranking, 9, 1,
            F.concat_ws(" | ", _money(F.col("profit")), company), n1=F.col("profit"), s2=company,
        ),
        _lines(
            best, 9, 2,
            F.concat(F.lit("Recommended: "), company, F.lit(" with profit "), _money(F.col("profit"))),
        ),
        _lines(
            t["model_sales_ranking"], 10, 1,
            F.concat_ws(" | ", company, F.col("type_name"), F.coalesce(F.col("total_sales").cast("string"), F.lit("-"))),
            n1=F.col("total_sales"), s2=company, s3=F.col("type_name"),
        ),
        _lines(
            t["company_sales_stats"], 11, 1,
            F.concat_ws(
                " | ", company, F.col("mean_sales").cast("string"),
                F.format_string("%.1f", F.col("median_sales")), _money(F.col("std_sales")),
            ),
            s2=company,
        ),
        _lines(
            t["avg_price_by_resolution"], 12, 1,
            F.concat_ws(" | ", company, F.col("screen_resolution"), F.col("avg_price").cast("string")),
            s2=company, s3=F.col("screen_resolution"),
        ),
        _lines(
            t["price_range_by_year"], 13, 1,
            F.concat_ws(
                " | ", company, F.col("year").cast("string"),
                F.col("max_price").cast("string"), F.col("min_price").cast("string"),
            ),
            s1=company, n2=F.col("year"),
        ),
        _lines(
            t["os_revenue"], 14, 1,
            F.concat_ws(" | ", F.coalesce(_money(F.col("revenue")), F.lit("-")), F.coalesce(F.col("os"), F.lit("(none)"))),
            s2=F.col("os"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ordered_lines(lines: DataFrame) -> DataFrame:
    """The report lines sorted into report order: ``section, line``."""
    return lines.orderBy(*report_order()).select("section", "line")


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report as text, in order, to a new folder.

    The global sort range-partitions the lines, so part files hold consecutive
    stretches of the report in file-name order.
    """
    lines.orderBy(*report_order()).select("line").write.text(path)


def numbered_lines(lines: DataFrame) -> DataFrame:
    """The report lines as ``section, line_no, line``, numbered within their section."""
    place = F.row_number().over(Window.partitionBy("section").orderBy(*report_order()))
    return lines.select("section", place.alias("line_no"), "line")

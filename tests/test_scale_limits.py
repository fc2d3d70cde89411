"""Values and group counts beyond those of the small tables."""

from __future__ import annotations

from statistics import median

from pyspark.sql import functions as F

from lapis import jobs
from lapis.functions.numeric import round_cents
from lapis.operators import sales
from lapis.sources import tables


def test_money_beyond_64_bit_cents(spark):
    values = [5e17, -5e17, 1.005, 2.675, -0.005, 9e12 + 0.25, None]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(round_cents(F.col("x")).alias("c")).collect()
    assert [r.c for r in rows] == [5e17, -5e17, 1.0, 2.68, 0.0, 9e12 + 0.25, None]


def test_median_of_many_companies_is_exact(spark):
    rows = [(f"c{i % 300}" if i % 300 else None, (i * 7919) % 1000) for i in range(6000)]
    df = spark.createDataFrame(rows, "company string, sales long")
    found = sales.company_sales_stats(df)
    by_company = {}
    for company, units in rows:
        by_company.setdefault(company, []).append(units)
    assert {r.company: r.median_sales for r in found.collect()} == {c: median(v) for c, v in by_company.items()}
    assert "median(" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_os_pivot_holds_the_grouped_sums(spark, sf0001):
    found = {r["company"]: r.asDict() for r in jobs.company_os_pivot(spark, sf0001).collect()}
    sums = tables.listings(spark, sf0001).groupBy("company", "os").agg(F.sum("sales").alias("units")).collect()
    assert sums and all(found[r.company]["null" if r.os is None else r.os] == r.units for r in sums)


def test_report_reads_back_in_order(spark, sf0001):
    places = [(r.section, r.line_no) for r in jobs.catalog_report(spark, sf0001).collect()]
    assert places == sorted(places) and len(set(places)) == len(places)
    assert {s for s, _ in places} == set(range(1, 15))

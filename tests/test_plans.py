"""The scorecard against its component analyses, and the written report."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from lapis import jobs
from lapis.operators import pricing, revenue, sales
from lapis.plans import report, scorecard
from lapis.sources import tables

from helpers import assert_same_rows, rows_of


def test_scorecard_equals_the_named_analyses(spark, sf001):
    catalog = tables.listings(spark, sf001)
    card = scorecard.company_scorecard(catalog)
    parts = (
        sales.company_sales_stats(catalog)
        .join(revenue.company_revenue_stats(catalog), "company")
        .join(revenue.latest_year_revenue(catalog), "company")
        .join(revenue.revenue_forecast(catalog).select("company", "forecast_scaled"), "company")
        .join(revenue.investment_ranking(catalog), "company")
    )
    counts = catalog.where("sales IS NOT NULL").groupBy("company").agg(
        F.count(F.lit(1)).alias("listing_rows"), F.sum("sales").alias("total_sales")
    )
    expected = parts.join(counts, "company").select(*card.columns)
    assert_same_rows(rows_of(card.toPandas()), rows_of(expected.toPandas()), rel=1e-12)


def test_summary_tables_equal_the_standalone_analyses(spark, sf001):
    catalog = tables.listings(spark, sf001)
    shares = tables.load_shares(spark, sf001)
    derived = report.summary_tables(report.catalog_summary(catalog), shares)
    standalone = {
        "revenue_forecast": revenue.revenue_forecast(catalog),
        "component_costs": pricing.component_costs(catalog, shares),
        "overhead_cost": pricing.overhead_cost(catalog, shares),
        "investment_ranking": revenue.investment_ranking(catalog),
        "model_sales_ranking": sales.model_sales_ranking(catalog),
        "company_sales_stats": sales.company_sales_stats(catalog),
        "avg_price_by_resolution": sales.avg_price_by_resolution(catalog),
        "price_range_by_year": sales.price_range_by_year(catalog),
        "os_revenue": revenue.os_revenue(catalog, shares),
    }
    assert set(derived) == set(standalone)
    for name, df in standalone.items():
        assert derived[name].columns == df.columns, name
        assert_same_rows(rows_of(derived[name].toPandas()), rows_of(df.toPandas()), rel=1e-12)


def test_report_has_every_section_in_order(spark, sf0001):
    catalog = tables.listings(spark, sf0001)
    shares = tables.load_shares(spark, sf0001)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    lines = report.report_lines(catalog, shares)
    report.write_report(lines, path)
    text = []
    import glob

    for part in sorted(glob.glob(f"{path}/part-*")):
        with open(part, encoding="utf-8") as fh:
            text += fh.read().splitlines()
    headings = [t for t in text if t.startswith("== ")]
    assert [int(h.split(".")[0][3:]) for h in headings] == list(range(1, 15))
    expected = report.ordered_lines(lines).toPandas()["line"].tolist()
    assert text == expected
    assert any(t.startswith("Recommended: ") for t in text)
    assert any(t.startswith("Brand, design and build overhead: ") for t in text)
    n_models = sales.model_sales_ranking(catalog).count()
    start = text.index(headings[9])
    assert text[start + 1 : start + 1 + n_models] == [
        f"{r.company} | {r.type_name} | {r.total_sales}"
        for r in sales.model_sales_ranking(catalog).collect()
    ]


def test_report_job_reads_back(spark, sf0001):
    assert jobs.catalog_report(spark, sf0001).count() > 14

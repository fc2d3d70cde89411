"""Laws the analyses must satisfy on the real tables, whatever the values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapis import jobs
from lapis.sources import tables


@pytest.fixture(scope="module")
def catalog(spark, sf001):
    return tables.listings(spark, sf001)


def test_rollup_levels_add_up(spark, sf001, catalog):
    rollup = jobs.model_sales_rollup(spark, sf001)
    n = catalog.count()
    per_level = {r.grouping_level: r.rows for r in rollup.groupBy("grouping_level").agg(F.sum("listing_rows").alias("rows")).collect()}
    assert per_level == {0: n, 1: n, 2: n, 3: n}
    grand = rollup.where("grouping_level = 3").first()
    assert grand.company is None and grand.type_name is None and grand.year is None


def test_totals_preserved(spark, sf001, catalog):
    total_sales = catalog.agg(F.sum("sales")).first()[0]
    assert jobs.model_sales_ranking(spark, sf001).agg(F.sum("total_sales")).first()[0] == total_sales
    revenue = catalog.where("sales IS NOT NULL").agg(F.sum(F.col("price") * F.col("sales"))).first()[0]
    assert jobs.yearly_revenue(spark, sf001).agg(F.sum("revenue")).first()[0] == revenue
    shares = jobs.company_sales_share(spark, sf001).agg(F.sum("share")).first()[0]
    assert shares == pytest.approx(1.0)


def test_costs_by_year_add_up_to_costs(spark, sf001):
    by_year = jobs.component_costs_by_year(spark, sf001).groupBy("component", "value").agg(
        F.sum("listing_rows").alias("rows")
    )
    overall = jobs.component_costs(spark, sf001).select("component", "value", F.col("listing_rows").alias("rows"))
    assert by_year.exceptAll(overall).count() == 0 and overall.exceptAll(by_year).count() == 0


def test_profile_counts(spark, sf001, catalog):
    profile = jobs.catalog_column_profile(spark, sf001)
    n = catalog.count()
    assert profile.count() == len(catalog.columns)
    assert profile.where(F.col("non_null") + F.col("nulls") != n).count() == 0


def test_price_histogram_rows(spark, sf001, catalog):
    hist = jobs.price_histogram(spark, sf001)
    per_company = hist.groupBy("company").agg(F.sum("listing_rows").alias("n"))
    expected = catalog.groupBy("company").agg(F.count(F.lit(1)).alias("n"))
    assert per_company.exceptAll(expected).count() == 0
    assert hist.where((F.col("band_start") % 10000) != 0).count() == 0


def test_feed_outcomes_account_for_every_line(spark, sf001):
    lines = tables.listing_lines(spark, sf001).count()
    typed = jobs.ingest_catalog_files(spark, sf001).count()
    rejected = jobs.rejected_catalog_lines(spark, sf001).count()
    headers = jobs.catalog_file_audit(spark, sf001).agg(F.sum("header_lines")).first()[0]
    assert typed + rejected + headers == lines
    assert jobs.incremental_catalog_load(spark, sf001).count() == typed


def test_estimates_ignore_other_requests(spark, sf001):
    full = jobs.estimate_config_prices(spark, sf001)
    configs = tables.configurations(spark, sf001)
    some = configs.where(F.col("config_id") % 3 == 0)
    from lapis.operators import pricing

    part = pricing.estimate_config_prices(some, tables.listings(spark, sf001), tables.load_shares(spark, sf001))
    joined = part.alias("p").join(full.alias("f"), "config_id")
    assert joined.count() == part.count()
    differ = joined.where(~F.col("p.estimated_price").eqNullSafe(F.col("f.estimated_price")))
    assert differ.count() == 0


def test_unpriceable_are_the_null_estimates(spark, sf001):
    unpriced = jobs.unpriceable_configurations(spark, sf001).select("config_id")
    nulls = jobs.estimate_config_prices(spark, sf001).where("estimated_price IS NULL").select("config_id")
    assert unpriced.exceptAll(nulls).count() == 0 and nulls.exceptAll(unpriced).count() == 0

"""Physical plans: pruned scans, one shuffle per aggregate, broadcast lookups, no Python."""

from __future__ import annotations

import re

import pytest

from lapis import jobs
from lapis.operators import current, pricing
from lapis.plans import report
from lapis.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (?:hashpartitioning|rangepartitioning|SinglePartition|RoundRobinPartitioning)", plan))


PLAIN_JOBS = [
    "model_sales_ranking", "top_model_per_company", "company_sales_stats", "avg_price_by_resolution",
    "price_range_by_year", "company_sales_share", "model_sales_rollup", "model_lifespans",
    "yearly_market_summary", "price_histogram", "distinct_configurations", "company_revenue_stats",
    "revenue_forecast", "yearly_revenue", "latest_year_revenue", "investment_ranking", "os_revenue",
    "yearly_revenue_growth", "yearly_revenue_rank", "revenue_concentration", "revenue_trend_forecast",
    "price_allocation", "component_costs", "overhead_cost", "component_options",
    "component_value_popularity", "estimate_config_prices", "estimate_config_prices_by_brand",
    "estimate_catalog_configurations", "unpriceable_configurations", "estimator_error_by_company",
    "brand_price_premium", "catalog_file_audit", "catalog_column_profile", "label_variants",
    "repeated_listing_rows", "price_quantiles_by_company", "approx_median_sales_by_company",
    "approx_price_quantiles_by_company", "approx_distinct_configurations", "price_outliers",
    "company_scorecard",
]


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_in_plans(name, spark, sf0001):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def test_cost_model_is_one_shuffle(spark, sf0001):
    plan = _plan(jobs.component_costs(spark, sf0001))
    assert _shuffles(plan) == 1
    assert "Expand" in plan


def test_estimates_use_broadcast_lookups(spark, sf0001):
    plan = _plan(jobs.estimate_config_prices(spark, sf0001))
    assert plan.count("BroadcastHashJoin") == 7
    assert "SortMergeJoin" not in plan
    # Only the retry de-duplication shuffles the requests.
    assert _shuffles(plan) == 1


def test_outliers_do_not_shuffle_the_catalog(spark, sf0001):
    plan = _plan(jobs.price_outliers(spark, sf0001))
    assert _shuffles(plan) == 0 and "BroadcastHashJoin" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    df = jobs.model_sales_ranking(spark, sf0001)
    text = df._jdf.queryExecution().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", _plan(df) + text)
    assert schemas and all(s == "struct<company:string,type_name:string,sales:bigint>" for s in schemas)


def test_report_reads_the_catalog_once(spark, sf0001):
    catalog = tables.listings(spark, sf0001)
    summary = report.catalog_summary(catalog)
    # The summary is checkpointed: the sections read it, not the catalog.
    shares = tables.load_shares(spark, sf0001)
    lines = report.report_lines(catalog, shares)
    assert "FileScan parquet" not in _plan(lines) and "Scan parquet" not in _plan(lines)
    assert summary.count() > 0


def test_cost_model_broadcast_is_size_checked(spark, sf0001):
    model = pricing.fit_cost_model(tables.listings(spark, sf0001), tables.load_shares(spark, sf0001))
    assert model.costs.rows > 0 and model.costs.broadcastable
    assert model.overhead is not None


def test_latest_deliveries_are_chosen_in_bounded_parts(spark, sf0001, monkeypatch):
    catalog = tables.listings(spark, sf0001)
    monkeypatch.setattr(current, "ROWS_PER_TASK", 100)
    latest = current.latest_deliveries(catalog)
    plan = _plan(latest)
    assert _shuffles(plan) == 1 and f", {catalog.count() // 100 + 1})" in plan
    # No rows are sorted before they are dealt.
    assert "Sort" not in plan[plan.index("Exchange"):]
    assert latest.count() == catalog.select("listing_id").distinct().count()


def test_a_single_merge_is_read_without_a_shuffle(spark, sf0001):
    found = jobs.upsert_current_listings(spark, sf0001)
    assert _shuffles(_plan(found)) == 0
    assert found.count() == tables.listings(spark, sf0001).select("listing_id").distinct().count()

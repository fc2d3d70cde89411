"""Every analysis with a SQL statement of its result, compared on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from lapis import jobs
from lapis.operators import best_value, bundles, competition, history, offers, price_history, pricing, revenue, sales, specifications
from lapis.sources import catalog_text, resent
from lapis.streaming import sessions

from helpers import assert_matches_sql, duckdb_views

# (job, reference SQL, relative tolerance, whether row order is part of the result)
CASES = {
    "model_sales_ranking": (jobs.model_sales_ranking, sales.MODEL_SALES_RANKING_SQL, 0, True),
    "top_model_per_company": (jobs.top_model_per_company, sales.TOP_MODEL_PER_COMPANY_SQL, 0, False),
    "company_sales_stats": (jobs.company_sales_stats, sales.COMPANY_SALES_STATS_SQL, 1e-9, False),
    "avg_price_by_resolution": (jobs.avg_price_by_resolution, sales.AVG_PRICE_BY_RESOLUTION_SQL, 0, False),
    "price_range_by_year": (jobs.price_range_by_year, sales.PRICE_RANGE_BY_YEAR_SQL, 0, True),
    "company_sales_share": (jobs.company_sales_share, sales.COMPANY_SALES_SHARE_SQL, 1e-12, False),
    "model_sales_rollup": (jobs.model_sales_rollup, sales.MODEL_SALES_ROLLUP_SQL, 0, False),
    "model_lifespans": (jobs.model_lifespans, sales.MODEL_LIFESPANS_SQL, 0, False),
    "yearly_market_summary": (jobs.yearly_market_summary, sales.YEARLY_MARKET_SUMMARY_SQL, 1e-12, False),
    "price_histogram": (jobs.price_histogram, sales.PRICE_HISTOGRAM_SQL, 0, False),
    "distinct_configurations": (jobs.distinct_configurations, sales.DISTINCT_CONFIGURATIONS_SQL, 1e-12, False),
    "company_revenue_stats": (jobs.company_revenue_stats, revenue.COMPANY_REVENUE_STATS_SQL, 1e-9, False),
    "revenue_forecast": (jobs.revenue_forecast, revenue.REVENUE_FORECAST_SQL, 1e-12, False),
    "yearly_revenue": (jobs.yearly_revenue, revenue.YEARLY_REVENUE_SQL, 0, True),
    "latest_year_revenue": (jobs.latest_year_revenue, revenue.LATEST_YEAR_REVENUE_SQL, 0, False),
    "investment_ranking": (jobs.investment_ranking, revenue.INVESTMENT_RANKING_SQL, 1e-12, True),
    "best_investment": (jobs.best_investment, revenue.BEST_INVESTMENT_SQL, 1e-12, True),
    "os_revenue": (jobs.os_revenue, revenue.OS_REVENUE_SQL, 1e-12, False),
    "os_revenue_by_year": (jobs.os_revenue_by_year, revenue.OS_REVENUE_BY_YEAR_SQL, 1e-12, False),
    "yearly_revenue_growth": (jobs.yearly_revenue_growth, revenue.YEARLY_REVENUE_GROWTH_SQL, 1e-12, False),
    "yearly_revenue_rank": (jobs.yearly_revenue_rank, revenue.YEARLY_REVENUE_RANK_SQL, 1e-12, False),
    "revenue_concentration": (jobs.revenue_concentration, revenue.REVENUE_CONCENTRATION_SQL, 1e-9, False),
    "revenue_trend_forecast": (jobs.revenue_trend_forecast, revenue.REVENUE_TREND_FORECAST_SQL, 1e-6, False),
    "price_allocation": (jobs.price_allocation, pricing.PRICE_ALLOCATION_SQL, 0, False),
    "component_costs": (jobs.component_costs, pricing.COMPONENT_COSTS_SQL, 0, False),
    "component_costs_by_year": (jobs.component_costs_by_year, pricing.COMPONENT_COSTS_BY_YEAR_SQL, 0, False),
    "overhead_cost": (jobs.overhead_cost, pricing.OVERHEAD_COST_SQL, 0, False),
    "component_options": (jobs.component_options, pricing.COMPONENT_OPTIONS_SQL, 0, False),
    "component_value_popularity": (jobs.component_value_popularity, pricing.COMPONENT_VALUE_POPULARITY_SQL, 1e-12, False),
    "estimate_config_prices": (jobs.estimate_config_prices, pricing.ESTIMATE_CONFIG_PRICES_SQL, 1e-12, False),
    "estimate_catalog_configurations": (jobs.estimate_catalog_configurations, pricing.ESTIMATE_CATALOG_CONFIGURATIONS_SQL, 1e-12, False),
    "estimate_config_prices_by_brand": (jobs.estimate_config_prices_by_brand, pricing.ESTIMATE_CONFIG_PRICES_BY_BRAND_SQL, 1e-12, False),
    "estimator_error_by_company": (jobs.estimator_error_by_company, pricing.ESTIMATOR_ERROR_BY_COMPANY_SQL, 1e-9, False),
    "brand_price_premium": (jobs.brand_price_premium, pricing.BRAND_PRICE_PREMIUM_SQL, 1e-9, False),
    "revenue_forecast_backtest": (jobs.revenue_forecast_backtest, revenue.REVENUE_FORECAST_BACKTEST_SQL, 1e-6, False),
    "brand_configuration_overlap": (jobs.brand_configuration_overlap, competition.BRAND_CONFIGURATION_OVERLAP_SQL, 0, False),
    "closest_catalog_offers": (jobs.closest_catalog_offers, offers.CLOSEST_CATALOG_OFFERS_SQL, 0, False),
    "best_value_laptops": (jobs.best_value_laptops, best_value.BEST_VALUE_LAPTOPS_SQL, 0, False),
    "component_bundles": (jobs.component_bundles, bundles.COMPONENT_BUNDLES_SQL, 0, False),
    "listing_history": (jobs.listing_history, history.LISTING_HISTORY_SQL, 0, False),
    "price_at_request_time": (jobs.price_at_request_time, price_history.PRICE_AT_REQUEST_TIME_SQL, 0, False),
    "stream_user_sessions": (jobs.stream_user_sessions, sessions.USER_SESSIONS_SQL, 0, False),
    "listing_specifications": (jobs.listing_specifications, specifications.LISTING_SPECIFICATIONS_SQL, 1e-12, False),
    "resent_catalog_files": (jobs.resent_catalog_files, resent.RESENT_CATALOG_FILES_SQL, 0, False),
    "drop_header_lines": (jobs.drop_header_lines, catalog_text.DROP_HEADER_LINES_SQL, 0, False),
}


_CONNECTIONS: dict[str, object] = {}


def _con(tables_dir):
    if tables_dir not in _CONNECTIONS:
        _CONNECTIONS[tables_dir] = duckdb_views(tables_dir)
    return _CONNECTIONS[tables_dir]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(name, data, spark, data_root):
    tables_dir = os.path.join(data_root, data)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {data} tables")
    job, sql, rel, ordered = CASES[name]
    assert_matches_sql(job(spark, tables_dir), _con(tables_dir), sql, rel=rel, ordered=ordered)

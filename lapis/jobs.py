"""Jobs: every analysis bound to a folder of catalog tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``listings.parquet``, ``listing_lines.parquet``, ``configurations.parquet``,
``cost_shares.parquet``) and returns a lazy DataFrame.  Jobs that keep tables
of their own (loads, merges, streams, the report) write them under the
session's checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapis.operators import (
    best_value, bundles, competition, conform, current, distribution, history, investment_chances, models, offers, periods,
    price_history, price_index, pricing, quality, revenue, sales, share_fit, specifications,
)
from lapis.plans import report, scorecard
from lapis.sources import catalog_text, incremental, resent, tables
from lapis.streaming import jobs as streams
from lapis.streaming import sessions
from lapis.streaming.io import run_until_caught_up, stream_table
from lapis.functions.schema import configurations_schema, events_schema, listing_lines_schema, listings_schema
from lapis.operators.pricing import fit_cost_model


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.listings(spark, tables_dir)


def _shares(spark: SparkSession, tables_dir: str) -> dict[str, int]:
    return tables.load_shares(spark, tables_dir)


# Sales and prices


def model_sales_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per (company, model type), best-selling first."""
    return sales.model_sales_ranking(_catalog(spark, tables_dir))


def top_model_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's best-selling model types, ties kept."""
    return sales.top_model_per_company(_catalog(spark, tables_dir))


def company_sales_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: truncated mean, median and deviation of units sold."""
    return sales.company_sales_stats(_catalog(spark, tables_dir))


def avg_price_by_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean price per company and screen resolution."""
    return sales.avg_price_by_resolution(_catalog(spark, tables_dir))


def price_range_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest price per company and year."""
    return sales.price_range_by_year(_catalog(spark, tables_dir))


def company_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per company and their share of all units."""
    return sales.company_sales_share(_catalog(spark, tables_dir))


def model_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and rows with company / model / year subtotals."""
    return sales.model_sales_rollup(_catalog(spark, tables_dir))


def model_lifespans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last model year of every company's model types."""
    return sales.model_lifespans(_catalog(spark, tables_dir))


def yearly_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, brands, units, revenue and mean prices per model year."""
    return sales.yearly_market_summary(_catalog(spark, tables_dir))


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and units per company in price bands of 10,000."""
    return sales.price_histogram(_catalog(spark, tables_dir))


def company_os_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per company, one column per OS label."""
    return sales.company_os_pivot(_catalog(spark, tables_dir))


def distinct_configurations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct hardware configuration with rows, units and prices."""
    return sales.distinct_configurations(_catalog(spark, tables_dir))


# Revenue


def company_revenue_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and deviation of row revenue per company."""
    return revenue.company_revenue_stats(_catalog(spark, tables_dir))


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible next-revenue forecasts per company, seed 42."""
    return revenue.revenue_forecast(_catalog(spark, tables_dir))


def yearly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per company and model year."""
    return revenue.yearly_revenue(_catalog(spark, tables_dir))


def latest_year_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue in each company's own latest model year."""
    return revenue.latest_year_revenue(_catalog(spark, tables_dir))


def investment_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies ranked by forecast profit, seed 42."""
    return revenue.investment_ranking(_catalog(spark, tables_dir))


def investment_ranking_by_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The investment ranking with profits ordered by their two-decimal text.

    This is how the original desktop tool ranked them; kept to reproduce and
    compare its recommendations with the numeric ranking.
    """
    return revenue.investment_ranking(_catalog(spark, tables_dir), order="text")


def best_investment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single company with the highest profit, seed 42."""
    return revenue.best_investment(_catalog(spark, tables_dir))


def best_investment_chances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of each company to be the best investment."""
    return investment_chances.best_investment_chances(_catalog(spark, tables_dir))


def os_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated revenue per OS vendor."""
    return revenue.os_revenue(_catalog(spark, tables_dir), _shares(spark, tables_dir))


def os_revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated revenue per OS vendor and model year."""
    return revenue.os_revenue_by_year(_catalog(spark, tables_dir), _shares(spark, tables_dir))


def yearly_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue change against each company's previous model year."""
    return revenue.yearly_revenue_growth(_catalog(spark, tables_dir))


def yearly_revenue_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies ranked by revenue within each year."""
    return revenue.yearly_revenue_rank(_catalog(spark, tables_dir))


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue concentration among companies per year."""
    return revenue.revenue_concentration(_catalog(spark, tables_dir))


def revenue_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear-trend revenue forecast for the year after each company's last."""
    return revenue.revenue_trend_forecast(_catalog(spark, tables_dir))


def revenue_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend forecast of past years against what happened."""
    return revenue.revenue_forecast_backtest(_catalog(spark, tables_dir))


def brand_configuration_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configurations that each pair of brands both offer."""
    return competition.brand_configuration_overlap(_catalog(spark, tables_dir))


# Cost model and estimates


def price_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's price split into its component shares."""
    return pricing.price_allocation(_catalog(spark, tables_dir), _shares(spark, tables_dir))


def component_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cost of each value of each component."""
    return pricing.component_costs(_catalog(spark, tables_dir), _shares(spark, tables_dir))


def component_costs_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cost model fitted separately on each model year."""
    return pricing.component_costs(
        _catalog(spark, tables_dir), _shares(spark, tables_dir), by=("year",)
    )


def overhead_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overhead share of the mean catalog price."""
    return pricing.overhead_cost(_catalog(spark, tables_dir), _shares(spark, tables_dir))


def component_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels offered for each component, in a fixed order."""
    return pricing.component_options(_catalog(spark, tables_dir))


def component_value_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and units carrying each component value."""
    return pricing.component_value_popularity(_catalog(spark, tables_dir))


def estimate_config_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct price request scored with the cost model."""
    return pricing.estimate_config_prices(
        tables.configurations(spark, tables_dir),
        _catalog(spark, tables_dir),
        _shares(spark, tables_dir),
    )


def estimate_config_prices_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct request scored with its preferred brand's cost model."""
    return pricing.estimate_config_prices_by_brand(
        tables.configurations(spark, tables_dir),
        _catalog(spark, tables_dir),
        _shares(spark, tables_dir),
    )


def estimate_catalog_configurations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct catalog configuration scored with the cost model."""
    return pricing.estimate_catalog_configurations(
        _catalog(spark, tables_dir), _shares(spark, tables_dir)
    )


def unpriceable_configurations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with labels the cost model cannot price."""
    return pricing.unpriceable_configurations(
        tables.configurations(spark, tables_dir), _catalog(spark, tables_dir)
    )


def estimator_error_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the cost model against catalog prices, per company."""
    return pricing.estimator_error_by_company(
        _catalog(spark, tables_dir), _shares(spark, tables_dir)
    )


def brand_price_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's mean price against the cost model's mean estimate."""
    return pricing.brand_price_premium(_catalog(spark, tables_dir), _shares(spark, tables_dir))


def component_cost_share_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed cost shares beside those that fit the catalog best."""
    return share_fit.component_cost_share_fit(_catalog(spark, tables_dir), tables.cost_shares(spark, tables_dir))


def closest_catalog_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings closest to every distinct request, and the cheapest of them."""
    return offers.closest_catalog_offers(tables.configurations(spark, tables_dir), _catalog(spark, tables_dir))


def quality_adjusted_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price level per model year at equal brand, type and specification."""
    return price_index.quality_adjusted_price_index(_catalog(spark, tables_dir))


def best_value_laptops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers that no other beats in price, weight and equipment."""
    return best_value.best_value_laptops(_catalog(spark, tables_dir))


def component_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components that at least one percent of the catalog's rows carry together."""
    return bundles.component_bundles(_catalog(spark, tables_dir))


# Loading the raw feed


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's lines without each file's header lines; repeated rows stay."""
    return catalog_text.drop_header_lines(tables.listing_lines(spark, tables_dir))


def ingest_catalog_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole feed into a fresh typed catalog and quarantine."""
    root = tables.work_dir(spark, "ingest")
    return catalog_text.ingest(tables.listing_lines(spark, tables_dir), root)


def rejected_catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole feed and return the quarantine it wrote."""
    root = tables.work_dir(spark, "ingest")
    catalog_text.ingest(tables.listing_lines(spark, tables_dir), root)
    return catalog_text.loaded_quarantine(spark, root)


def catalog_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per landed file by outcome of the load."""
    return catalog_text.catalog_file_audit(tables.listing_lines(spark, tables_dir))


def incremental_catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the incremental loader over the feed until it finds nothing new.

    The first run loads every file; the second finds none left.  Returns the
    committed catalog.
    """
    root = tables.work_dir(spark, "incremental")
    lines = tables.listing_lines(spark, tables_dir)
    incremental.load_new_files(lines, root)
    incremental.load_new_files(lines, root)
    return incremental.committed_catalog(spark, root)


def resent_catalog_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that repeat an earlier one under another name."""
    return resent.resent_catalog_files(tables.listing_lines(spark, tables_dir))


# Data quality


def catalog_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null, null and distinct counts of every catalog column."""
    return quality.catalog_column_profile(_catalog(spark, tables_dir))


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that differ only in letter case or white space."""
    return quality.label_variants(_catalog(spark, tables_dir))


def conformed_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean catalog, one row per listing and one spelling per label, and read it back."""
    path = tables.work_dir(spark, "conformed_catalog")
    conform.conformed_catalog(_catalog(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def listing_specifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Specifications of every catalog row as numbers."""
    return specifications.listing_specifications(_catalog(spark, tables_dir))


def price_at_request_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog price that was in force when each request was made."""
    return price_history.price_at_request_time(tables.configurations(spark, tables_dir), _catalog(spark, tables_dir))


def repeated_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows delivered more than once, identical in every column."""
    return quality.repeated_listing_rows(_catalog(spark, tables_dir))


def upsert_current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the catalog into a fresh current-listings table and read it back.

    Merging is associative and idempotent, so merging the whole catalog as one
    batch gives the table that merging it file by file, in any order, gives.
    """
    root = tables.work_dir(spark, "current_listings")
    catalog = _catalog(spark, tables_dir)
    current.merge_batch(catalog, root)
    return current.current_listings(spark, root)


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the catalog into a fresh history table, then write and return its periods.

    As merges can come in any order, the whole catalog is merged as one batch.
    """
    root = tables.work_dir(spark, "listing_history")
    history.merge_history_batch(_catalog(spark, tables_dir), f"{root}/log")
    history.listing_history(spark, f"{root}/log").write.parquet(f"{root}/periods")
    return spark.read.parquet(f"{root}/periods")


# Distributions


def price_quantiles_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact price quartiles per company."""
    return distribution.price_quantiles_by_company(_catalog(spark, tables_dir))


def approx_median_sales_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median units per row for each company."""
    return distribution.approx_median_sales_by_company(_catalog(spark, tables_dir))


def approx_price_quantiles_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quartiles per company."""
    return distribution.approx_price_quantiles_by_company(_catalog(spark, tables_dir))


def approx_distinct_configurations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct configurations per company."""
    return distribution.approx_distinct_configurations(_catalog(spark, tables_dir))


def configurations_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a summary of each day's configurations, then answer every span of months from them."""
    path = f"{tables.work_dir(spark, 'configurations_by_period')}/days"
    periods.daily_summaries(_catalog(spark, tables_dir)).write.parquet(path)
    return periods.configurations_by_period(spark.read.parquet(path))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows priced far from their company and model type's mean."""
    return distribution.price_outliers(_catalog(spark, tables_dir))


# Composite plans


def company_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, revenue, forecast and profit figures per company, seed 42."""
    return scorecard.company_scorecard(_catalog(spark, tables_dir))


def catalog_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the full text report of the catalog and return its numbered lines in order."""
    root = tables.work_dir(spark, "report")
    lines = report.report_lines(_catalog(spark, tables_dir), _shares(spark, tables_dir))
    report.write_report(lines, f"{root}/text")
    report.numbered_lines(lines).write.parquet(f"{root}/lines")
    return spark.read.parquet(f"{root}/lines").orderBy("section", "line_no")


# Learned models


def additive_price_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fitted price of every complete catalog configuration."""
    return models.additive_price_fit(_catalog(spark, tables_dir))


def learned_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the learned model on the held-out latest year, then price every request.

    The held-out errors of the learned model and of the cost model are written
    as a one-row table, ``holdout``, under the job's folder; the predictions are
    returned.
    """
    catalog = _catalog(spark, tables_dir)
    root = tables.work_dir(spark, "learned_price_model")
    models.holdout_errors(catalog, _shares(spark, tables_dir)).write.parquet(f"{root}/holdout")
    return models.learned_price_model(tables.configurations(spark, tables_dir), catalog)


# Streams: each job reads its table as a file stream until caught up, then
# returns what the stream wrote.


# Table files that a stream takes in one micro-batch.
FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    # A stream source needs a folder or a pattern; this one matches the table alone,
    # be it a single file or a folder of part files.
    path = f"{tables_dir.rstrip('/')}/{name}.parque[t]"
    return stream_table(spark, path, schema, files_per_batch=FILES_PER_BATCH)


def _stream_root(spark: SparkSession, name: str) -> tuple[str, str]:
    root = tables.work_dir(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def stream_model_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running units-sold totals per company and model type."""
    out, cp = _stream_root(spark, "stream_model_sales_totals")
    run_until_caught_up(streams.start_model_sales_totals(_stream(spark, tables_dir, "listings", listings_schema()), out, cp))
    return streams.model_sales_totals_table(spark, out)


def stream_daily_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and units per day of loading and company, late rows included."""
    out, cp = _stream_root(spark, "stream_daily_listing_counts")
    run_until_caught_up(streams.start_daily_listing_counts(_stream(spark, tables_dir, "listings", listings_schema()), out, cp))
    return streams.daily_listing_counts_table(spark, out)


def stream_os_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OS vendor revenue maintained from running sums."""
    out, cp = _stream_root(spark, "stream_os_revenue")
    run_until_caught_up(
        streams.start_os_revenue(
            _stream(spark, tables_dir, "listings", listings_schema()), _shares(spark, tables_dir), out, cp
        )
    )
    return streams.os_revenue_table(spark, out)


def stream_company_revenue_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-revenue mean and deviation per company maintained from state."""
    out, cp = _stream_root(spark, "stream_company_revenue_stats")
    run_until_caught_up(streams.start_company_revenue_stats(_stream(spark, tables_dir, "listings", listings_schema()), out, cp))
    return streams.company_revenue_stats_table(spark, out)


def stream_hourly_config_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests per hour and preferred brand."""
    out, cp = _stream_root(spark, "stream_hourly_config_requests")
    run_until_caught_up(
        streams.start_hourly_config_requests(_stream(spark, tables_dir, "configurations", configurations_schema()), out, cp)
    )
    return streams.hourly_config_requests_table(spark, out)


def stream_price_config_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price requests as they arrive, once each, with a model fitted up front."""
    out, cp = _stream_root(spark, "stream_price_config_requests")
    model = fit_cost_model(_catalog(spark, tables_dir), _shares(spark, tables_dir))
    run_until_caught_up(
        streams.start_price_config_requests(
            _stream(spark, tables_dir, "configurations", configurations_schema()), model, out, cp
        )
    )
    return spark.read.parquet(out)


def stream_ingest_catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed as a stream into the typed catalog and the quarantine."""
    out, cp = _stream_root(spark, "stream_ingest_catalog_lines")
    run_until_caught_up(
        streams.start_ingest_catalog_lines(_stream(spark, tables_dir, "listing_lines", listing_lines_schema()), out, cp)
    )
    return streams.ingested_catalog_table(spark, out)


def stream_upsert_current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge streamed catalog batches into the current-listings table."""
    out, cp = _stream_root(spark, "stream_upsert_current_listings")
    run_until_caught_up(
        streams.start_upsert_current_listings(_stream(spark, tables_dir, "listings", listings_schema()), out, cp)
    )
    return streams.current_listings_table(spark, out)


def stream_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of users, corrected as late events arrive."""
    out, cp = _stream_root(spark, "stream_user_sessions")
    run_until_caught_up(sessions.start_user_sessions(_stream(spark, tables_dir, "events", events_schema()), out, cp))
    return sessions.user_sessions_table(spark, out)

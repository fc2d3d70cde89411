"""Streams equal their batch analyses whatever the batch boundaries and restarts."""

from __future__ import annotations

import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from lapis.functions.schema import configurations_schema, listing_lines_schema, listings_schema
from lapis.operators import current, pricing, revenue, sales
from lapis.sources import catalog_text, tables
from lapis.streaming import jobs as streams
from lapis.streaming.io import run_until_caught_up, stream_table

from helpers import assert_same_rows, rows_of


def _land(table_path: str, folder: str, pieces: list[tuple[int, int]]) -> None:
    """Copy row ranges of a table into numbered files, oldest first."""
    table = pq.read_table(table_path)
    for i, (start, stop) in enumerate(pieces):
        name = os.path.join(folder, f"part-{len(os.listdir(folder)):05d}.parquet")
        pq.write_table(table.slice(start, stop - start), name)
        stamp = 1_700_000_000 + len(os.listdir(folder))
        os.utime(name, (stamp, stamp))


def _ranges(n: int, parts: int) -> list[tuple[int, int]]:
    cuts = [n * k // parts for k in range(parts + 1)]
    return list(zip(cuts[:-1], cuts[1:]))


class Run:
    """A landing folder, an output table and a checkpoint for one stream."""

    def __init__(self):
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.landing = os.path.join(base, "landing")
        self.out = os.path.join(base, "out")
        self.checkpoint = os.path.join(base, "checkpoint")
        os.makedirs(self.landing)

    def forget_last_commit(self) -> None:
        """Make the stream believe its last batch never finished, as after a crash."""
        commits = os.path.join(self.checkpoint, "commits")
        last = max(int(f) for f in os.listdir(commits) if f.isdigit())
        os.remove(os.path.join(commits, str(last)))
        crc = os.path.join(commits, f".{last}.crc")
        if os.path.exists(crc):
            os.remove(crc)


def _drive(spark, run: Run, table_path: str, schema, start, pieces_before, pieces_after):
    _land(table_path, run.landing, pieces_before)
    run_until_caught_up(start(stream_table(spark, run.landing, schema, files_per_batch=1)))
    run.forget_last_commit()
    _land(table_path, run.landing, pieces_after)
    run_until_caught_up(start(stream_table(spark, run.landing, schema, files_per_batch=2)))


@pytest.fixture(scope="module")
def listings_path(sf0001):
    return tables.table_path(sf0001, "listings")


# Snapshots at the default spacing (none in these short runs) and after every batch.
COMPACTIONS = [streams.COMPACT_EVERY, 1]


def _listings_ranges(path):
    n = pq.read_metadata(path).num_rows
    r = _ranges(n, 5)
    return r[:3], r[3:]




@pytest.mark.parametrize("every", COMPACTIONS)
def test_model_totals(spark, sf0001, listings_path, every):
    run = Run()
    before, after = _listings_ranges(listings_path)
    _drive(spark, run, listings_path, listings_schema(),
           lambda s: streams.start_model_sales_totals(s, run.out, run.checkpoint, compact_every=every), before, after)
    got = streams.model_sales_totals_table(spark, run.out)
    expected = sales.model_sales_ranking(tables.listings(spark, sf0001))
    assert_same_rows(rows_of(got.toPandas()), rows_of(expected.toPandas()))


@pytest.mark.parametrize("every", COMPACTIONS)
def test_daily_counts(spark, sf0001, listings_path, every):
    run = Run()
    before, after = _listings_ranges(listings_path)
    _drive(spark, run, listings_path, listings_schema(),
           lambda s: streams.start_daily_listing_counts(s, run.out, run.checkpoint, compact_every=every),
           before, after)
    got = streams.daily_listing_counts_table(spark, run.out)
    expected = spark.sql(
        f"SELECT date_trunc('DAY', ingested_at) AS window_start, company, COUNT(*) AS listing_rows, "
        f"SUM(sales) AS total_sales FROM parquet.`{listings_path}` GROUP BY 1, 2"
    )
    assert_same_rows(rows_of(got.toPandas()), rows_of(expected.toPandas()))


@pytest.mark.parametrize("every", COMPACTIONS)
def test_os_revenue(spark, sf0001, listings_path, every):
    run = Run()
    shares = tables.load_shares(spark, sf0001)
    before, after = _listings_ranges(listings_path)
    _drive(spark, run, listings_path, listings_schema(),
           lambda s: streams.start_os_revenue(s, shares, run.out, run.checkpoint, compact_every=every), before, after)
    got = streams.os_revenue_table(spark, run.out)
    expected = revenue.os_revenue(tables.listings(spark, sf0001), shares)
    assert_same_rows(rows_of(got.toPandas()), rows_of(expected.toPandas()))


@pytest.mark.parametrize("every", COMPACTIONS)
def test_revenue_stats(spark, sf0001, listings_path, every):
    run = Run()
    before, after = _listings_ranges(listings_path)
    _drive(spark, run, listings_path, listings_schema(),
           lambda s: streams.start_company_revenue_stats(s, run.out, run.checkpoint, compact_every=every),
           before, after)
    got = streams.company_revenue_stats_table(spark, run.out)
    expected = revenue.company_revenue_stats(tables.listings(spark, sf0001))
    assert_same_rows(rows_of(got.toPandas()), rows_of(expected.toPandas()), rel=1e-9)


@pytest.mark.parametrize("every", COMPACTIONS)
def test_current_listings(spark, sf0001, listings_path, every):
    run = Run()
    before, after = _listings_ranges(listings_path)
    _drive(spark, run, listings_path, listings_schema(),
           lambda s: streams.start_upsert_current_listings(s, run.out, run.checkpoint, compact_every=every),
           before, after)
    got = streams.current_listings_table(spark, run.out)
    batch_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    current.merge_batch(tables.listings(spark, sf0001), batch_root)
    expected = current.current_listings(spark, batch_root)
    key = ["listing_id", "ingested_at", "source_file"]
    assert_same_rows(rows_of(got.select(*key).toPandas()), rows_of(expected.select(*key).toPandas()))


def test_hourly_requests_and_pricing(spark, sf0001):
    path = tables.table_path(sf0001, "configurations")
    n = pq.read_metadata(path).num_rows
    r = _ranges(n, 4)
    run = Run()
    _drive(spark, run, path, configurations_schema(),
           lambda s: streams.start_hourly_config_requests(s, run.out, run.checkpoint), r[:2], r[2:])
    got = streams.hourly_config_requests_table(spark, run.out)
    expected = spark.sql(
        f"SELECT date_trunc('HOUR', requested_at) AS window_start, brand, COUNT(DISTINCT config_id) AS requests "
        f"FROM parquet.`{path}` GROUP BY 1, 2"
    )
    assert_same_rows(rows_of(got.toPandas()), rows_of(expected.toPandas()))

    catalog = tables.listings(spark, sf0001)
    shares = tables.load_shares(spark, sf0001)
    model = pricing.fit_cost_model(catalog, shares)
    priced = Run()
    _drive(spark, priced, path, configurations_schema(),
           lambda s: streams.start_price_config_requests(s, model, priced.out, priced.checkpoint), r[:2], r[2:])
    got = spark.read.parquet(priced.out)
    expected = pricing.estimate_config_prices(tables.configurations(spark, sf0001), catalog, shares)
    assert_same_rows(rows_of(got.toPandas()), rows_of(expected.toPandas()))


def test_ingest_feed_stream(spark, sf0001):
    path = tables.table_path(sf0001, "listing_lines")
    # Land whole files, in arrival order, a few per piece.
    table = pq.read_table(path).to_pandas().sort_values(["arrived_at", "source_file", "line_no"])
    files = list(dict.fromkeys(table["source_file"]))
    run = Run()
    ordered = os.path.join(run.landing, "..", "ordered.parquet")
    import pyarrow as pa

    pq.write_table(pa.Table.from_pandas(table, preserve_index=False), ordered)
    bounds, start = [], 0
    groups = [files[i : i + max(1, len(files) // 4)] for i in range(0, len(files), max(1, len(files) // 4))]
    for g in groups:
        stop = start + int(table["source_file"].isin(g).sum())
        bounds.append((start, stop))
        start = stop
    _drive(spark, run, ordered, listing_lines_schema(),
           lambda s: streams.start_ingest_catalog_lines(s, run.out, run.checkpoint), bounds[:2], bounds[2:])
    got = streams.ingested_catalog_table(spark, run.out)
    expected = catalog_text.parse_catalog_lines(tables.listing_lines(spark, sf0001))
    assert_same_rows(rows_of(got.toPandas()), rows_of(expected.toPandas()))
    quarantined = streams.ingested_quarantine_table(spark, run.out)
    assert quarantined.count() == catalog_text.rejected_catalog_lines(tables.listing_lines(spark, sf0001)).count()


def test_snapshot_stands_in_for_the_batches_it_covers(spark, sf0001, listings_path):
    run = Run()
    _land(listings_path, run.landing, _ranges(pq.read_metadata(listings_path).num_rows, 4))
    query = streams.start_model_sales_totals(
        stream_table(spark, run.landing, listings_schema(), files_per_batch=1), run.out, run.checkpoint,
        compact_every=3,
    )
    run_until_caught_up(query)
    got = streams.model_sales_totals_table(spark, run.out)
    # Batches 0-2 are folded into the snapshot; the scan of the changelog keeps
    # only the batches after it.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\(batch_id#\d+ > 2\)", plan), plan
    assert "_snapshots" in plan
    expected = sales.model_sales_ranking(tables.listings(spark, sf0001))
    assert_same_rows(rows_of(got.toPandas()), rows_of(expected.toPandas()))


def test_current_listings_snapshot_and_later_merges(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    listings = tables.listings(spark, sf0001)
    halves = listings.randomSplit([0.5, 0.5], seed=7)
    first = current.merge_batch(halves[0], root, merge="0001")
    current.compact_current_listings(spark, root, first)
    current.merge_batch(halves[1], root, merge="0002")
    # The first half merged again after the snapshot changes nothing.
    current.merge_batch(halves[0], root, merge="0003")
    got = current.current_listings(spark, root)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\(merge#\d+ > 0001\)", plan), plan
    whole = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    current.merge_batch(listings, whole)
    key = ["listing_id", "ingested_at", "source_file"]
    assert_same_rows(
        rows_of(got.select(*key).toPandas()),
        rows_of(current.current_listings(spark, whole).select(*key).toPandas()),
    )

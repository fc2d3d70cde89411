"""Stream jobs give the same result for a table in one file and in a folder of part files."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from lapis import jobs

from helpers import assert_same_rows, rows_of

STREAMS = [
    jobs.stream_ingest_catalog_lines, jobs.stream_model_sales_totals, jobs.stream_daily_listing_counts,
    jobs.stream_os_revenue, jobs.stream_company_revenue_stats, jobs.stream_price_config_requests,
    jobs.stream_hourly_config_requests, jobs.stream_upsert_current_listings,
]


@pytest.fixture(scope="module")
def split_tables(sf0001) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, parts in (("listings", 3), ("listing_lines", 3), ("configurations", 3), ("cost_shares", 1)):
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        os.makedirs(f"{root}/{name}.parquet")
        size = -(-table.num_rows // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * size, size), f"{root}/{name}.parquet/part-{i}.parquet")
    return root


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_folder_equals_single_file(job, spark, sf0001, split_tables, monkeypatch):
    whole = rows_of(job(spark, sf0001).toPandas())
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 2)
    parts = rows_of(job(spark, split_tables).toPandas())
    assert whole
    assert_same_rows(parts, whole)

"""Prices as of a request, distinct configurations per period, and visits from late events."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapis import jobs
from lapis.functions.schema import COMPONENTS, configurations_schema, events_schema, listings_schema
from lapis.operators import codes, periods, price_history
from lapis.sources import tables
from lapis.streaming import sessions
from lapis.streaming.io import run_until_caught_up, stream_table

from helpers import assert_same_rows, duckdb_views, rows_of
from test_streaming import Run


def _at(hours: float) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(hours=hours)


def test_price_in_force_on_a_small_timeline(spark):
    # Made-up listings of two brands and requests around them.
    labels = ["14", "HD", "i5", "8GB", "1TB HDD", "G", "OS"]
    listing = lambda i, company, price, hours, own=labels: (i, company, "N", *own, "2kg", price, 2020, 1, "f", _at(hours))
    catalog = spark.createDataFrame(
        [listing(1, "A", 100, 1), listing(2, "A", 90, 30), listing(-3, "A", 90, 30), listing(4, "A", 95, 30),
         listing(5, "B", 500, 30.5), listing(6, "A", 1, 99), listing(7, "A", 2, 2, [None] + labels[1:])],
        listings_schema(),
    )
    ask = lambda i, hours, brand="A", own=labels: (i, _at(hours), brand, *own)
    configs = spark.createDataFrame(
        [ask(1, 0.5), ask(2, 1), ask(3, 29), ask(4, 30), ask(5, 31), ask(6, 31, None), ask(7, 98.9), ask(7, 98.9),
         ask(8, 50, "A", [None] + labels[1:]), ask(9, 50, "C")],
        configurations_schema(),
    )
    answers = price_history.price_at_request_time(configs, catalog)
    found = {r.config_id: (r.price, r.listing_id) for r in answers.collect()}
    assert answers.count() == 9
    none = (None, None)
    assert found == {1: none, 2: (100, 1), 3: (100, 1), 4: (90, -3), 5: (90, -3), 6: (500, 5), 7: (90, -3), 8: none, 9: none}
    # Without the broadcast bound in the way, an empty catalog answers nothing.
    assert {r.price for r in price_history.price_at_request_time(configs, catalog.limit(0)).collect()} == {None}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_period_estimates_are_close(spark, data_root, data):
    tables_dir = os.path.join(data_root, data)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {data} tables")
    exact = {r[:2]: r[2:] for r in duckdb_views(tables_dir).execute(periods.EXACT_CONFIGURATIONS_BY_PERIOD_SQL).fetchall()}
    found = {(r.first_month, r.last_month): r for r in jobs.configurations_by_period(spark, tables_dir).collect()}
    assert found.keys() == exact.keys()
    for key, (rows, configurations) in exact.items():
        assert found[key].listing_rows == rows
        assert abs(found[key].configurations - configurations) <= 0.05 * configurations


def test_summaries_of_late_rows_join_their_day(spark, sf0001):
    catalog = spark.read.parquet(os.path.join(sf0001, "listings.parquet"))
    late = F.col("listing_id") % 7 == 0
    parts = periods.daily_summaries(catalog.where(~late)).union(periods.daily_summaries(catalog.where(late)))
    whole = periods.configurations_by_period(periods.daily_summaries(catalog))
    # A merged sketch may round its estimate differently.
    assert_same_rows(rows_of(periods.configurations_by_period(parts).toPandas()), rows_of(whole.toPandas()), rel=0.02)


def _land_events(run: Run, rows: list[tuple]) -> None:
    names = ["event_id", "ts", "user_id"]
    types = [pa.int64(), pa.timestamp("us"), pa.int64()]
    number = len(os.listdir(run.landing))
    path = os.path.join(run.landing, f"part-{number:05d}.parquet")
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
    pq.write_table(pa.table(columns, names=names), path)
    os.utime(path, (1_700_000_000 + number,) * 2)


@pytest.mark.parametrize("every", [20, 1])
def test_late_events_extend_and_join_visits(spark, every):
    run = Run()

    def read() -> set[tuple]:
        stream = stream_table(spark, run.landing, events_schema(), files_per_batch=1)
        run_until_caught_up(sessions.start_user_sessions(stream, run.out, run.checkpoint, compact_every=every))
        return {tuple(r) for r in sessions.user_sessions_table(spark, run.out).collect()}

    # Made-up events; the gap of a visit is half an hour.
    _land_events(run, [(1, _at(0), 1), (2, _at(0.9), 1), (3, _at(5), 1), (4, _at(5.5), 1), (5, None, 1), (6, _at(0), None)])
    assert read() == {(1, _at(0), _at(0), 1), (1, _at(0.9), _at(0.9), 1), (1, _at(5), _at(5), 1), (1, _at(5.5), _at(5.5), 1)}
    run.forget_last_commit()
    # One event joins two visits; another is a second delivery at another time.
    _land_events(run, [(7, _at(0.45), 1), (3, _at(5.25), 1), (8, _at(0), 2)])
    assert read() == {(1, _at(0), _at(0.9), 3), (1, _at(5), _at(5.5), 2), (2, _at(0), _at(0), 1)}


def test_requests_are_compared_by_number(spark, sf0001):
    catalog = tables.listings(spark, sf0001)
    numbers = codes.label_codes(catalog)
    known = catalog.dropna().first()
    labels = [known[c] for c in COMPONENTS]
    # Made-up requests: a known brand, any brand, and a brand and a label that the catalog lacks.
    rows = [(1, known.company, *labels), (2, None, *labels), (3, "none such", "none such", *labels[1:])]
    asked = spark.createDataFrame(rows, "config_id long, brand string, " + ", ".join(f"{c} string" for c in COMPONENTS))
    found = {r.config_id: r for r in codes.encode_requests(asked, numbers).collect()}
    assert found[1].brand >= 0 and found[2].brand is None and found[3].brand == -1
    assert found[1].inches == found[2].inches >= 0 and found[3].inches is None

"""The clean catalog, learned cost shares, parsed specifications and other reviews of the catalog."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapis import jobs
from lapis.functions.schema import COMPONENTS, LABEL_COLUMNS, listings_schema
from lapis.operators import codes, conform, offers, revenue, share_fit, specifications
from lapis.sources import resent, tables


def _fold(label: str) -> str:
    return re.sub(r"\s+", " ", label).strip().casefold()


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_clean_catalog_matches_plain_rules(spark, data_root, data):
    tables_dir = os.path.join(data_root, data)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {data} tables")
    rows = [r.asDict() for r in tables.listings(spark, tables_dir).collect()]
    standard = {}
    for c in LABEL_COLUMNS:
        votes = defaultdict(list)
        for label, n in Counter(r[c] for r in rows if r[c] is not None).items():
            votes[_fold(label)].append((-n, label))
        standard[c] = {folded: min(v)[1] for folded, v in votes.items()}
    last = defaultdict(list)
    for r in rows:
        last[r["listing_id"]].append(r | {c: standard[c][_fold(r[c])] for c in LABEL_COLUMNS if r[c] is not None})
    expected = {}
    for i, own in last.items():
        newest = max((r["ingested_at"], r["source_file"]) for r in own)
        tied = [r for r in own if (r["ingested_at"], r["source_file"]) == newest]
        expected[i] = {c: max((r[c] for r in tied if r[c] is not None), default=None) for c in tied[0]}
    found = jobs.conformed_catalog(spark, tables_dir)
    assert found.columns == tables.listings(spark, tables_dir).columns
    assert {r.listing_id: r.asDict() for r in found.collect()} == expected


def test_ties_between_deliveries_take_the_greatest_values(spark):
    # Made-up deliveries of one listing, loaded at the same time from the same file.
    t = dt.datetime(2025, 1, 1)
    row = lambda cpu, price, sales: (1, "Acme", "Notebook", "14", "HD", cpu, "8GB", "1TB HDD", None, "OS", "2kg", price, 2020, sales, "f", t)
    rows = spark.createDataFrame([row("i5", 100, None), row(None, 90, 7), row("I5", 80, 5), row("i5", 80, 5)], listings_schema())
    found = conform.conformed_catalog(rows).collect()
    assert [(r.cpu, r.price, r.sales, r.gpu) for r in found] == [("i5", 100, 7, None)]


def test_learned_shares_are_optimal(spark, sf001):
    rows = tables.listings(spark, sf001).toPandas().dropna(subset=list(COMPONENTS))
    price = rows["price"].to_numpy(float)
    means = np.column_stack([rows.groupby(c)["price"].transform("mean") for c in COMPONENTS] + [np.full(len(rows), price.mean())])
    learned = share_fit.learned_shares(tables.listings(spark, sf001))
    shares = np.array(list(learned.values()))
    assert list(learned) == [*COMPONENTS, "overhead"]
    assert shares.min() >= 0 and shares.sum() == pytest.approx(1)
    # At the optimum no share could be moved to another component and lessen the error.
    slope = means.T @ (means @ shares - price)
    assert (slope[shares > 1e-9] <= slope.min() + 1e-6 * np.abs(slope).max()).all()
    table = {r.component: r for r in jobs.component_cost_share_fit(spark, sf001).collect()}
    fixed = tables.load_shares(spark, sf001)
    assert {c: r.share_pct for c, r in table.items()} == fixed
    assert all(abs(r.learned_pct - 100 * learned[c]) <= 0.005 + 1e-9 for c, r in table.items())


def test_shares_on_every_kind_of_face():
    draw = np.random.default_rng(6)
    for _ in range(60):
        features = draw.normal(size=(40, 4)) * draw.integers(1, 4, 4)
        features[:, 3] = features[:, 0] if draw.random() < 0.3 else features[:, 3]
        price = features @ draw.normal(0.2, 0.5, 4) + draw.normal(size=40)
        found = share_fit.solve_shares(features.T @ features, features.T @ price)
        loss = lambda x: ((features @ x - price) ** 2).sum()
        assert found.min() >= 0 and found.sum() <= 1 + 1e-9
        others = draw.dirichlet(np.full(5, 0.5), 2000)[:, :4]
        near = 0.99 * found + 0.01 * others
        assert min(map(loss, [*others, *near])) >= loss(found) - 1e-7


def test_no_shares_without_rows(spark, sf0001):
    empty = tables.listings(spark, sf0001).limit(0)
    found = share_fit.component_cost_share_fit(empty, tables.cost_shares(spark, sf0001)).collect()
    assert len(found) == 8 and all(r.learned_pct is None for r in found)


def test_specifications_of_odd_labels(spark):
    # Made-up labels; some hold a no-break space.
    labels = [
        ('15.6"', "IPS 1920 X\u00a01080", "C5 2.5 ghz", "8\u00a0gb", "128gb ssd +  1TB HDD", "2.1 KG"),
        ("15,6", "Full HD", "C5", "GB", "1.5 TB Hybrid", "light"),
        (None, "9" * 30 + "x1", "2GHz 3GHz", "16GB 8GB", "SSD", None),
        ("wide 14", None, None, None, "256GB\u00a0SSD, 32 GB Flash, 512GB SSD", "1kg"),
    ]
    rows = [(i, "A", "N", a, b, c, d, e, None, None, f, 5, 2020, 1, "f", None) for i, (a, b, c, d, e, f) in enumerate(labels)]
    found = specifications.listing_specifications(spark.createDataFrame(rows, listings_schema())).orderBy("listing_id").collect()
    assert [tuple(r)[2:] for r in found] == [
        (15.6, 1920, 1080, 2.5, 8.0, 1128.0, 128.0, 2.1),
        (15.0, None, None, None, None, 1500.0, 0.0, None),
        (None, None, 1, 2.0, 16.0, None, None, None),
        (14.0, None, None, None, None, 800.0, 768.0, 1.0),
    ]


def test_later_years_leave_earlier_backtests_alone(spark, sf001):
    catalog = tables.listings(spark, sf001)
    whole = revenue.revenue_forecast_backtest(catalog).where("year <= 2021")
    early = revenue.revenue_forecast_backtest(catalog.where("year <= 2021"))
    assert early.count() > 0 and sorted(whole.collect()) == sorted(early.collect())


def test_an_offer_depends_on_its_request_only(spark, sf0001):
    catalog, configs = tables.listings(spark, sf0001), tables.configurations(spark, sf0001)
    some = configs.where("config_id % 5 = 0")
    # A made-up request that nothing in the catalog comes close to.
    odd = spark.createDataFrame([(-1, None, None, *["none such"] * 6, None)], configs.schema)
    part = {tuple(r) for r in offers.closest_catalog_offers(some.union(odd), catalog).collect()}
    whole = {tuple(r) for r in offers.closest_catalog_offers(configs, catalog).collect()}
    assert part - whole == {(-1, 0, 0, None, None)} and len(part) == some.select("config_id").distinct().count() + 1


def test_only_whole_copies_of_files_are_reported(spark):
    # Made-up files: b and c repeat a, d lacks a line, e has another order, f another case.
    texts = {"a": ["h", "x", "y", "x"], "b": ["h", "x", "y", "x"], "c": ["h", "x", "y", "x"], "d": ["h", "x", "y"], "e": ["h", "y", "x", "x"], "f": ["H", "x", "y", "x"]}
    day = lambda name: dt.datetime(2025, 1, 1 + "cabdef".index(name))
    rows = [(name, n, line, day(name)) for name, own in texts.items() for n, line in enumerate(own, 1)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string, arrived_at timestamp").orderBy(F.rand(3))
    assert sorted(map(tuple, resent.resent_catalog_files(lines).collect())) == [("a", "c", 4), ("b", "c", 4)]
    assert resent.resent_catalog_files(lines.limit(0)).count() == 0


def test_few_unwanted_keys_pass_the_filter_before_a_join(spark):
    numbers = spark.range(20_000).select(F.struct("id").alias("key"))
    wanted = numbers.where("key.id % 100 = 7")
    kept = {r.key.id for r in codes.maybe_wanted(numbers, ["key"], wanted, ["key"]).collect()}
    assert set(range(7, 20_000, 100)) <= kept and len(kept) < 220

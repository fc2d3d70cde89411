"""Listing history, price index, investment chances, bundles and best value on cases worked out by hand or in numpy."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapis.functions.numeric import log_normal_cdf
from lapis.functions.schema import COMPONENTS, listings_schema
from lapis.operators import best_value, bundles, history, investment_chances, price_index
from lapis.operators.models import MODEL_FEATURES

from helpers import assert_same_rows, rows_of

# Made-up labels.
LABELS = ("14", "HD 100x10", "i5 2GHz", "8GB", "1TB HDD", "G", "OS")


def _listing(number=1, company="A", price=100, sales=1, day=1, file="f", year=2020, weight="2kg", labels=LABELS):
    return (number, company, "N", *labels, weight, price, year, sales, file, dt.datetime(2025, 1, day))


def _catalog(spark, rows):
    return spark.createDataFrame(rows, listings_schema())


def test_history_does_not_depend_on_the_order_of_batches(spark, sf0001):
    catalog = spark.read.parquet(os.path.join(sf0001, "listings.parquet"))
    expected = rows_of(history.valid_periods(catalog).toPandas())
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    assert history.listing_history(spark, root).count() == 0
    parts = [catalog.where(F.abs(F.hash("source_file", "listing_id")) % 3 == i) for i in (2, 0, 1, 0)]
    for part in parts:
        history.merge_history_batch(part, root)
    assert_same_rows(rows_of(history.listing_history(spark, root).toPandas()), expected)


def test_a_late_batch_splits_a_period(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"

    def periods():
        found = history.listing_history(spark, root).orderBy("valid_from").collect()
        return [(r.price, r.sales, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found]

    history.merge_history_batch(_catalog(spark, [_listing(day=1, sales=None), _listing(day=5, sales=None), _listing(day=9, price=90)]), root)
    assert periods() == [(100, None, 1, 9), (90, 1, 9, None)]
    # Of two files loaded at once the later name counts, and differing rows give the greatest values.
    late = [_listing(day=3, price=70, file="g"), _listing(day=3, price=60, sales=5, file="g"), _listing(day=3, price=99, file="f")]
    history.merge_history_batch(_catalog(spark, late), root)
    assert periods() == [(100, None, 1, 3), (70, 5, 3, 5), (100, None, 5, 9), (90, 1, 9, None)]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_price_index_is_the_least_squares_fit(spark, data_root, data):
    path = os.path.join(data_root, data, "listings.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {data} tables")
    catalog = spark.read.parquet(path)
    rows = catalog.where("price > 0").dropna(subset=list(COMPONENTS)).toPandas()
    columns = [np.ones(len(rows))]
    years = sorted(rows["year"].unique())
    columns += [(rows["year"] == y).to_numpy(float) for y in years[1:]]
    columns += [(rows[c] == v).to_numpy(float) for c in MODEL_FEATURES for v in sorted(rows[c].unique())[1:]]
    effects = np.linalg.lstsq(np.array(columns).T, np.log(rows["price"].to_numpy(float)), rcond=None)[0]
    found = {r.year: (r.listing_rows, r.price_index) for r in price_index.quality_adjusted_price_index(catalog).collect()}
    assert sorted(found) == years
    for year, effect in zip(years, [0.0, *effects[1:]]):
        assert found[year] == ((rows["year"] == year).sum(), pytest.approx(100 * math.exp(effect), rel=1e-6))


def test_price_index_of_few_rows(spark):
    index = lambda rows: sorted(map(tuple, price_index.quality_adjusted_price_index(_catalog(spark, rows)).collect()))
    assert index([]) == []
    assert index([_listing(), _listing(price=50), _listing(price=0)]) == [(2020, 2, 100.0)]
    assert index([_listing(), _listing(price=150, year=2022)]) == [(2020, 1, 100.0), (2022, 1, pytest.approx(150))]


def test_normal_chances_are_precise(spark):
    points = [-30.0, -9.0, -2.5, -0.1, 0.0, 0.3, 3.0, 8.0]
    found = spark.createDataFrame([(z,) for z in points], "z double").select("z", log_normal_cdf(F.col("z"))).collect()
    for z, chance in found:
        # Close to 1, the logarithm is the other tail.
        expected = math.log(math.erfc(-z / math.sqrt(2)) / 2) if z < 0 else math.log1p(-math.erfc(z / math.sqrt(2)) / 2)
        assert chance == pytest.approx(expected, rel=1e-8)


def _drawn_chances(stats: list[tuple[str, float, float]], draws: int = 400_000) -> dict[str, float]:
    names, means, deviations = zip(*sorted(stats))
    profits = np.random.default_rng(5).standard_normal((draws, len(names))) * deviations + means
    wins = np.bincount(profits.argmax(axis=1), minlength=len(names)) / draws
    return dict(zip(names, wins))


def test_investment_chances_match_many_draws(spark, sf001):
    catalog = spark.read.parquet(os.path.join(sf001, "listings.parquet"))
    rows = catalog.where("sales IS NOT NULL").toPandas()
    rows["revenue"] = (rows["price"] * rows["sales"]).astype(float)
    stats = []
    for company, own in rows.groupby("company"):
        latest = own.loc[own["year"] == own["year"].max(), "revenue"].sum()
        stats.append((company, own["revenue"].mean() - latest, own["revenue"].std(ddof=0)))
    found = {r.company: r for r in investment_chances.best_investment_chances(catalog).collect()}
    drawn = _drawn_chances(stats)
    assert found.keys() == drawn.keys()
    for company, expected, _ in stats:
        assert found[company].expected_profit == pytest.approx(expected)
        assert found[company].best_chance == pytest.approx(drawn[company], abs=0.004)


def test_investment_chances_with_sure_profits(spark):
    def chances(rows):
        return {r.company: r.best_chance for r in investment_chances.best_investment_chances(_catalog(spark, rows)).collect()}

    assert chances([]) == {}
    # Two companies always make a profit of 0; the first by name is the best.
    assert chances([_listing(company="B"), _listing(company="A"), _listing(company="C", sales=None)]) == {"A": 1.0, "B": 0.0}
    # C expects 0 - 100 +- 100, so it beats 0 only now and then.
    uneven = [_listing(company="C", price=200, year=2019), _listing(company="C", price=0, year=2019), _listing(company="C", price=200)]
    found = chances([_listing(company="A"), *uneven])
    mean, deviation = 400 / 3 - 200, math.sqrt(80000 / 9)
    assert found["C"] == pytest.approx(math.erfc(-mean / deviation / math.sqrt(2)) / 2, abs=0.001)
    assert found["A"] + found["C"] == pytest.approx(1, abs=0.001)


def test_best_value_in_small_blocks(spark, sf0001, monkeypatch):
    catalog = spark.read.parquet(os.path.join(sf0001, "listings.parquet"))
    whole = rows_of(best_value.best_value_laptops(catalog).toPandas())
    monkeypatch.setattr(best_value, "BLOCK_ROWS", max(1, len(whole) // 3))
    assert_same_rows(rows_of(best_value.best_value_laptops(catalog).toPandas()), whole)
    assert best_value.best_value_laptops(catalog.limit(0)).count() == 0


def test_bundles_of_an_empty_catalog(spark):
    assert bundles.component_bundles(_catalog(spark, [])).count() == 0

"""Data-quality checks, current listings and distributions against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import math
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from lapis import jobs
from lapis.functions.labels import fold_label
from lapis.functions.schema import LABEL_COLUMNS, listings_schema
from lapis.operators import current, distribution, quality

from helpers import assert_matches_sql, duckdb_views, rows_of


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_views(sf001)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.catalog_column_profile, quality.CATALOG_COLUMN_PROFILE_SQL),
        (jobs.repeated_listing_rows, quality.REPEATED_LISTING_ROWS_SQL),
        (jobs.price_quantiles_by_company, distribution.PRICE_QUANTILES_BY_COMPANY_SQL),
        (jobs.price_outliers, distribution.PRICE_OUTLIERS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_sql(job, sql, spark, sf001, con):
    assert_matches_sql(job(spark, sf001), con, sql, rel=1e-9)


def _fold(text: str) -> str:
    return re.sub(r"\s+", " ", text).strip().casefold()


def test_label_variants_brute_force(spark, sf001):
    got = jobs.label_variants(spark, sf001).toPandas()
    catalog = spark.read.parquet(f"{sf001}/listings.parquet").select(*LABEL_COLUMNS).toPandas()
    expected = set()
    for col in LABEL_COLUMNS:
        counts = catalog[col].dropna().value_counts()
        by_fold: dict[str, list[str]] = {}
        for label in counts.index:
            by_fold.setdefault(_fold(label), []).append(label)
        for folded, labels in by_fold.items():
            if len(labels) > 1:
                for label in labels:
                    expected.add((col, label, folded, int(counts[label])))
    assert set(rows_of(got)) == expected
    assert expected, "the tables hold case and space variants"


def test_label_folding_rules(spark):
    # Made-up labels: a no-break space, trailing space, other case, and lookalikes that are not variants.
    rows = [("Norvik",), ("norvik ",), ("NOR VIK",), ("Nor vik",), ("8GB",), ("8 GB",), ("14",), ("14.0",),
            ("ΣΑΣ",), ("σας",)]
    df = spark.createDataFrame(rows, "company string").select(
        "company", *[F.lit("x").alias(c) for c in LABEL_COLUMNS if c != "company"]
    )
    got = {(r.label, r.folded) for r in quality.label_variants(df).where("column_name = 'company'").collect()}
    assert got == {("norvik ", "norvik"), ("Norvik", "norvik"), ("NOR VIK", "nor vik"), ("Nor vik", "nor vik"),
                   ("ΣΑΣ", "σασ"), ("σας", "σασ")}


def test_every_character_folds_as_unicode_says(spark, tmp_path):
    # Read from a stored table, so that the optimizer cannot fold the labels beforehand.
    changed = [chr(i) for i in range(0x20, 0x110000) if not 0xD800 <= i < 0xE000 and (chr(i).casefold() != chr(i) or chr(i).lower() != chr(i))]
    path = str(tmp_path / "characters")
    spark.createDataFrame([(f"a{c}b",) for c in [*changed, "ß straße", "x"]], "label string").write.parquet(path)
    found = spark.read.parquet(path).select("label", fold_label(F.col("label")).alias("folded")).collect()
    assert len(found) > 1400 and all(r.folded == r.label.casefold() for r in found)


# Made-up deliveries of three listings, for the merge tests.
def _listing(lid, company, price, when, source):
    return (lid, company, "Notebook", "15.6", "1920x1080", "i5", "8GB", "256GB SSD", "G", "OS", "2kg",
            price, 2020, 3, source, when)


def test_current_listings_merge_any_order(spark):
    t = dt.datetime(2025, 1, 1)
    day = dt.timedelta(days=1)
    a = [_listing(1, "Acme", 100, t, "f1"), _listing(2, "Acme", 200, t, "f1"), _listing(2, "Acme", 200, t, "f1")]
    b = [_listing(1, "Acme", 110, t + day, "f2"), _listing(3, "Bolt", 300, t + day, "f2")]
    # A late batch: older deliveries that must not replace newer ones.
    c = [_listing(1, "Acme", 90, t - day, "f0"), _listing(3, "Bolt", 290, t, "f9")]
    batches = {"f1": a, "f2": b, "f0": c}
    expected = {1: 110, 2: 200, 3: 300}
    for order in (["f1", "f2", "f0"], ["f0", "f2", "f1"]):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for name in order:
            current.merge_batch(spark.createDataFrame(batches[name], listings_schema()), root)
        # Merging a batch again changes nothing.
        current.merge_batch(spark.createDataFrame(batches[order[0]], listings_schema()), root)
        got = {r.listing_id: r.price for r in current.current_listings(spark, root).collect()}
        assert got == expected


def test_current_listings_match_sql(spark, sf001, con):
    got = jobs.upsert_current_listings(spark, sf001)
    assert got.count() == got.select("listing_id").distinct().count()
    expected = con.execute(
        "SELECT listing_id, MAX(ingested_at) AS t FROM listings GROUP BY listing_id"
    ).df()
    assert len(expected) == got.count()
    assert_matches_sql(got, con, current.UPSERT_CURRENT_LISTINGS_SQL)


def test_approx_within_bounds(spark, sf001, con):
    med = {r.company: r for r in jobs.approx_median_sales_by_company(spark, sf001).collect()}
    sales = con.execute(
        "SELECT company, LIST(sales ORDER BY sales) FROM listings WHERE sales IS NOT NULL GROUP BY company"
    ).fetchall()
    assert len(med) == len(sales)
    for company, xs in sales:
        n = len(xs)
        lo, hi = math.floor(0.49 * (n - 1)), math.ceil(0.51 * (n - 1))
        assert med[company].listing_rows == n
        assert xs[lo] <= med[company].median_sales <= xs[hi]
    qs = {r.company: r for r in jobs.approx_price_quantiles_by_company(spark, sf001).collect()}
    prices = con.execute("SELECT company, LIST(price ORDER BY price) FROM listings GROUP BY company").fetchall()
    for company, xs in prices:
        n = len(xs)
        row = qs[company]
        assert row.listing_rows == n and row.p25 <= row.p50 <= row.p75
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            lo = max(0, math.floor((q - 0.01) * (n - 1)))
            hi = min(n - 1, math.ceil((q + 0.01) * (n - 1)))
            assert xs[lo] <= v <= xs[hi] and v in xs
    distinct = {r.company: r for r in jobs.approx_distinct_configurations(spark, sf001).collect()}
    exact = con.execute(
        "SELECT company, COUNT(*), COUNT(DISTINCT (inches, screen_resolution, cpu, ram, memory, gpu, os)) FROM listings GROUP BY company"
    ).fetchall()
    for company, rows, configs in exact:
        assert distinct[company].listing_rows == rows
        assert abs(distinct[company].configurations - configs) <= 0.05 * configs

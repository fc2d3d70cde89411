"""Hand-checked values on a ten-row catalog, and edge cases of the analyses."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapis.functions.numeric import round_cents, standard_normal_draw
from lapis.functions.schema import COMPONENTS, configurations_schema, listings_schema
from lapis.operators import pricing, revenue, sales

SHARES = {"inches": 15, "screen_resolution": 10, "cpu": 20, "ram": 10, "memory": 10, "gpu": 15, "os": 5, "overhead": 15}

# Made-up catalog: odd, even and single-row companies, a duplicate row, tied
# models, different latest years, and profits that rank differently as text.
GOLDEN = [
    ("Acme", "Notebook", "15.6", "1920x1080", "i5", "8GB", "256GB SSD", "Onboard", "Windows", "2.1kg", 500, 2020, 30),
    ("Acme", "Notebook", "15.6", "1920x1080", "i7", "16GB", "512GB SSD", "Discrete", "Windows", "2.2kg", 801, 2020, 20),
    ("Acme", "Ultrabook", "13.3", "2560x1600", "i7", "16GB", "512GB SSD", "Onboard", "Linux", "1.2kg", 1200, 2021, 3),
    ("Bolt", "Gaming", "17.3", "1920x1080", "i7", "16GB", "1TB HDD", "Discrete", "Windows", "3.0kg", 2000, 2019, 25),
    ("Bolt", "Gaming", "17.3", "1920x1080", "i7", "16GB", "1TB HDD", "Discrete", "Windows", "3.0kg", 2000, 2019, 25),
    ("Bolt", "Notebook", "15.6", "1366x768", "i5", "8GB", "1TB HDD", "Onboard", "Linux", "2.0kg", 400, 2019, 10),
    ("Bolt", "Notebook", "15.6", "1366x768", "i5", "8GB", "256GB SSD", "Onboard", "Linux", "2.0kg", 451, 2022, 4),
    ("Cove", "Ultrabook", "13.3", "2560x1600", "i5", "8GB", "256GB SSD", "Onboard", "macOS", "1.3kg", 1500, 2021, 7),
    ("Dune", "Notebook", "14.0", "1920x1080", "i5", "8GB", "256GB SSD", "Onboard", "Windows", "1.6kg", 600, 2022, 5),
    ("Dune", "Gaming", "15.6", "1920x1080", "i7", "16GB", "512GB SSD", "Discrete", "Windows", "2.5kg", 1400, 2022, 5),
]
T0 = dt.datetime(2025, 1, 1)


def _catalog(spark, rows=GOLDEN):
    data = [(i + 1,) + r + ("golden.csv", T0) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, listings_schema())


@pytest.fixture(scope="module")
def golden(spark):
    return _catalog(spark)


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_model_sales(golden):
    got = [tuple(r) for r in sales.model_sales_ranking(golden).collect()]
    assert got == [
        ("Acme", "Notebook", 50), ("Bolt", "Gaming", 50), ("Bolt", "Notebook", 14),
        ("Cove", "Ultrabook", 7), ("Dune", "Gaming", 5), ("Dune", "Notebook", 5), ("Acme", "Ultrabook", 3),
    ]
    top = sorted(tuple(r) for r in sales.top_model_per_company(golden).collect())
    assert top == [("Acme", "Notebook", 50), ("Bolt", "Gaming", 50), ("Cove", "Ultrabook", 7),
                   ("Dune", "Gaming", 5), ("Dune", "Notebook", 5)]


def test_sales_stats(golden):
    got = {r.company: (r.mean_sales, r.median_sales, round(r.std_sales, 2)) for r in sales.company_sales_stats(golden).collect()}
    assert got == {"Acme": (17, 20.0, 11.15), "Bolt": (16, 17.5, 9.25), "Cove": (7, 7.0, 0.0), "Dune": (5, 5.0, 0.0)}


def test_prices(golden):
    got = {(r.company, r.screen_resolution): r.avg_price for r in sales.avg_price_by_resolution(golden).collect()}
    assert got == {("Acme", "1920x1080"): 650, ("Acme", "2560x1600"): 1200, ("Bolt", "1366x768"): 425,
                   ("Bolt", "1920x1080"): 2000, ("Cove", "2560x1600"): 1500, ("Dune", "1920x1080"): 1000}
    ranges = [tuple(r) for r in sales.price_range_by_year(golden).collect()]
    assert ranges == [("Dune", 2022, 1400, 600), ("Cove", 2021, 1500, 1500), ("Bolt", 2022, 451, 451),
                      ("Bolt", 2019, 2000, 400), ("Acme", 2021, 1200, 1200), ("Acme", 2020, 801, 500)]


def test_revenue_stats_and_draws(spark, golden):
    stats = {r.company: (r.mean_revenue, round(r.std_revenue, 2)) for r in revenue.company_revenue_stats(golden).collect()}
    assert stats == {"Acme": (11540.0, 5629.85), "Bolt": (26451.0, 23561.80), "Cove": (10500.0, 0.0), "Dune": (5000.0, 2000.0)}
    keys = ["42:", "42:Acme", "42:Bolt", "42:Cove", "42:Dune"]
    draws = spark.createDataFrame([(k,) for k in keys], "k string").select("k", standard_normal_draw(F.col("k")).alias("z"))
    got = {r.k: round(r.z, 6) for r in draws.collect()}
    assert got == {"42:": 0.306128, "42:Acme": 0.711029, "42:Bolt": 0.803894, "42:Cove": 0.439693, "42:Dune": 0.406719}
    f = {r.company: (r.forecast_jitter, r.forecast_scaled) for r in revenue.revenue_forecast(golden).collect()}
    assert f == {"Acme": (11540.15, 15542.99), "Bolt": (26451.15, 45392.19), "Cove": (10500.15, 10500.0), "Dune": (5000.15, 5813.44)}


def test_yearly_and_latest(golden):
    got = [tuple(r) for r in revenue.yearly_revenue(golden).collect()]
    assert got == [("Dune", 2022, 10000), ("Cove", 2021, 10500), ("Bolt", 2022, 1804), ("Bolt", 2019, 104000),
                   ("Acme", 2021, 3600), ("Acme", 2020, 31020)]
    latest = {r.company: (r.latest_year, r.latest_revenue) for r in revenue.latest_year_revenue(golden).collect()}
    assert latest == {"Acme": (2021, 3600), "Bolt": (2022, 1804), "Cove": (2021, 10500), "Dune": (2022, 10000)}


def test_investment(golden):
    zero = [tuple(r) for r in revenue.investment_ranking(golden, z=0.0).collect()]
    assert zero == [("Bolt", 24647.0), ("Acme", 7940.0), ("Cove", 0.0), ("Dune", -5000.0)]
    seeded = {r.company: r.profit for r in revenue.investment_ranking(golden).collect()}
    assert seeded == {"Acme": 11942.99, "Bolt": 43588.19, "Cove": 0.0, "Dune": -4186.56}
    assert [tuple(r) for r in revenue.best_investment(golden, z=0.0).collect()] == [("Bolt", 24647.0)]
    assert revenue.best_investment(golden, z=0.0, order="text").first().company == "Acme"


def test_os_revenue(golden):
    got = {r.os: r.revenue for r in revenue.os_revenue(golden, SHARES).collect()}
    assert got == {"Linux": 581.12, "Windows": 6692.58, "macOS": 525.0}


def test_cost_model(spark, golden):
    costs = {(r.component, r.value): r.cost for r in pricing.component_costs(golden, SHARES).collect()}
    expected = {
        ("inches", "17.3"): 300, ("inches", "15.6"): 106.56, ("inches", "14.0"): 90, ("inches", "13.3"): 202.5,
        ("screen_resolution", "2560x1600"): 135, ("screen_resolution", "1920x1080"): 121.6833,
        ("screen_resolution", "1366x768"): 42.55, ("cpu", "i7"): 296.04, ("cpu", "i5"): 138.04,
        ("ram", "8GB"): 69.02, ("ram", "16GB"): 148.02, ("memory", "512GB SSD"): 113.3667,
        ("memory", "256GB SSD"): 76.275, ("memory", "1TB HDD"): 146.6667, ("gpu", "Onboard"): 116.275,
        ("gpu", "Discrete"): 232.5375, ("os", "macOS"): 75, ("os", "Windows"): 60.8417, ("os", "Linux"): 34.1833,
    }
    assert set(costs) == set(expected)
    for k, v in expected.items():
        assert costs[k] == pytest.approx(v, abs=5e-5), k
    assert pricing.overhead_cost(golden, SHARES).first().overhead == pytest.approx(162.78)
    options = [tuple(r) for r in pricing.component_options(golden).where("component = 'ram'").orderBy("position").collect()]
    assert options == [("ram", 1, "8GB"), ("ram", 2, "16GB")]
    configs = spark.createDataFrame(
        [
            (1, T0, None) + GOLDEN[0][2:9],
            (2, T0, None) + GOLDEN[7][2:9],
            # An unseen gpu label keeps its row with a null estimate.
            (3, T0, None) + GOLDEN[0][2:7] + ("Unheard GPU",) + GOLDEN[0][8:9],
            (3, T0, None) + GOLDEN[0][2:7] + ("Unheard GPU",) + GOLDEN[0][8:9],
        ],
        configurations_schema(),
    )
    priced = {r.config_id: r.estimated_price for r in pricing.estimate_config_prices(configs, golden, SHARES).collect()}
    assert priced[1] == pytest.approx(851.475)
    assert priced[2] == pytest.approx(974.89)
    assert priced[3] is None and len(priced) == 3
    missing = {r.config_id: (list(r.missing), r.missing_count) for r in pricing.unpriceable_configurations(configs, golden).collect()}
    assert missing == {3: (["gpu"], 1)}


def test_allocation_adds_up(golden):
    alloc = pricing.price_allocation(golden, SHARES)
    total = sum(F.col(f"{c}_cost") for c in COMPONENTS + ("overhead",))
    assert alloc.where(F.abs(total - F.col("price")) > 1e-9).count() == 0
    assert alloc.count() == len(GOLDEN)


def test_mean_estimate_equals_mean_price(golden):
    est = pricing.estimate_catalog_configurations(golden, SHARES)
    weighted = est.agg(F.sum(F.col("estimated_price") * F.col("listing_rows")) / F.sum("listing_rows")).first()[0]
    mean_price = golden.agg(F.avg("price")).first()[0]
    assert weighted == pytest.approx(mean_price)


def test_edge_cases(spark):
    big = _catalog(spark, [GOLDEN[0][:10] + (100000, 2020, 30000)])
    assert revenue.yearly_revenue(big).first().revenue == 3_000_000_000
    # Two companies tied on profit: the first by name wins.
    tied = _catalog(spark, [("Zed",) + GOLDEN[0][1:], ("Abe",) + GOLDEN[0][1:]])
    assert revenue.best_investment(tied, z=0.0).first().company == "Abe"
    # Screen sizes 14 and 14.0 are two labels.
    sizes = _catalog(spark, [GOLDEN[8][:2] + ("14",) + GOLDEN[8][3:], GOLDEN[8]])
    assert pricing.component_costs(sizes, SHARES).where("component = 'inches'").count() == 2
    # An empty catalog gives no rows, and a null overhead.
    empty = _catalog(spark, [])
    assert revenue.best_investment(empty).count() == 0
    assert pricing.overhead_cost(empty, SHARES).first().overhead is None
    assert sales.model_sales_ranking(empty).count() == 0


def test_results_do_not_depend_on_partitioning(golden):
    one = sorted(tuple(r) for r in revenue.investment_ranking(golden.coalesce(1)).collect())
    many = sorted(tuple(r) for r in revenue.investment_ranking(golden.repartition(7)).collect())
    assert one == many


def test_draws_are_standard_normal(spark):
    draws = spark.range(200_000).select(standard_normal_draw(F.concat(F.lit("7:"), F.col("id").cast("string"))).alias("z"))
    mean, std = draws.agg(F.avg("z"), F.stddev_pop("z")).first()
    assert abs(mean) < 0.01 and abs(std - 1) < 0.01


def test_round_cents_half_up(spark):
    got = spark.createDataFrame([(0.125,), (-0.125,), (2.675,)], "x double").select(round_cents(F.col("x")).alias("r"))
    assert [r.r for r in got.collect()] == [0.13, -0.12, 2.68]

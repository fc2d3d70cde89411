"""Learned models: least-squares laws, and held-out accuracy against the cost model."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from lapis import jobs
from lapis.functions.schema import COMPONENTS
from lapis.operators import models
from lapis.sources import tables


def test_additive_fit_residuals_vanish_per_label(spark, sf001):
    catalog = tables.listings(spark, sf001)
    fitted = models.additive_price_fit(catalog)
    complete = catalog.where(" AND ".join(f"{c} IS NOT NULL" for c in COMPONENTS))
    rows = complete.join(fitted, on=list(COMPONENTS)).withColumn("r", F.col("price") - F.col("fitted_price"))
    scale = complete.agg(F.avg("price")).first()[0]
    assert abs(rows.agg(F.sum("r")).first()[0]) < 1e-6 * scale * complete.count()
    for c in COMPONENTS:
        worst = rows.groupBy(c).agg(F.sum("r").alias("s")).agg(F.max(F.abs("s"))).first()[0]
        assert worst < 1e-6 * scale * complete.count(), c
    assert fitted.agg(F.sum("listing_rows")).first()[0] == complete.count()


def test_additive_fit_matches_dense_least_squares(spark):
    # Small made-up catalog with an exactly additive price and one collinear pair.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        labels = [f"{c}{rng.integers(0, 3)}" for c in COMPONENTS]
        price = 1000 + sum(int(l[-1]) * (k + 1) * 10 for k, l in enumerate(labels)) + int(rng.integers(-5, 6))
        rows.append(tuple(labels) + (price,))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COMPONENTS) + ", price long")
    fitted = {tuple(r[c] for c in COMPONENTS): r.fitted_price for r in models.additive_price_fit(df).collect()}
    # Dense OLS with numpy over the same rows.
    cats = {c: sorted({r[k] for r in rows}) for k, c in enumerate(COMPONENTS)}
    X = np.array([[1.0] + [1.0 if r[k] == v else 0.0 for k, c in enumerate(COMPONENTS) for v in cats[c]] for r in rows])
    y = np.array([r[-1] for r in rows], dtype=float)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    for r, xi in zip(rows, X):
        assert math.isclose(fitted[r[:-1]], float(xi @ beta), rel_tol=1e-7)


def test_learned_model_beats_cost_model_on_held_out_year(spark, sf001):
    catalog = tables.listings(spark, sf001)
    result = models.holdout_errors(catalog, tables.load_shares(spark, sf001)).first()
    assert result.scored_rows > 100
    assert result.model_mape < result.cost_model_mape


def test_learned_model_prices_every_request(spark, sf001):
    out = jobs.learned_price_model(spark, sf001)
    configs = tables.configurations(spark, sf001)
    assert out.count() == configs.select("config_id").distinct().count()
    bad = out.where(F.col("predicted_price").isNull() | (F.col("predicted_price") <= 0) | F.isnan("predicted_price"))
    assert bad.count() == 0


def test_log_price_model_matches_dense_least_squares(spark):
    # Small made-up catalog whose log price is additive in brand, type and labels,
    # with repeated rows, a null label and a non-positive price (ignored).
    rng = np.random.default_rng(11)
    features = models.MODEL_FEATURES
    rows = []
    for i in range(300):
        labels = [f"{c}{rng.integers(0, 3)}" for c in features]
        log_price = 7.0 + sum(int(l[-1]) * 0.05 * (k + 1) for k, l in enumerate(labels)) + rng.normal(0, 0.01)
        rows.append(tuple(labels) + (int(round(math.exp(log_price))),))
    rows += rows[:20]
    rows.append(tuple([None] + [f"{c}0" for c in features[1:]]) + (1500,))
    rows.append(tuple(f"{c}1" for c in features) + (0,))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in features) + ", price long")
    model = models.fit_price_model(df, reg_param=0.0)
    got = [r.predicted_price for r in model.predict(df).collect()]
    # Dense OLS with numpy on log price; a null label has no effect of its own.
    used = [r for r in rows if r[-1] > 0]
    cats = {c: sorted({r[k] for r in used if r[k] is not None}) for k, c in enumerate(features)}

    def design(r):
        return [1.0] + [1.0 if r[k] == v else 0.0 for k, c in enumerate(features) for v in cats[c]]

    X = np.array([design(r) for r in used])
    y = np.log(np.array([r[-1] for r in used], dtype=float))
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    for r, p in zip(rows, got):
        assert math.isclose(p, math.exp(float(np.array(design(r)) @ beta)), rel_tol=1e-6)

"""Learned price models: a joint least-squares fit and a log-price regression.

Both fit Spark ML linear regressions on one-hot encoded labels.  Up to 4096
one-hot features the normal-equation solver sums the Gram matrix on the
executors in one pass and solves it once, exactly; beyond that (a vocabulary
that has outgrown a dense Gram matrix) Spark's ``auto`` solver switches to
L-BFGS instead of failing.

The additive fit reports one fitted price per distinct configuration, so it
groups the rows by configuration first and fits the weighted group means (the
same solution as least squares on the rows).  The log-price model fits the rows
themselves: combinations of brand, type and seven labels are nearly as many as
the rows, so grouping them would shuffle and store a copy of the catalog to save
nothing.  Its two passes (label indexing, then the Gram matrix) scan only the
nine label columns and the price, and each task sends only its partial Gram
matrix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapis.functions.schema import COMPONENTS
from lapis.functions.small import materialize
from lapis.operators.pricing import estimate_price, fit_cost_model

# Features of the learned model: brand, model type and the seven labels.
MODEL_FEATURES: tuple[str, ...] = ("company", "type_name") + COMPONENTS


def _encoder(features: tuple[str, ...]) -> list:
    idx = [f"_{c}_idx" for c in features]
    vec = [f"_{c}_vec" for c in features]
    return [
        StringIndexer(inputCols=list(features), outputCols=idx, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        # The last category of each column, which holds null and unseen labels,
        # is dropped: such labels contribute no effect of their own.
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True, handleInvalid="keep"),
        VectorAssembler(inputCols=vec, outputCol="_features"),
    ]


def _complete(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    return df.where(F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 0)


def converged(fitted: PipelineModel) -> PipelineModel:
    """The fitted pipeline; an error if its regression used up its iterations."""
    regression = fitted.stages[-1]
    if regression.summary.totalIterations >= regression.getMaxIter():
        raise RuntimeError(f"the regression did not converge in {regression.getMaxIter()} iterations")
    return fitted


def additive_price_fit(catalog: DataFrame) -> DataFrame:
    """Least-squares component effects on price, fitted jointly.

    Model: price = m + the effect of each of the seven labels, over rows with
    all seven labels non-null.  Returns the fitted price of every distinct
    configuration; the fitted values are unique even though effects are not.
    """
    rows = _complete(catalog, COMPONENTS)
    configs = rows.groupBy(*COMPONENTS).agg(
        F.count(F.lit(1)).alias("listing_rows"),
        (F.sum("price").cast("double") / F.count(F.lit(1))).alias("_mean_price"),
    )
    regression = LinearRegression(
        featuresCol="_features", labelCol="_mean_price", weightCol="_w",
        predictionCol="fitted_price", regParam=0.0, fitIntercept=True,
        standardization=False, solver="auto", maxIter=1000, tol=1e-12,
    )
    # The solver passes over its input several times; the groups are computed once.
    weighted = materialize(configs.withColumn("_w", F.col("listing_rows").cast("double"))).df
    model = converged(Pipeline(stages=_encoder(COMPONENTS) + [regression]).fit(weighted))
    return model.transform(weighted).select(*COMPONENTS, "listing_rows", "fitted_price")


@dataclass(frozen=True)
class PriceModel:
    """A fitted log-price regression over brand, type and the seven labels."""

    pipeline: PipelineModel

    def predict(self, rows: DataFrame) -> DataFrame:
        """Adds ``predicted_price``: positive and finite for every row."""
        missing = [c for c in MODEL_FEATURES if c not in rows.columns]
        prepared = rows.select("*", *[F.lit(None).cast("string").alias(c) for c in missing])
        scored = self.pipeline.transform(prepared)
        return scored.withColumn("predicted_price", F.exp(F.col("_log_prediction"))).drop(
            *[c for c in scored.columns if c.startswith("_")], *missing
        )


def fit_price_model(training: DataFrame, reg_param: float = 1e-4) -> PriceModel:
    """Fit log(price) on one-hot brand, type and labels; rows with price <= 0 are ignored."""
    rows = training.where(F.col("price") > 0).select(
        *MODEL_FEATURES, F.log(F.col("price").cast("double")).alias("_log_price")
    )
    regression = LinearRegression(
        featuresCol="_features", labelCol="_log_price",
        predictionCol="_log_prediction", regParam=reg_param, elasticNetParam=0.0,
        fitIntercept=True, standardization=False, solver="auto", maxIter=1000,
    )
    return PriceModel(converged(Pipeline(stages=_encoder(MODEL_FEATURES) + [regression]).fit(rows)))


def _abs_pct_error(estimate):
    return F.abs(estimate - F.col("price")) / F.col("price")


def holdout_errors(catalog: DataFrame, shares: dict[str, int]) -> DataFrame:
    """Held-out comparison of the learned model with the cost model.

    Both are trained on rows before the latest model year and scored on that
    year's rows whose seven labels the cost model knows.  One row:
    ``scored_rows, model_mape, cost_model_mape``.
    """
    latest = F.lit(catalog.agg(F.max("year")).first()[0])
    train = catalog.where(F.col("year") < latest)
    test = catalog.where((F.col("year") == latest) & (F.col("price") > 0))
    cost_model = fit_cost_model(train, shares)
    scored = estimate_price(test.select("company", "type_name", "price", *COMPONENTS), cost_model)
    scored = scored.where(F.col("estimated_price").isNotNull())
    both = fit_price_model(train).predict(scored)
    return both.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg(_abs_pct_error(F.col("predicted_price"))).alias("model_mape"),
        F.avg(_abs_pct_error(F.col("estimated_price"))).alias("cost_model_mape"),
    )


def learned_price_model(configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Predict a price for every distinct request with a model fitted on the catalog.

    The request's brand stands in for the company and its model type is
    unknown; null and unseen labels fall back to the baseline effect.
    """
    model = fit_price_model(catalog)
    requests = configs.dropDuplicates(["config_id"]).select(
        "config_id", F.col("brand").alias("company"), *COMPONENTS
    )
    return model.predict(requests).select("config_id", "predicted_price")

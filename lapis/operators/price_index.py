"""Price movement over the model years at equal brand, type and specification."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapis.operators.models import MODEL_FEATURES, converged


def quality_adjusted_price_index(catalog: DataFrame) -> DataFrame:
    """Per model year, its rows and its price level; the earliest year has 100.

    The logarithm of the price is fitted by least squares as a constant plus one effect each
    for company, type, the seven labels and the year, over rows with a positive price and all
    labels.  Every column leaves out its first value, so that the effects are determined and
    the year's are relative to the earliest.  The executors sum the matrix of the fit in one pass.
    """
    features = ("year", *MODEL_FEATURES)
    rows = catalog.where(F.col("price") > 0).dropna(subset=list(features)).select(
        F.log(F.col("price").cast("double")).alias("log_price"), F.col("year").cast("string").alias("year"), *MODEL_FEATURES
    )
    years = {r["year"]: r["n"] for r in rows.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
    # A column with a single value has no effect to tell from the constant.
    several = rows.agg(*[(F.min(c) != F.max(c)).alias(c) for c in features]).first()
    varied = [c for c in features if several[c]]
    effects = [0.0] * len(years)
    if several["year"]:
        indexes, vectors = [f"{c}_index" for c in varied], [f"{c}_vector" for c in varied]
        fitted = converged(Pipeline(stages=[
            StringIndexer(inputCols=varied, outputCols=indexes, stringOrderType="alphabetDesc"),
            OneHotEncoder(inputCols=indexes, outputCols=vectors, dropLast=True),
            VectorAssembler(inputCols=vectors, outputCol="features"),
            LinearRegression(labelCol="log_price", regParam=0.0, solver="auto", maxIter=10_000, tol=1e-14),
        ]).fit(rows))
        effects = [*fitted.stages[-1].coefficients.toArray()[: len(years) - 1].tolist(), 0.0]
    found = [(int(y), years[y], e) for y, e in zip(sorted(years, reverse=True), effects)]
    table = catalog.sparkSession.createDataFrame(found, "year int, listing_rows bigint, effect double")
    return table.select("year", "listing_rows", (F.lit(100.0) * F.exp("effect")).alias("price_index"))

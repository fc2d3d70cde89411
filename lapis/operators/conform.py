"""The clean catalog: one row per listing and one spelling per label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapis.functions.schema import LABEL_COLUMNS
from lapis.functions.small import materialize
from lapis.operators.quality import label_counts


def standard_spellings(catalog: DataFrame) -> DataFrame:
    """Rows (column_name, label, standard) for every label that is not its column's standard.

    Of the labels that fold alike, the one on the most rows is the standard; ties go to
    the first in code-point order.
    """
    counts = materialize(label_counts(catalog)).df
    votes = F.struct((-F.col("listing_rows")).alias("fewer"), F.col("label").alias("standard"))
    elected = counts.groupBy("column_name", "folded").agg(F.min(votes).alias("vote"))
    return counts.join(elected, ["column_name", "folded"]).select("column_name", "label", F.col("vote.standard")).where("label != standard")


def with_standard_labels(catalog: DataFrame) -> DataFrame:
    """The catalog with every label in its column's standard spelling."""
    spellings = materialize(standard_spellings(catalog))
    out = catalog
    for c in LABEL_COLUMNS:
        own = spellings.df.where(F.col("column_name") == c).select(F.col("label").alias(c), F.col("standard").alias(f"_{c}"))
        out = out.join(F.broadcast(own) if spellings.broadcastable else own, c, "left")
    return out.select([F.coalesce(f"_{c}", c).alias(c) if c in LABEL_COLUMNS else F.col(c) for c in catalog.columns])


def latest_deliveries(catalog: DataFrame) -> DataFrame:
    """One row per listing_id: the one loaded last, then the one of the last source file.

    If rows still tie, each column takes the greatest of their values.  Earlier deliveries
    are dropped within each task before the one shuffle, which also serves the grouping.
    """
    order = Window.partitionBy("listing_id").orderBy(F.desc("ingested_at"), F.desc("source_file"))
    last = catalog.withColumn("_rank", F.rank().over(order)).where("_rank = 1")
    return last.groupBy("listing_id").agg(*[F.max(c).alias(c) for c in catalog.columns if c != "listing_id"]).select(catalog.columns)


def conformed_catalog(catalog: DataFrame) -> DataFrame:
    """One row per listing with standard labels."""
    return latest_deliveries(with_standard_labels(catalog))

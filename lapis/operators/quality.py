"""Data-quality checks of the catalog: column profile, label variants, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis.functions.labels import fold_label
from lapis.functions.schema import LABEL_COLUMNS


def _as_text(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.TimestampType):
        # Microseconds since the epoch keep distinct instants distinct in any zone.
        col = F.unix_micros(col)
    return col.cast("string")


def catalog_column_profile(catalog: DataFrame) -> DataFrame:
    """Non-null and null counts and distinct non-null values of every column.

    One unpivot turns each row into (column, value) pairs; a first aggregation
    by (column, value), partial on the map side, leaves one row per distinct
    value, and a second one per column counts them.
    """
    names = catalog.columns
    pairs = catalog.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("column_name"), _as_text(catalog, n).alias("value"))
                    for n in names
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_rows"))
    profile = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("_rows"))), F.lit(0).cast("long")).alias("non_null"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_rows"))), F.lit(0).cast("long")).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    return profile


CATALOG_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS non_null, COUNT(*) - COUNT({c}) AS nulls, COUNT(DISTINCT {c}) AS distinct_values FROM listings"
    for c in (
        "listing_id", "company", "type_name", "inches", "screen_resolution", "cpu", "ram", "memory",
        "gpu", "os", "weight", "price", "year", "sales", "source_file", "ingested_at",
    )
)


def label_counts(catalog: DataFrame) -> DataFrame:
    """Rows (column_name, label, listing_rows, folded) for every distinct non-null label."""
    pairs = catalog.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in LABEL_COLUMNS])
        ).alias("p")
    ).select("p.column_name", "p.label")
    return (
        pairs.where(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.count(F.lit(1)).alias("listing_rows"))
        .withColumn("folded", fold_label(F.col("label")))
    )


def label_variants(catalog: DataFrame) -> DataFrame:
    """Labels that differ from another label of the same column only in case or spaces.

    Works on distinct labels: rows are counted per exact label first, so the
    window that finds variants runs over the label vocabulary, not the rows.
    """
    spellings = F.count(F.lit(1)).over(Window.partitionBy("column_name", "folded"))
    return (
        label_counts(catalog).withColumn("_spellings", spellings)
        .where(F.col("_spellings") > 1)
        .select("column_name", "label", "folded", "listing_rows")
    )


def repeated_listing_rows(catalog: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in all columns, with their copies.

    Copies are combined within each task before the one shuffle on all columns.
    """
    return catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


REPEATED_LISTING_ROWS_SQL = """
SELECT listing_id, company, type_name, inches, screen_resolution, cpu, ram, memory, gpu, os, weight,
       price, year, sales, source_file, ingested_at, COUNT(*) AS copies
FROM listings GROUP BY ALL HAVING COUNT(*) > 1
"""

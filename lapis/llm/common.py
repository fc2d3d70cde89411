"""Shared pieces: intermediate tables, size-checked lookups and word rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapis.sources.tables import work_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# A lookup table is broadcast only up to this many rows of at most
# ``LOOKUP_ROW_BYTES`` bytes each; larger ones are joined with a shuffle.
LOOKUP_ROWS = 100_000
LOOKUP_ROW_BYTES = 400


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage, so a lost executor costs a reread instead of a recomputation,
    and results that depend on sampling or on task layout stay fixed.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(df: DataFrame, name: str) -> DataFrame:
    """Store a derived table and mark it for broadcast if it is proven small."""
    table = stored(df, name)
    widths = [F.length(F.col(c).cast("string")) for c, kind in table.dtypes if kind == "string"]
    width = sum((F.coalesce(w, F.lit(0)) for w in widths), F.lit(0))
    size = table.agg(F.count("*").alias("n"), F.max(width).alias("w")).first()
    small = size["n"] <= LOOKUP_ROWS and (size["w"] or 0) <= LOOKUP_ROW_BYTES
    return F.broadcast(table) if small else table


def word_count(text: Column) -> Column:
    """Number of words in a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def documents(spark, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")

"""Landed catalog files that were sent again under another name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapis.functions.small import materialize


def file_digests(lines: DataFrame) -> DataFrame:
    """Rows (source_file, total_lines, landed_at, digest), one per file.

    The digest combines the hashes of numbered lines by exclusive or, so it does not depend
    on the order in which Spark reads them, and each task combines its lines beforehand.
    """
    hashed = [F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line")) for seed in (0, 1)]
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_lines"), F.min("arrived_at").alias("landed_at"), hashed[0].alias("_a"), hashed[1].alias("_b")
    ).select("source_file", "total_lines", "landed_at", F.struct("total_lines", "_a", "_b").alias("digest"))


def resent_catalog_files(lines: DataFrame) -> DataFrame:
    """Rows (source_file, original_file, total_lines) for every file that repeats an earlier one.

    Files with equal digests are compared line by line with the one that landed first, so
    only files that are really the same are reported.
    """
    files = materialize(file_digests(lines)).df
    first = files.groupBy("digest").agg(F.min(F.struct("landed_at", "source_file")).alias("first"), F.count(F.lit(1)).alias("n"))
    copies = materialize(
        files.join(first.where("n > 1"), "digest")
        .select("source_file", F.col("first.source_file").alias("original_file"), "total_lines")
        .where("source_file != original_file")
    )
    side = lambda df: F.broadcast(df) if copies.broadcastable else df
    again = lines.join(side(copies.df), "source_file").select("source_file", "original_file", "total_lines", "line_no", "line")
    originals = lines.join(side(copies.df.select(F.col("original_file").alias("source_file")).distinct()), "source_file").select(
        F.col("source_file").alias("original_file"), "line_no", "line"
    )
    return (
        again.join(originals, ["original_file", "line_no", "line"])
        .groupBy("source_file", "original_file", "total_lines").agg(F.count(F.lit(1)).alias("_same"))
        .where("_same = total_lines").select("source_file", "original_file", "total_lines")
    )


RESENT_CATALOG_FILES_SQL = """
WITH f AS (SELECT source_file, MIN(arrived_at) AS landed_at, COUNT(*) AS total_lines, LIST((line_no, line) ORDER BY line_no, line) AS content
           FROM listing_lines GROUP BY source_file),
     o AS (SELECT *, FIRST_VALUE(source_file) OVER (PARTITION BY content ORDER BY landed_at, source_file) AS original_file FROM f)
SELECT source_file, original_file, total_lines FROM o WHERE source_file <> original_file
"""

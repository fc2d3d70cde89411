"""Remove boilerplate lines that many sites share.

A line is boilerplate when it stands on at least ``min_sites`` distinct sites.  Sites are
counted per line hash with HyperLogLog sketches, which merge by aggregation; lines whose
estimate lies near the threshold get an exact distinct count.  The document with the
smallest key keeps its copy, so no line disappears from the corpus.

Lines are compared without the white space around them; lines without a word are never
removed.  A null site counts as the empty one, null texts stay null, and rows that repeat
a key are treated alike.  Rows without a key keep all lines; number the rows to treat every
one by itself.  Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapis.llm.common import stored

MIN_SITES = 10

# Sketches of 2^12 registers err by 1.6%; estimates within five times that, or within
# one site, are settled by counting.
SKETCH_BITS = 12
NEAR = 0.08

_TRIM = " \t\n\r\x0b\x0c"


def _hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_TRIM)))


def boilerplate(documents: DataFrame, key: str, site: str, min_sites: int) -> DataFrame:
    """Rows (line, first_key): hashes of boilerplate lines and the document that keeps them."""
    lines = documents.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.explode(F.split("text", "\n")).alias("line"),
    ).where(F.length(F.btrim("line", F.lit(_TRIM))) > 0)
    on_site = stored(
        lines.groupBy(_hash(F.col("line")).alias("line"), "site").agg(F.min("key").alias("first_key")), "line-sites"
    )
    # A line on one site only needs no sketch.
    shared = on_site.groupBy("line").agg(F.min("site").alias("a"), F.max("site").alias("b")).where("a < b").select("line")
    sketched = on_site.join(shared, "line").groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("first_key").alias("first_key")
    )
    slack = max(1.0, NEAR * min_sites)
    likely = stored(sketched.where(F.col("sites") >= min_sites - slack), "line-estimates")
    near = likely.where(F.col("sites") <= min_sites + slack)
    counted = on_site.join(near.select("line"), "line").groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites)
    sure = likely.where(F.col("sites") > min_sites + slack)
    return sure.select("line", "first_key").union(near.join(counted, "line").select("line", "first_key"))


def remove_boilerplate(
    documents: DataFrame, key: str = "doc_id", site: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Rows (key, row, text, n_lines, n_removed): each document, whole in ``row``, and its text without boilerplate."""
    common = stored(boilerplate(documents, key, site, min_sites), "line-boilerplate")
    lines = documents.select(F.col(key).alias("key"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    hits = (
        lines.select("key", _hash(F.col("line")).alias("line")).join(common, "line")
        .where(F.col("key") > F.col("first_key"))
        .groupBy("key").agg(F.collect_set("line").alias("drop"))
    )
    rows = documents.select(F.col(key).alias("key"), F.struct("*").alias("row")).join(hits, "key", "left")
    whole = F.split("row.text", "\n")
    kept = F.filter(whole, lambda line: ~F.array_contains("drop", _hash(line)))
    kept = F.when(F.col("drop").isNull(), whole).otherwise(kept)
    return rows.withColumn("kept", kept).select(
        F.col("key").alias(key), "row", F.array_join("kept", "\n").alias("text"),
        F.coalesce(F.size(whole), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size(whole) - F.size("kept"), F.lit(0)).alias("n_removed"),
    )

"""Distinct configurations loaded in any span of months, from daily summaries.

A summary holds a day's number of rows and a sketch of its configurations.  Sketches
merge: a configuration seen on several days counts once, and late rows only need
their own day's summary to be merged with one of the new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapis.functions.schema import COMPONENTS

# Binary logarithm of a sketch's registers: 2^14 give a standard error of 0.8%.
SKETCH_BITS = 14


def daily_summaries(catalog: DataFrame) -> DataFrame:
    """Rows and a sketch of the configurations per UTC day of loading.

    Null labels are part of a configuration and equal each other.  Rows without a load
    time belong to no day.
    """
    # The hash skips nulls, so it also takes which labels are null.
    config = F.xxhash64(*COMPONENTS, *[F.col(c).isNull() for c in COMPONENTS])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    return catalog.where("ingested_at is not null").groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("listing_rows"), F.hll_sketch_agg(config, SKETCH_BITS).alias("sketch")
    )


def configurations_by_period(summaries: DataFrame) -> DataFrame:
    """Rows and distinct configurations of every period between two months that have rows.

    Reads the summaries alone; there may be several of one day.  The windows run over
    months, however many rows these have.
    """
    months = summaries.groupBy(F.trunc("day", "month").alias("last_month")).agg(
        F.sum("listing_rows").alias("rows"), F.hll_union_agg("sketch").alias("sketch")
    )
    so_far = Window.orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = months.withColumn("starts", F.collect_list("last_month").over(so_far)).withColumn("first_month", F.explode("starts"))
    # From each first month on, month after month joins the period.
    period = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.select(
        "first_month", "last_month", F.sum("rows").over(period).alias("listing_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(period)).cast("double").alias("configurations"),
    )


EXACT_CONFIGURATIONS_BY_PERIOD_SQL = f"""
WITH r AS (SELECT CAST(DATE_TRUNC('month', ingested_at) AS DATE) AS m, ({', '.join(COMPONENTS)}) AS c FROM listings),
     m AS (SELECT DISTINCT m FROM r)
SELECT a.m AS first_month, b.m AS last_month, COUNT(*) AS listing_rows, COUNT(DISTINCT c) AS configurations
FROM m a JOIN m b ON a.m <= b.m JOIN r ON r.m BETWEEN a.m AND b.m GROUP BY 1, 2
"""

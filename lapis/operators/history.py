"""The history of every listing: each state it had and the period that state was valid.

The table is a log of merges, like that of the current listings: a merge writes what its
batch says about each listing at each load time to a fresh folder, and reading the table
folds all merges.  Folding takes maxima only, so the order of merges doesn't matter and
merging a batch again changes nothing.  A late batch therefore takes its place in the
past, where it may split a period, without any earlier file being rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapis.functions.schema import CATALOG_COLUMNS, LISTING_COLUMNS, listings_schema
from lapis.sources.commits import new_attempt_id, read_existing

_DELIVERY = ("listing_id", "ingested_at", "source_file")


def _deliveries(rows: DataFrame) -> DataFrame:
    """One row per listing, load time and file; rows that differ give the greatest of each column."""
    return rows.groupBy(*_DELIVERY).agg(*[F.max(c).alias(c) for c in CATALOG_COLUMNS]).select(*LISTING_COLUMNS)


def merge_history_batch(batch: DataFrame, table_root: str) -> None:
    """Merge a batch of listings into the history at ``table_root``."""
    _deliveries(batch).write.parquet(f"{table_root}/merge={new_attempt_id()}")


def valid_periods(rows: DataFrame) -> DataFrame:
    """One row per period in which a listing's state stayed the same.

    Of the deliveries of a listing at one time, that of the greatest file name counts.
    ``valid_to`` is null for the last period.  The rows are shuffled once, by listing.
    """
    last = F.max_by(F.struct(*CATALOG_COLUMNS), "source_file").alias("state")
    states = _deliveries(rows.repartition("listing_id")).groupBy("listing_id", "ingested_at").agg(last)
    in_time = Window.partitionBy("listing_id").orderBy("ingested_at")
    before = F.lag("state").over(in_time)
    changes = states.withColumn("changed", before.isNull() | ~before.eqNullSafe(F.col("state"))).where("changed")
    return changes.select(
        "listing_id", "state.*", F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(in_time).alias("valid_to")
    )


def listing_history(spark: SparkSession, table_root: str) -> DataFrame:
    """The periods of all listings across all merges; none before the first merge."""
    log = read_existing(spark, table_root, listings_schema())
    return valid_periods(spark.createDataFrame([], listings_schema()) if log is None else log.select(*LISTING_COLUMNS))


_STATE_SQL = ", ".join(CATALOG_COLUMNS)

LISTING_HISTORY_SQL = f"""
WITH d AS (SELECT *, MAX(source_file) OVER (PARTITION BY listing_id, ingested_at) AS last_file FROM listings),
     s AS (SELECT listing_id, ingested_at, {", ".join(f"MAX({c}) AS {c}" for c in CATALOG_COLUMNS)}
           FROM d WHERE source_file = last_file GROUP BY listing_id, ingested_at),
     c AS (SELECT *, LAG(ingested_at) OVER w IS NULL OR {" OR ".join(f"LAG({c}) OVER w IS DISTINCT FROM {c}" for c in CATALOG_COLUMNS)} AS changed
           FROM s WINDOW w AS (PARTITION BY listing_id ORDER BY ingested_at))
SELECT listing_id, {_STATE_SQL}, ingested_at AS valid_from,
       LEAD(ingested_at) OVER (PARTITION BY listing_id ORDER BY ingested_at) AS valid_to
FROM c WHERE changed
"""

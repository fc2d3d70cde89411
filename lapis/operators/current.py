"""The current-listings table: one row per listing_id, the latest delivery winning.

The latest delivery of a listing is its row with the greatest ``ingested_at``,
then the greatest ``source_file``.  Choosing it is an aggregation
(``max_by`` over a struct of the row), for which Spark sorts the rows.  They are
dealt by listing first, in parts of bounded size, so whole rows are shuffled and
sorted only once and a task's memory doesn't grow with the batch.  Merging is
associative: batches can be merged in any order, and merging one twice changes
nothing.

The table is kept as a log of merges: each merge writes the batch's latest
rows to a fresh ``merge=<key>/attempt=<id>`` folder, and reading the table
merges them all.  A merge costs the size of the batch, not of the table;
nothing is rewritten or removed, and because the merge is idempotent a batch
merged twice (or a replayed attempt beside a stopped one) leaves the table as
it was.  Merge keys sort as text in merge order: a fresh time-ordered id by
default, the micro-batch id when a stream merges.  A snapshot folds the merges
up to a key, so a read folds the snapshot and the later merges only.  A single merge
or snapshot holds each listing once and is read as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis.functions.schema import LISTING_COLUMNS, listings_schema
from lapis.sources.commits import new_attempt_id, read_existing
from lapis.sources.snapshots import latest_snapshot, write_snapshot

# Rows sorted by one task when the latest deliveries are chosen.
ROWS_PER_TASK = 1_000_000


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """One row per listing_id: the delivery with the greatest (ingested_at, source_file)."""
    others = [c for c in rows.columns if c != "listing_id"]
    order = F.struct(F.col("ingested_at"), F.col("source_file"))
    size = rows.count()
    # Smaller batches are spread over some tasks too.
    parts = max(size // ROWS_PER_TASK, min(size // 100_000, 64)) + 1
    picked = rows.repartition(parts, "listing_id").groupBy("listing_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_row")
    )
    return picked.select("listing_id", *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *rows.columns
    )


def merge_batch(batch: DataFrame, table_root: str, merge: str | None = None) -> str:
    """Merge one batch of listings into the table at ``table_root``; returns the merge key."""
    merge = merge or new_attempt_id()
    latest_deliveries(batch).write.parquet(f"{table_root}/merge={merge}/attempt={new_attempt_id()}")
    return merge


def _merge_log(spark: SparkSession, table_root: str) -> DataFrame | None:
    # Partition values are read as text, as written, so that keys compare as text.
    schema = (
        listings_schema()
        .add("merge", T.StringType())
        .add("attempt", T.StringType())
    )
    return read_existing(spark, table_root, schema)


def current_listings(spark: SparkSession, table_root: str, upto: str | None = None) -> DataFrame:
    """The merged table: the latest delivery of every listing across all merges.

    With ``upto``, only merges with keys up to it count.
    """
    merged = _merge_log(spark, table_root)
    if merged is None:
        return spark.createDataFrame([], listings_schema())
    if upto is not None:
        merged = merged.where(F.col("merge") <= upto)
    snapshot = latest_snapshot(spark, table_root)
    folded = 0
    if snapshot is not None and (upto is None or snapshot[0] <= upto):
        merged = merged.where(F.col("merge") > snapshot[0])
        rows = merged.select(*LISTING_COLUMNS).unionByName(snapshot[1].select(*LISTING_COLUMNS))
        folded = 1
    else:
        rows = merged.select(*LISTING_COLUMNS)
    folded += merged.select("merge", "attempt").distinct().limit(2).count()
    return rows if folded <= 1 else latest_deliveries(rows)


def compact_current_listings(spark: SparkSession, table_root: str, upto: str) -> None:
    """Fold the merges up to key ``upto`` into a committed snapshot.

    Run it between merges by the table's only writer.
    """
    write_snapshot(current_listings(spark, table_root, upto=upto), table_root, upto)


UPSERT_CURRENT_LISTINGS_SQL = """
SELECT listing_id, company, type_name, inches, screen_resolution, cpu, ram, memory, gpu, os, weight,
       price, year, sales, source_file, ingested_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY ingested_at DESC, source_file DESC) AS rn
      FROM listings) WHERE rn = 1
"""

"""Streaming jobs over the catalog, the raw feed and the price requests.

Every job starts a query with a checkpoint folder and returns it; the
``*_table`` functions read what the query wrote.  Results do not depend on
where micro-batches start or end:

* running aggregates keep Spark's partial aggregation buffers in the
  checkpointed state store and publish changed groups as a changelog;
* the feed ingest writes each micro-batch in an attempt folder and commits it
  under its batch id, so a replayed batch finds itself committed and writes
  nothing; the current-listings merge is idempotent, so a replay is harmless;
* priced requests go to the Parquet file sink, whose commit log makes the
  output exactly-once.

No watermark is set: every row counts however late it arrives, so the state
holds one entry per group (and, for de-duplication, per request id).  On large
deployments use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lapis.functions.numeric import mean_of_long, mean_share, round_cents
from lapis.functions.schema import COMPONENTS, listing_lines_schema
from lapis.functions.small import size_checked
from lapis.operators import current
from lapis.operators.pricing import CostModel, estimate_price
from lapis.sources.catalog_text import (
    classify_lines,
    quarantine_rows,
    read_outcomes,
    typed_rows,
    write_outcomes,
)
from lapis.sources.commits import commit, committed, is_committed, new_attempt_id
from lapis.sources.snapshots import batch_key
from lapis.streaming.io import compact_changes, read_latest, write_changes


# Micro-batches between two snapshots of a changelog or merge log.
COMPACT_EVERY = 20


def _due(batch_id: int, every: int) -> bool:
    return every > 0 and (int(batch_id) + 1) % every == 0


def changelog_query(
    agg: DataFrame,
    root: str,
    checkpoint: str,
    keys: list[str],
    schema: T.StructType,
    finish=None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Publish a running aggregation as a changelog: the groups changed by each micro-batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_changes(finish(batch) if finish else batch, root, batch_id)
        if _due(batch_id, compact_every):
            compact_changes(batch.sparkSession, root, keys, schema, batch_id)

    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Running totals per company and model type

MODEL_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("total_sales", T.LongType()),
    ]
)
MODEL_TOTALS_KEYS = ["company", "type_name"]


def start_model_sales_totals(
    listings: DataFrame, root: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep units-sold totals per (company, type_name) as rows stream in."""
    agg = listings.groupBy("company", "type_name").agg(F.sum("sales").alias("total_sales"))
    return changelog_query(
        agg, root, checkpoint, MODEL_TOTALS_KEYS, MODEL_TOTALS_SCHEMA, compact_every=compact_every
    )


def model_sales_totals_table(spark: SparkSession, root: str) -> DataFrame:
    return read_latest(spark, root, MODEL_TOTALS_KEYS, MODEL_TOTALS_SCHEMA)


# Rows and units per day of loading

DAILY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("company", T.StringType()),
        T.StructField("listing_rows", T.LongType()),
        T.StructField("total_sales", T.LongType()),
    ]
)
DAILY_COUNTS_KEYS = ["window_start", "company"]


def start_daily_listing_counts(
    listings: DataFrame, root: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Rows and units per UTC day of ``ingested_at`` and company; late rows update their day."""
    agg = listings.groupBy(F.window("ingested_at", "1 day").alias("w"), "company").agg(
        F.count(F.lit(1)).alias("listing_rows"), F.sum("sales").alias("total_sales")
    )
    return changelog_query(
        agg, root, checkpoint, DAILY_COUNTS_KEYS, DAILY_COUNTS_SCHEMA,
        finish=lambda b: b.select(F.col("w.start").alias("window_start"), "company", "listing_rows", "total_sales"),
        compact_every=compact_every,
    )


def daily_listing_counts_table(spark: SparkSession, root: str) -> DataFrame:
    return read_latest(spark, root, DAILY_COUNTS_KEYS, DAILY_COUNTS_SCHEMA)


# OS vendor revenue

OS_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("os", T.StringType()),
        T.StructField("total_sales", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)
OS_REVENUE_KEYS = ["os"]


def start_os_revenue(
    listings: DataFrame, shares: dict[str, int], root: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """OS vendor revenue from running sums and counts per OS label."""
    agg = listings.groupBy("os").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("price").alias("_price_sum"),
        F.count(F.lit(1)).alias("_rows"),
    )
    pct = int(shares["os"])

    def finish(batch: DataFrame) -> DataFrame:
        revenue = round_cents(
            F.col("total_sales").cast("double") * mean_share(F.col("_price_sum"), F.col("_rows"), pct)
        )
        return batch.select("os", "total_sales", revenue.alias("revenue"))

    return changelog_query(
        agg, root, checkpoint, OS_REVENUE_KEYS, OS_REVENUE_SCHEMA, finish=finish, compact_every=compact_every
    )


def os_revenue_table(spark: SparkSession, root: str) -> DataFrame:
    return read_latest(spark, root, OS_REVENUE_KEYS, OS_REVENUE_SCHEMA)


# Row-revenue mean and deviation per company

REVENUE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("mean_revenue", T.DoubleType()),
        T.StructField("std_revenue", T.DoubleType()),
    ]
)
REVENUE_STATS_KEYS = ["company"]


def start_company_revenue_stats(
    listings: DataFrame, root: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Mean and population deviation of row revenue per company, from state.

    The state holds each company's exact revenue sum and row count and the
    mergeable central moments of ``stddev_pop``, so batch boundaries only move
    floating-point rounding.
    """
    rows = listings.where(F.col("sales").isNotNull()).withColumn("_revenue", F.col("price") * F.col("sales"))
    agg = rows.groupBy("company").agg(
        F.sum("_revenue").alias("_revenue_sum"),
        F.count(F.lit(1)).alias("_rows"),
        F.stddev_pop("_revenue").alias("std_revenue"),
    )
    return changelog_query(
        agg, root, checkpoint, REVENUE_STATS_KEYS, REVENUE_STATS_SCHEMA,
        finish=lambda b: b.select(
            "company", mean_of_long(F.col("_revenue_sum"), F.col("_rows")).alias("mean_revenue"), "std_revenue"
        ),
        compact_every=compact_every,
    )


def company_revenue_stats_table(spark: SparkSession, root: str) -> DataFrame:
    return read_latest(spark, root, REVENUE_STATS_KEYS, REVENUE_STATS_SCHEMA)


# Distinct requests per hour and brand

HOURLY_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("brand", T.StringType()),
        T.StructField("requests", T.LongType()),
    ]
)
HOURLY_REQUESTS_KEYS = ["window_start", "brand"]


def start_hourly_config_requests(
    configs: DataFrame, root: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Distinct request ids per UTC hour of ``requested_at`` and brand; retries count once."""
    agg = (
        configs.dropDuplicates(["config_id"])
        .groupBy(F.window("requested_at", "1 hour").alias("w"), "brand")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return changelog_query(
        agg, root, checkpoint, HOURLY_REQUESTS_KEYS, HOURLY_REQUESTS_SCHEMA,
        finish=lambda b: b.select(F.col("w.start").alias("window_start"), "brand", "requests"),
        compact_every=compact_every,
    )


def hourly_config_requests_table(spark: SparkSession, root: str) -> DataFrame:
    return read_latest(spark, root, HOURLY_REQUESTS_KEYS, HOURLY_REQUESTS_SCHEMA)


# Pricing requests as they arrive


def start_price_config_requests(configs: DataFrame, model: CostModel, out: str, checkpoint: str) -> StreamingQuery:
    """Answer each distinct request once with a cost model fitted before the stream.

    Retries are dropped by config_id in state; the answers are appended with
    the Parquet file sink, exactly once across restarts.
    """
    requests = configs.dropDuplicates(["config_id"]).select("config_id", *COMPONENTS)
    answers = estimate_price(requests, model)
    return (
        answers.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Ingesting the raw feed


def start_ingest_catalog_lines(lines: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Load the feed as files land: typed rows and quarantined lines per micro-batch.

    Each landed file arrives whole within one micro-batch, so its header line
    is part of the batch.  A batch writes ``lines/attempt=<id>`` and then
    commits the attempt for its batch id; a replay of a committed batch writes nothing.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = f"{root}/_batches"
        if is_committed(spark, log, str(batch_id)):
            return
        attempt = new_attempt_id()
        write_outcomes(classify_lines(batch), f"{root}/lines/attempt={attempt}")
        commit(spark, log, str(batch_id), attempt)

    return (
        lines.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _ingested(spark: SparkSession, root: str) -> DataFrame:
    attempts = committed(spark, f"{root}/_batches")
    if attempts is None:
        return classify_lines(spark.createDataFrame([], listing_lines_schema()))
    chosen = size_checked(attempts.select("attempt"))
    return read_outcomes(spark, f"{root}/lines", "attempt").join(chosen.side(), on="attempt", how="left_semi")


def ingested_catalog_table(spark: SparkSession, root: str) -> DataFrame:
    return typed_rows(_ingested(spark, root))


def ingested_quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_rows(_ingested(spark, root))


# Merging streamed batches into current listings


def start_upsert_current_listings(
    listings: DataFrame, root: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Merge every micro-batch into the current-listings table keyed by listing_id.

    Each merge is keyed by its batch id, so merges sort in stream order.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        key = current.merge_batch(batch, root, merge=batch_key(batch_id))
        if _due(batch_id, compact_every):
            current.compact_current_listings(batch.sparkSession, root, key)

    return (
        listings.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_listings_table(spark: SparkSession, root: str) -> DataFrame:
    return current.current_listings(spark, root)


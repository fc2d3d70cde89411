"""Visits of users from a stream of events that may arrive in any order.

Events of one user within a slot as long as the gap always belong to the same visit.  The
stream therefore keeps one small state per user and slot, never one per user, and writes
the slots that a micro-batch changed.  Visits are chains of slots, put together when the
table is read, so a late event can extend a visit, start one or join two.

No watermark is set, since every event counts however late; the state holds the event ids
of each slot, so that an event delivered twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lapis.streaming.io import read_latest
from lapis.streaming.jobs import COMPACT_EVERY, changelog_query

# Time without an event after which a visit is over.
GAP = "30 minutes"

SLOTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("slot", T.TimestampNTZType()),
        T.StructField("first_ts", T.TimestampNTZType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("event_ids", T.ArrayType(T.LongType())),
    ]
)
SLOTS_KEYS = ["user_id", "slot"]


def start_user_sessions(
    events: DataFrame, root: str, checkpoint: str, gap: str = GAP, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep first and last event and the event ids per user and slot of length ``gap``.

    Events without a user or time are left out.
    """
    slots = events.dropna(subset=["user_id", "ts"]).groupBy("user_id", F.window("ts", gap).alias("w")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.collect_set("event_id").alias("event_ids")
    )
    return changelog_query(
        slots, root, checkpoint, SLOTS_KEYS, SLOTS_SCHEMA,
        finish=lambda b: b.select("user_id", F.col("w.start").alias("slot"), "first_ts", "last_ts", "event_ids"),
        compact_every=compact_every,
    )


def user_sessions_table(spark: SparkSession, root: str, gap: str = GAP) -> DataFrame:
    """One row per visit: user, first and last event time, distinct events.

    ``gap`` must be the one that the stream was started with.
    """
    slots = read_latest(spark, root, SLOTS_KEYS, SLOTS_SCHEMA)
    by_user = Window.partitionBy("user_id").orderBy("slot")
    near = F.col("first_ts") < F.lag("last_ts").over(by_user) + F.expr(f"INTERVAL '{gap}'")
    opens = slots.withColumn("opens", F.when(F.coalesce(near, F.lit(False)), None).otherwise(F.col("first_ts")))
    visits = opens.withColumn("session_start", F.last("opens", ignorenulls=True).over(by_user))
    ends = visits.groupBy("user_id", "session_start").agg(F.max("last_ts").alias("session_end"))
    # Ids are told apart one by one: an event delivered again with another time may lie in two slots.
    ids = visits.select("user_id", "session_start", F.explode_outer("event_ids").alias("event_id"))
    counts = ids.distinct().groupBy("user_id", "session_start").agg(F.count("event_id").alias("events"))
    return ends.join(counts, ["user_id", "session_start"]).select("user_id", "session_start", "session_end", "events")


USER_SESSIONS_SQL = """
WITH e AS (SELECT *, ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) < INTERVAL 30 MINUTE AS near
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
     s AS (SELECT *, SUM(CASE WHEN near THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS n FROM e)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(DISTINCT event_id) AS events
FROM s GROUP BY user_id, n
"""

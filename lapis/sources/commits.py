"""A commit log for outputs written in attempts, so that nothing is ever deleted.

A writer puts each attempt's files in a fresh folder named by the attempt id and,
only when they are complete, records ``(key, attempt)`` in the log as one small
file.  Readers take, per key, the first committed attempt; an attempt that was
never committed (its writer stopped midway) is never read.  A replayed step finds
its key committed and writes nothing, which makes replays idempotent without
overwriting or removing earlier output.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def new_attempt_id() -> str:
    """A fresh attempt id that sorts by creation time."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, log_root: str, key: str, attempt: str) -> None:
    """Record that ``attempt`` completed the output for ``key``."""
    entry = spark.createDataFrame(
        [(key, attempt, dt.datetime.now(dt.timezone.utc))],
        "key string, attempt string, committed_at timestamp",
    )
    entry.coalesce(1).write.parquet(f"{log_root}/attempt={attempt}")


def read_existing(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def committed(spark: SparkSession, log_root: str) -> DataFrame | None:
    """One row per committed key: ``key, attempt`` (the first attempt committed)."""
    log = read_existing(spark, log_root)
    if log is None:
        return None
    return log.groupBy("key").agg(F.min(F.col("attempt").cast("string")).alias("attempt"))


def is_committed(spark: SparkSession, log_root: str, key: str) -> bool:
    """True when some attempt has committed ``key``."""
    log = committed(spark, log_root)
    return log is not None and log.where(F.col("key") == key).limit(1).count() > 0

"""Snapshots that bound the cost of reading an append-only log.

The changelogs of the running aggregates and the merge log of the current
listings grow by one folder per step, and reading them folds every folder.  A
snapshot folds the log up to one step into a single folder and is committed
under that step, so a reader folds only the latest snapshot and the steps after
it; partition pruning keeps the covered steps from being read.

Snapshots live beside the log under ``_snapshots`` (Spark leaves folders that
start with an underscore out of the log's own reads) and replace nothing: the
steps they cover stay where they are.  Step keys must sort as text in step
order.  A snapshot must be taken by the log's only writer between two of its
steps (the streaming sinks do so), so no step can land inside the range a
snapshot claims to cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapis.sources.commits import commit, committed, new_attempt_id

SNAPSHOTS = "_snapshots"


def write_snapshot(folded: DataFrame, log_root: str, upto: str) -> None:
    """Write ``folded`` (the log read up to step ``upto``) and commit it."""
    attempt = new_attempt_id()
    folded.write.parquet(f"{log_root}/{SNAPSHOTS}/attempt={attempt}")
    commit(folded.sparkSession, f"{log_root}/{SNAPSHOTS}/_log", upto, attempt)


def latest_snapshot(spark: SparkSession, log_root: str) -> tuple[str, DataFrame] | None:
    """The latest committed snapshot as ``(upto, rows)``, or None before the first."""
    log = committed(spark, f"{log_root}/{SNAPSHOTS}/_log")
    if log is None:
        return None
    row = log.orderBy(F.desc("key")).first()
    if row is None:
        return None
    return row.key, spark.read.parquet(f"{log_root}/{SNAPSHOTS}/attempt={row.attempt}")


def batch_key(batch_id: int) -> str:
    """A micro-batch id as a step key that sorts as text."""
    return f"{int(batch_id):020d}"

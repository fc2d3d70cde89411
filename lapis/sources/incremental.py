"""Incremental loading of newly landed catalog files.

Each run loads every file of the feed that no committed run has loaded, whole,
into a run folder of the typed catalog and of the quarantine, and only then
records the run's files in the load log.  Readers see only committed runs, so a
run stopped midway leaves nothing visible, and the next run loads its files
again under a new run id: no file is skipped or repeated.  A file that lands
late is new whatever its arrival time, and a resent file is new under its own
name.

Layout under ``root``::

    lines/run_id=<id>/   typed rows and rejected lines of the run
    files/run_id=<id>/   (source_file, arrived_at, loaded_at) of the run
    _runs/               one small file per committed run, written last
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapis.functions.small import SmallTable, materialize, size_checked
from lapis.sources.catalog_text import classify_lines, quarantine_rows, read_outcomes, typed_rows, write_outcomes
from lapis.sources.commits import commit, committed, new_attempt_id, read_existing


@dataclass(frozen=True)
class StagedRun:
    """A run whose rows are written but not yet committed."""

    spark: SparkSession
    root: str
    run_id: str


def _of_committed_runs(spark: SparkSession, root: str, rows: DataFrame | None) -> DataFrame | None:
    runs = committed(spark, f"{root}/_runs")
    if runs is None or rows is None:
        return None
    done = size_checked(runs.select(F.col("attempt").alias("run_id")))
    return rows.withColumn("run_id", F.col("run_id").cast("string")).join(done.side(), on="run_id", how="left_semi")


def loaded_files(spark: SparkSession, root: str) -> DataFrame | None:
    """The load log: one row per file that a committed run loaded."""
    return _of_committed_runs(spark, root, read_existing(spark, f"{root}/files"))


def _of_files(rows: DataFrame, files: SmallTable, how: str) -> DataFrame:
    names = files.side().select(F.col("source_file").alias("_file"))
    return rows.join(names, rows["source_file"].eqNullSafe(names["_file"]), how)


def new_files(lines: DataFrame, root: str) -> SmallTable:
    """The feed's files that no committed run has loaded; reads two columns of the feed."""
    files = lines.groupBy("source_file").agg(F.max("arrived_at").alias("arrived_at"))
    done = loaded_files(lines.sparkSession, root)
    if done is not None:
        files = _of_files(files, size_checked(done.select("source_file")), "left_anti")
    return materialize(files)


def stage_run(lines: DataFrame, root: str, run_id: str | None = None) -> StagedRun | None:
    """Write the typed rows and rejected lines of every new file; None if there is none."""
    files = new_files(lines, root)
    if files.rows == 0:
        return None
    run_id = run_id or new_attempt_id()
    write_outcomes(classify_lines(_of_files(lines, files, "left_semi")), f"{root}/lines/run_id={run_id}")
    files.df.withColumn("loaded_at", F.current_timestamp()).write.parquet(f"{root}/files/run_id={run_id}")
    return StagedRun(lines.sparkSession, root, run_id)


def commit_run(staged: StagedRun) -> None:
    """Record the run as complete: the step that makes its rows and files visible."""
    commit(staged.spark, f"{staged.root}/_runs", staged.run_id, staged.run_id)


def load_new_files(lines: DataFrame, root: str) -> str | None:
    """One incremental run: stage every new file, then commit.

    Returns the run id, or None if there was nothing new; then nothing is written.
    """
    staged = stage_run(lines, root)
    if staged is None:
        return None
    commit_run(staged)
    return staged.run_id


def committed_catalog(spark: SparkSession, root: str) -> DataFrame | None:
    """The typed catalog as committed runs left it."""
    rows = _of_committed_runs(spark, root, read_outcomes(spark, f"{root}/lines", "run_id"))
    return None if rows is None else typed_rows(rows)


def committed_quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    """The quarantine as committed runs left it."""
    rows = _of_committed_runs(spark, root, read_outcomes(spark, f"{root}/lines", "run_id"))
    return None if rows is None else quarantine_rows(rows)

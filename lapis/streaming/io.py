"""Stream sources and idempotent sinks shared by the streaming jobs.

Running aggregates are written as a changelog: micro-batch N of an update-mode
aggregation appends the groups it changed, with their new cumulative values, to
``batch_id=N`` under the table root.  Reading the table keeps, per key, the value
of the latest batch: a max-by aggregation that is combined map-side.  A batch
replayed after a restart has the same id and the same values, so a second copy
of it changes nothing that is read, and nothing is ever overwritten.

Every few batches the sink folds the changelog into a snapshot
(:mod:`lapis.sources.snapshots`), so a read folds one snapshot and the batches
after it, not the whole history of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lapis.sources.commits import read_existing
from lapis.sources.snapshots import batch_key, latest_snapshot, write_snapshot


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` (names matching ``pattern``) as a stream.

    Files are taken in order of modification time; ``files_per_batch`` bounds
    the files per micro-batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def write_changes(batch: DataFrame, root: str, batch_id: int) -> None:
    """Append one micro-batch of changed groups to its changelog folder."""
    batch.write.mode("append").parquet(f"{root}/batch_id={int(batch_id)}")


def read_latest(
    spark: SparkSession, root: str, keys: list[str], schema: T.StructType, upto: int | None = None
) -> DataFrame:
    """The current value of every key: its row from the latest batch.

    With ``upto``, only batches up to that id count.  The latest snapshot stands
    in for the batches it covers; their folders are pruned from the scan.
    """
    log = read_existing(spark, root)
    if log is None:
        return spark.createDataFrame([], schema)
    snapshot = latest_snapshot(spark, root)
    if snapshot is not None and (upto is None or int(snapshot[0]) <= upto):
        covered = int(snapshot[0])
        log = log.where(F.col("batch_id") > covered).unionByName(
            snapshot[1].withColumn("batch_id", F.lit(covered).cast(log.schema["batch_id"].dataType))
        )
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(
        *schema.fieldNames()
    )


def compact_changes(spark: SparkSession, root: str, keys: list[str], schema: T.StructType, upto: int) -> None:
    """Fold the changelog up to batch ``upto`` into a committed snapshot."""
    write_snapshot(read_latest(spark, root, keys, schema, upto=upto), root, batch_key(upto))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

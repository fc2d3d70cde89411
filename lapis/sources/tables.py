"""Access to a folder of catalog tables, one Parquet dataset per table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lapis.functions.schema import SHARE_NAMES

# Table names inside a catalog folder.
LISTINGS = "listings"
LISTING_LINES = "listing_lines"
CONFIGURATIONS = "configurations"
COST_SHARES = "cost_shares"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog: one row per delivered listing record."""
    return read_table(spark, tables_dir, LISTINGS)


def listing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw catalog feed, one row per line of a landed file."""
    return read_table(spark, tables_dir, LISTING_LINES)


def configurations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests to price a configuration."""
    return read_table(spark, tables_dir, CONFIGURATIONS)


def cost_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed percentage of a price attributed to each component."""
    return read_table(spark, tables_dir, COST_SHARES)


def shares_from(df: DataFrame) -> dict[str, int]:
    """The cost-share parameters as a dict, checked for completeness.

    The table is a handful of configuration rows, so it is read to the driver
    and the shares become literals that Catalyst folds into the plans.
    """
    rows = df.select("component", "share_pct").limit(len(SHARE_NAMES) + 1).collect()
    shares = {r["component"]: int(r["share_pct"]) for r in rows}
    missing = [name for name in SHARE_NAMES if name not in shares]
    if missing or len(rows) != len(SHARE_NAMES):
        raise ValueError(f"cost shares must name exactly {SHARE_NAMES}; got {sorted(shares)}")
    return shares


def load_shares(spark: SparkSession, tables_dir: str) -> dict[str, int]:
    """Read the cost shares of a catalog folder."""
    return shares_from(cost_shares(spark, tables_dir))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables a job writes, under the checkpoint directory.

    The checkpoint directory is the shared, fault-tolerant folder the cluster
    names in ``spark.checkpoint.dir``; every call gets its own subfolder.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs that write tables"
        )
    return f"{base.rstrip('/')}/lapis/{name}-{uuid.uuid4().hex}"

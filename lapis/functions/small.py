"""Size-checked materialization of small derived tables.

Lookup tables such as the cost model are aggregates of the catalog: small in
practice, but their size is a property of the data, not a promise.  They are
checkpointed once (so the catalog is scanned once to build them and lineage is
cut), counted, and broadcast only when the count is within a bound; beyond it
the caller's join stays a shuffle join that AQE can still re-plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor.
MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class SmallTable:
    """A materialized table and whether it may be broadcast."""

    df: DataFrame
    rows: int
    broadcastable: bool

    def side(self) -> DataFrame:
        """The table as the build side of a join: broadcast only if small."""
        return F.broadcast(self.df) if self.broadcastable else self.df


def materialize(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> SmallTable:
    """Checkpoint ``df`` into the session's checkpoint directory and size it."""
    stored = df.checkpoint(eager=True)
    rows = stored.count()
    return SmallTable(stored, rows, rows <= max_rows)


def size_checked(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> SmallTable:
    """Size a table that is cheap to recompute (a narrow filter of a scan)."""
    rows = df.count()
    return SmallTable(df, rows, rows <= max_rows)

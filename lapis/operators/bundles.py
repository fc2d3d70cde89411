"""Components that are often built together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapis.functions.schema import COMPONENTS
from lapis.functions.small import materialize
from lapis.operators.pricing import lookup_costs


def _summed(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("listing_rows").alias("listing_rows"), F.sum("total_sales").alias("total_sales"))


def component_bundles(catalog: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Every choice of two to seven labels that ``min_percent`` percent of all rows carry together.

    A component that is not part of a bundle is null.  The components are decided one after
    the other: each row goes on both with its label and without it, rows that have become
    equal are added up, and those whose labels so far are too rare together are dropped,
    since no larger bundle of them can be frequent.  For each choice of components, at most
    ``100 / min_percent`` bundles can stay, however large the catalog.
    """
    least = F.lit(min_percent * catalog.count() / 100.0)
    enough: Column = F.col("listing_rows") >= least
    rows = catalog.select(*COMPONENTS, F.lit(1).alias("listing_rows"), F.col("sales").alias("total_sales"))

    # Labels that are rare by themselves are blanked first, which makes most rows equal.
    labels = F.explode(F.array(*[F.struct(F.lit(c).alias("component"), F.col(c).alias("value")) for c in COMPONENTS]))
    counts = _summed(rows.select(labels.alias("l"), "*").select("l.*", "listing_rows", "total_sales"), ("component", "value"))
    common = materialize(counts.where(enough & F.col("value").isNotNull()).select("component", "value", F.lit(1.0).alias("cost")))
    kept = [F.when(F.col(f"_{c}_cost").isNotNull(), F.col(c)).alias(c) for c in COMPONENTS]
    open_rows = _summed(lookup_costs(rows, common).select(*kept, "listing_rows", "total_sales"), COMPONENTS)

    for decided, component in enumerate(COMPONENTS, 1):
        both = F.explode(F.array_distinct(F.array(component, F.lit(None))))
        branches = materialize(_summed(open_rows.withColumn(component, both), COMPONENTS)).df
        so_far = COMPONENTS[:decided]
        frequent = _summed(branches, so_far).where(enough)
        if decided < len(COMPONENTS):
            keys = materialize(frequent.select(*[F.col(c).alias(f"frequent_{c}") for c in so_far]))
            same = [F.col(c).eqNullSafe(F.col(f"frequent_{c}")) for c in so_far]
            open_rows = branches.join(keys.side(), same, "left_semi")
    size = sum((F.col(c).isNotNull().cast("int") for c in COMPONENTS), F.lit(0))
    return frequent.where(size >= 2)


COMPONENT_BUNDLES_SQL = f"""
SELECT {", ".join(COMPONENTS)}, COUNT(*) AS listing_rows, CAST(SUM(sales) AS BIGINT) AS total_sales
FROM listings GROUP BY CUBE ({", ".join(COMPONENTS)})
HAVING {" AND ".join(f"(GROUPING({c}) = 1 OR {c} IS NOT NULL)" for c in COMPONENTS)}
   AND {" + ".join(f"GROUPING({c})" for c in COMPONENTS)} <= 5
   AND COUNT(*) * 100 >= (SELECT COUNT(*) FROM listings)
"""

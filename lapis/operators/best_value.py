"""Laptops that no other laptop beats in price, weight and equipment."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapis.functions.small import materialize
from lapis.operators.specifications import LISTING_SPECIFICATIONS_SQL, listing_specifications

LOWER_IS_BETTER = ("price", "weight_kg")
HIGHER_IS_BETTER = ("ram_gb", "storage_gb", "cpu_ghz", "pixels")
MEASURES = LOWER_IS_BETTER + HIGHER_IS_BETTER

# Offers compared with all others at once; bounds what is broadcast.
BLOCK_ROWS = 2_000


def _without(offers: DataFrame, rivals: DataFrame, equal_too: bool) -> DataFrame:
    """The offers that no rival beats (or equals, with ``equal_too``)."""
    rivals = F.broadcast(rivals.select(*[F.col(c).alias(f"rival_{c}") for c in MEASURES]))
    better = [F.col(f"rival_{c}") < F.col(c) for c in LOWER_IS_BETTER] + [F.col(f"rival_{c}") > F.col(c) for c in HIGHER_IS_BETTER]
    as_good = [F.col(f"rival_{c}") <= F.col(c) for c in LOWER_IS_BETTER] + [F.col(f"rival_{c}") >= F.col(c) for c in HIGHER_IS_BETTER]
    beaten = reduce(and_, as_good)
    return offers.join(rivals, beaten if equal_too else beaten & reduce(or_, better), "left_anti")


def best_value_laptops(catalog: DataFrame) -> DataFrame:
    """Every offer (distinct price, weight and equipment) that no offer beats.

    Offers are taken in an order in which none comes before one that beats it.  The first
    ``BLOCK_ROWS`` are compared with each other; those left are part of the result and remove
    all that they beat from the rest, of which the next block is taken.  The first block
    removes nearly everything, and no task ever holds more than a block beside its own rows.
    """
    specified = listing_specifications(catalog.where(F.col("price") > 0))
    offers = (
        specified.withColumn("pixels", F.try_multiply("width_px", "height_px")).dropna(subset=list(MEASURES))
        .groupBy(*MEASURES).agg(F.count(F.lit(1)).alias("listing_rows"), F.min("listing_id").alias("listing_id"))
    )
    # Rounding may make the sums of two offers equal, never turn them round.
    size = sum((F.log1p(c) for c in LOWER_IS_BETTER), F.lit(0.0)) - sum((F.log1p(c) for c in HIGHER_IS_BETTER), F.lit(0.0))
    order = [size, *[F.col(c).asc() for c in LOWER_IS_BETTER], *[F.col(c).desc() for c in HIGHER_IS_BETTER]]
    rest = materialize(offers)
    best = rest.df.limit(0)
    while rest.rows:
        block = materialize(rest.df.orderBy(*order).limit(BLOCK_ROWS)).df
        unbeaten = materialize(_without(block, block, equal_too=False)).df
        best = best.union(unbeaten)
        rest = materialize(_without(rest.df, unbeaten, equal_too=True))
    return best


BEST_VALUE_LAPTOPS_SQL = f"""
WITH s AS ({LISTING_SPECIFICATIONS_SQL}),
     o AS (SELECT price, weight_kg, ram_gb, storage_gb, cpu_ghz, width_px * height_px AS pixels,
                  COUNT(*) AS listing_rows, MIN(listing_id) AS listing_id
           FROM s WHERE price > 0 GROUP BY ALL
           HAVING weight_kg + ram_gb + storage_gb + cpu_ghz + pixels IS NOT NULL)
SELECT * FROM o WHERE NOT EXISTS (
    SELECT 1 FROM o AS r
    WHERE r.price <= o.price AND r.weight_kg <= o.weight_kg AND r.ram_gb >= o.ram_gb AND r.storage_gb >= o.storage_gb
      AND r.cpu_ghz >= o.cpu_ghz AND r.pixels >= o.pixels
      AND (r.price, r.weight_kg, r.ram_gb, r.storage_gb, r.cpu_ghz, r.pixels)
          <> (o.price, o.weight_kg, o.ram_gb, o.storage_gb, o.cpu_ghz, o.pixels))
"""

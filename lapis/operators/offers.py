"""Catalog offers closest to what a customer asked for.

A request and a listing agree on some of the seven labels.  Listings that agree on exactly
a set of labels are counted and priced per set, so a request looks its labels up in
aggregates instead of being compared with listings.  Sets are tried from all seven labels
downwards; most requests find an offer early, and only the others go on.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapis.functions.schema import COMPONENTS
from lapis.functions.small import materialize
from lapis.operators.codes import encode, encode_requests, label_codes, maybe_wanted
from lapis.operators.pricing import distinct_requests


def _found() -> list[Column]:
    """Offers taken together: their rows, the lowest price and the rank of the cheapest listing."""
    return [F.sum("matching_rows").alias("matching_rows"), F.min("price").alias("price"), F.min("rank").alias("rank")]


def _offers(coded: DataFrame, parts: int) -> DataFrame:
    """Rows and cheapest listing of every configuration, per brand and, with a null brand, of all brands.

    ``rank`` orders listings by price and then id in one number, which Spark aggregates
    without sorting and from which the id can be read.
    """
    rank = F.col("price").cast("decimal(18,0)") * F.lit(Decimal(2**64)) + (
        F.col("listing_id").cast("decimal(20,0)") + F.lit(Decimal(2**63))
    )
    coded = coded.withColumnRenamed("company", "brand")
    by_brand = coded.groupBy("brand", *COMPONENTS).agg(
        F.count(F.lit(1)).alias("matching_rows"), F.min("price").alias("price"), F.min(rank.cast("decimal(38,0)")).alias("rank")
    )
    by_brand = materialize(by_brand.repartition(parts)).df
    of_all = by_brand.groupBy(*COMPONENTS).agg(*_found()).withColumn("brand", F.lit(None).cast("long"))
    return by_brand.unionByName(materialize(of_all.repartition(parts)).df)


def _listing_id(rank: Column) -> Column:
    return (rank % F.lit(Decimal(2**64)) - F.lit(Decimal(2**63))).cast("long")


def _label_sets(size: int) -> Column:
    """One key per set of ``size`` labels, all non-null; other labels are null in it.

    Written as one SQL text, since a key per set makes for hundreds of small expressions.
    """
    keys = []
    for labels in combinations(COMPONENTS, size):
        fields = [f"'{c}', {c if c in labels else 'CAST(NULL AS BIGINT)'}" for c in COMPONENTS]
        told = " AND ".join(f"{c} IS NOT NULL" for c in labels)
        keys.append(f"IF({told}, NAMED_STRUCT('brand', brand, {', '.join(fields)}), NULL)")
    return F.expr(f"EXPLODE(ARRAY_COMPACT(ARRAY({', '.join(keys)})))")


def closest_catalog_offers(configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each distinct request, the listings that share most labels with it, and the cheapest.

    Only listings of the preferred brand count, if there is one.  Text compares exactly and
    a null label equals nothing; listings without a company take no part.  ``equal_labels`` is 0
    if no listing shares a label.

    Labels are compared by number, and of the offers' keys only those that a waiting request
    may have are shuffled, since an offer has up to 35 keys of one size.
    """
    codes = label_codes(catalog)
    # Each offer becomes up to 35 keys, so even few offers are spread over all tasks.
    spread = int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["company", *COMPONENTS]
    listed = catalog.where("company is not null").select(*columns, "price", "listing_id")
    offers = _offers(encode(listed, codes, columns), spread)
    waiting = materialize(encode_requests(distinct_requests(configs).select("config_id", "brand", *COMPONENTS), codes))
    answers = []
    for size in range(len(COMPONENTS), 0, -1):
        if not waiting.rows:
            break
        wanted = waiting.df.select("config_id", _label_sets(size).alias("key"))
        entries = offers.select(_label_sets(size).alias("key"), "matching_rows", "price", "rank")
        index = maybe_wanted(entries, ["key"], wanted, ["key"]).groupBy("key").agg(*_found())
        # The sets of one size are disjoint: a listing in two of them would share more labels.
        found = wanted.join(index, "key").groupBy("config_id").agg(F.lit(size).alias("equal_labels"), *_found())
        answer = materialize(found.select("config_id", "equal_labels", "matching_rows", _listing_id(F.col("rank")).alias("listing_id"), "price"))
        answers.append(answer.df)
        waiting = materialize(waiting.df.join(answer.side().select("config_id"), "config_id", "left_anti"))
    nothing = F.lit(None).cast("long")
    rest = waiting.df.select("config_id", F.lit(0), F.lit(0).cast("long"), nothing, nothing)
    for answer in answers:
        rest = answer.union(rest)
    return rest.toDF("config_id", "equal_labels", "matching_rows", "listing_id", "price")


_EQUAL_SQL = " + ".join(f"COALESCE(CAST(l.{c} = q.{c} AS INTEGER), 0)" for c in COMPONENTS)

CLOSEST_CATALOG_OFFERS_SQL = f"""
WITH q AS (SELECT DISTINCT * FROM configurations),
     s AS (SELECT q.config_id, {_EQUAL_SQL} AS k, COUNT(*) AS n, MIN((l.price, l.listing_id)) AS best
           FROM q JOIN listings l ON q.brand IS NULL OR q.brand = l.company GROUP BY 1, 2),
     t AS (SELECT config_id, MAX(k) AS k, ARG_MAX(n, k) AS n, ARG_MAX(best, k) AS best FROM s WHERE k > 0 GROUP BY 1)
SELECT q.config_id, COALESCE(t.k, 0) AS equal_labels, COALESCE(t.n, 0) AS matching_rows,
       t.best[2] AS listing_id, t.best[1] AS price
FROM q LEFT JOIN t USING (config_id)
"""

"""Catalog prices as of a moment in the past."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapis.functions.schema import COMPONENTS
from lapis.functions.small import materialize
from lapis.operators.codes import encode, encode_requests, label_codes, maybe_wanted
from lapis.operators.pricing import distinct_requests

# What a request asks for: its brand (null for any) and its labels, as numbers.
_WANTED = ("brand",) + COMPONENTS


def _hour(moment: Column) -> Column:
    return F.floor(F.unix_seconds(moment) / 3600)


def _offers(coded: DataFrame, requests: DataFrame) -> DataFrame:
    """The cheapest listing per brand, configuration and load time, and per configuration of any brand.

    Most offers that nobody asks for are left out before the shuffle, which deals the
    offers by configuration and hour.
    """
    offers = coded.select(
        F.explode(F.array_distinct(F.array("company", F.lit(None)))).alias("brand"),
        *COMPONENTS, "price", "listing_id", F.col("ingested_at").alias("at"), _hour(F.col("ingested_at")).alias("hour"),
    )
    offers = maybe_wanted(offers, list(_WANTED), requests, list(_WANTED)).repartition(*_WANTED, "hour")
    # Price, then id, as one number, which Spark aggregates without sorting.
    rank = F.col("price").cast("decimal(18,0)") * F.lit(Decimal(2**64)) + F.col("listing_id").cast("decimal(20,0)")
    return offers.groupBy(*_WANTED, "hour", "at").agg(
        F.min("price").alias("price"), F.min_by("listing_id", rank).alias("listing_id")
    )


def price_at_request_time(configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each distinct request, the listing that was in force when it was made.

    Of the listings of the requested brand (any, if null) with all seven labels equal, the
    one loaded last before or at the request counts; of several, the cheapest, then the one
    with the smallest id.  A null label equals nothing, and listings without a price, id or load
    time are no offers.  All columns but the id are null if nothing was in force.

    Requests and offers form one timeline per configuration.  It is cut into hours, so that a
    much-requested configuration is spread over many tasks; each hour opens with the last
    offer of the hours before it.  Labels are compared by number, which keeps the shuffled rows short.
    """
    codes = label_codes(catalog)
    complete = catalog.dropna(subset=["price", "listing_id", "ingested_at", *COMPONENTS])
    listed = complete.select("company", *COMPONENTS, "price", "listing_id", "ingested_at")
    requests = materialize(encode_requests(distinct_requests(configs).select("config_id", "requested_at", *_WANTED), codes)).df
    # A label that is null or that the catalog lacks equals nothing.
    asked = requests.dropna(subset=list(COMPONENTS))
    offers = _offers(encode(listed, codes, ["company", *COMPONENTS]), asked)
    offer = F.struct("price", "listing_id", F.col("at").alias("ingested_at"))
    unanswered = requests.where(" OR ".join(f"{c} IS NULL" for c in COMPONENTS))
    asked = asked.select(*_WANTED, _hour(F.col("requested_at")).alias("hour"), F.col("requested_at").alias("at"), "config_id")

    # The last offer of every hour, and the hours that have requests, in order.
    closing = offers.groupBy(*_WANTED, "hour").agg(
        F.max_by("price", "at").alias("price"), F.max_by("listing_id", "at").alias("listing_id"), F.max("at").alias("at")
    ).select(*_WANTED, "hour", offer.alias("offer"))
    hours = closing.unionByName(asked.select(*_WANTED, "hour").distinct(), allowMissingColumns=True)
    before = Window.partitionBy(*_WANTED).orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    opening = hours.select(*_WANTED, "hour", "offer", F.last("offer", ignorenulls=True).over(before).alias("opening"))
    # Only hours with requests need an opening.
    opening = opening.where("offer is null and opening is not null").select(*_WANTED, "hour", F.col("opening").alias("offer"))

    timeline = (
        opening
        .unionByName(offers.select(*_WANTED, "hour", "at", offer.alias("offer")), allowMissingColumns=True)
        .unionByName(asked, allowMissingColumns=True)
    )
    # Openings have no time and come first; an offer precedes a request of the same moment.
    so_far = (
        Window.partitionBy(*_WANTED, "hour")
        .orderBy(F.col("at").asc_nulls_first(), F.col("offer").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_force = timeline.select("config_id", "at", "offer", F.last("offer", ignorenulls=True).over(so_far).alias("found"))
    answers = in_force.where("offer is null").select("config_id", "found.price", "found.listing_id", "found.ingested_at")
    return answers.unionByName(unanswered.select("config_id"), allowMissingColumns=True)


_SAME_SQL = " AND ".join(f"l.{c} = q.{c}" for c in COMPONENTS)

PRICE_AT_REQUEST_TIME_SQL = f"""
WITH q AS (SELECT DISTINCT * FROM configurations),
     f AS (SELECT q.config_id, MIN((-EPOCH_US(l.ingested_at), l.price, l.listing_id)) AS best,
                  MAX(l.ingested_at) AS ingested_at
           FROM q JOIN listings l ON {_SAME_SQL} AND l.ingested_at <= q.requested_at
           WHERE q.brand IS NULL OR q.brand = l.company GROUP BY 1)
SELECT q.config_id, f.best[2] AS price, f.best[3] AS listing_id, f.ingested_at FROM q LEFT JOIN f USING (config_id)
"""

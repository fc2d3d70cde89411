"""Which brands offer the same hardware configurations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapis.functions.schema import COMPONENTS


def brand_configuration_overlap(catalog: DataFrame) -> DataFrame:
    """Number of distinct configurations that each pair of brands both offer.

    An inverted index lists the brands of every configuration.  Configurations with the
    same brands are counted together first, so pairs are formed once per distinct list of
    brands, and a list is spread over tasks by its first brand before it is paired.
    """
    offered = catalog.where("company is not null").select("company", *COMPONENTS).distinct()
    brands = offered.groupBy(*COMPONENTS).agg(F.sort_array(F.collect_list("company")).alias("brands"))
    alike = brands.where(F.size("brands") > 1).groupBy("brands").agg(F.count(F.lit(1)).alias("n"))
    firsts = alike.select("n", "brands", F.posexplode("brands").alias("place", "company_a"))
    rest = F.slice("brands", F.col("place") + 2, F.size("brands"))
    spread = firsts.select("company_a", "n", rest.alias("others")).where(F.size("others") > 0).repartition("company_a", "others")
    pairs = spread.select("company_a", F.explode("others").alias("company_b"), "n")
    return pairs.groupBy("company_a", "company_b").agg(F.sum("n").alias("shared_configurations"))


_CONFIGURATION_SQL = ", ".join(COMPONENTS)

BRAND_CONFIGURATION_OVERLAP_SQL = f"""
WITH d AS (SELECT DISTINCT company, ({_CONFIGURATION_SQL}) AS configuration FROM listings)
SELECT a.company AS company_a, b.company AS company_b, COUNT(*) AS shared_configurations
FROM d a JOIN d b ON a.configuration IS NOT DISTINCT FROM b.configuration AND a.company < b.company
GROUP BY ALL
"""

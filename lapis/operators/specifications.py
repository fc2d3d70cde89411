"""Numbers read from the text specifications of the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number is ASCII digits, optionally with a point and more digits.  White space
# between a number and its unit may be any of Unicode's, and letter case is free.
_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
_ANY_CASE = r"(?iU)"
_SIZE = rf"{_ANY_CASE}{_NUMBER}\s*(GB|TB)"
_SSD_SIZE = rf"{_SIZE}\s*SSD"
_PIXELS = rf"{_ANY_CASE}([0-9]+)\s*x\s*([0-9]+)"


def number_before(label: Column, unit: str) -> Column:
    """The first number directly before ``unit``; null if there is none."""
    return F.nullif(F.regexp_extract(label, rf"{_ANY_CASE}{_NUMBER}\s*{unit}", 1), F.lit("")).cast("double")


def _pixels(label: Column, side: int) -> Column:
    return F.nullif(F.regexp_extract(label, _PIXELS, side), F.lit("")).try_cast("bigint")


def gigabytes(label: Column, pattern: str) -> Column:
    """Sum of all sizes that match, in gigabytes; 0 if none does."""
    sizes = F.arrays_zip(
        F.regexp_extract_all(label, F.lit(pattern), F.lit(1)).alias("number"), F.regexp_extract_all(label, F.lit(pattern), F.lit(2)).alias("unit")
    )
    in_gb = lambda s: s["number"].cast("double") * F.when(F.upper(s["unit"]) == "TB", F.lit(1000.0)).otherwise(F.lit(1.0))
    return F.aggregate(sizes, F.lit(0.0), lambda total, s: total + in_gb(s))


def listing_specifications(catalog: DataFrame) -> DataFrame:
    """Screen, speed, capacity and weight of every catalog row as numbers.

    A value is null if its label is null or holds no such number.  One pass over the rows
    without a shuffle; every expression is built in.
    """
    sized = F.col("memory").rlike(_SIZE)
    return catalog.select(
        "listing_id",
        "price",
        number_before(F.col("inches"), "").alias("screen_inches"),
        _pixels(F.col("screen_resolution"), 1).alias("width_px"),
        _pixels(F.col("screen_resolution"), 2).alias("height_px"),
        number_before(F.col("cpu"), "GHz").alias("cpu_ghz"),
        number_before(F.col("ram"), "GB").alias("ram_gb"),
        F.when(sized, gigabytes(F.col("memory"), _SIZE)).alias("storage_gb"),
        F.when(sized, gigabytes(F.col("memory"), _SSD_SIZE)).alias("ssd_gb"),
        number_before(F.col("weight"), "kg").alias("weight_kg"),
    )


_SPACE_SQL = r"[\s\x0B\x{85}\p{Z}]*"
_NUMBER_SQL = r"([0-9]+(?:\.[0-9]+)?)"


def _sum_sql(after: str) -> str:
    pattern = f"(?i){_NUMBER_SQL}{_SPACE_SQL}(GB|TB){after}"
    numbers, units = (f"REGEXP_EXTRACT_ALL(memory, '{pattern}', {i})" for i in (1, 2))
    sizes = f"LIST_TRANSFORM(LIST_ZIP({numbers}, {units}), LAMBDA s: CAST(s[1] AS DOUBLE) * CASE WHEN UPPER(s[2]) = 'TB' THEN 1000 ELSE 1 END)"
    return f"CASE WHEN REGEXP_MATCHES(memory, '(?i){_NUMBER_SQL}{_SPACE_SQL}(GB|TB)') THEN COALESCE(LIST_SUM({sizes}), 0) END"


def _first_sql(column: str, pattern: str, group: int = 1, kind: str = "DOUBLE") -> str:
    return f"TRY_CAST(NULLIF(REGEXP_EXTRACT({column}, '(?i){pattern}', {group}), '') AS {kind})"


LISTING_SPECIFICATIONS_SQL = f"""
SELECT listing_id, price, {_first_sql("inches", _NUMBER_SQL)} AS screen_inches,
       {_first_sql("screen_resolution", f"([0-9]+){_SPACE_SQL}x{_SPACE_SQL}([0-9]+)", 1, "BIGINT")} AS width_px,
       {_first_sql("screen_resolution", f"([0-9]+){_SPACE_SQL}x{_SPACE_SQL}([0-9]+)", 2, "BIGINT")} AS height_px,
       {_first_sql("cpu", f"{_NUMBER_SQL}{_SPACE_SQL}GHz")} AS cpu_ghz, {_first_sql("ram", f"{_NUMBER_SQL}{_SPACE_SQL}GB")} AS ram_gb,
       {_sum_sql("")} AS storage_gb, {_sum_sql(_SPACE_SQL + "SSD")} AS ssd_gb,
       {_first_sql("weight", f"{_NUMBER_SQL}{_SPACE_SQL}kg")} AS weight_kg
FROM listings
"""

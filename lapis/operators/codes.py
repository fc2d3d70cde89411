"""Labels as numbers, and filters of bounded size, for joins of large catalogs on many labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapis.functions.schema import COMPONENTS
from lapis.functions.small import SmallTable, materialize

# A filter has 2^26 places, 64 to a row.
_PLACES = 2**26


def label_codes(catalog: DataFrame) -> SmallTable:
    """A number for every brand and label of the catalog: ``label, code``; codes are 0 or more."""
    labels = catalog.select(F.explode(F.array("company", *COMPONENTS)).alias("label"))
    return materialize(labels.where("label is not null").distinct().withColumn("code", F.monotonically_increasing_id()))


def encode(df: DataFrame, codes: SmallTable, columns: list[str]) -> DataFrame:
    """``df`` with the labels in ``columns`` replaced by their codes; null if null or not in the catalog."""
    for column in columns:
        side = codes.df.select(F.col("label").alias(column), F.col("code").alias(f"_{column}"))
        df = df.join(F.broadcast(side) if codes.broadcastable else side, column, "left")
    kept = [c for c in df.columns if c not in columns and c not in {f"_{x}" for x in columns}]
    return df.select(*kept, *[F.col(f"_{c}").alias(c) for c in columns])


def encode_requests(requests: DataFrame, codes: SmallTable) -> DataFrame:
    """Requests with coded labels; a brand that the catalog lacks becomes -1, as null means any."""
    coded = encode(requests.withColumn("any_brand", F.col("brand").isNull()), codes, ["brand", *COMPONENTS])
    brand = F.when(~F.col("any_brand"), F.coalesce("brand", F.lit(-1).cast("long")))
    return coded.withColumn("brand", brand).drop("any_brand")


def _place(key: list[Column]) -> Column:
    return F.xxhash64(*key).bitwiseAND(F.lit(_PLACES - 1))


def maybe_wanted(df: DataFrame, key: list[str], wanted: DataFrame, wanted_key: list[str]) -> DataFrame:
    """The rows of ``df`` whose key may be among those of ``wanted``; some others stay, too.

    Every wanted key sets one bit by its hash.  The bits fit a broadcast however many keys
    there are, so most rows that a later join would drop needn't be shuffled for it.
    """
    place = _place([F.col(c) for c in wanted_key])
    bits = wanted.select(F.shiftrightunsigned(place, 6).alias("_block"), F.expr("1L").alias("_one"), place.bitwiseAND(F.lit(63)).cast("int").alias("_bit"))
    bits = bits.groupBy("_block").agg(F.bit_or(F.expr("shiftleft(_one, _bit)")).alias("_bits"))
    placed = df.withColumn("_place", _place([F.col(c) for c in key]))
    hit = (F.shiftrightunsigned("_place", 6) == F.col("_block")) & (F.expr("shiftrightunsigned(_bits, CAST(_place & 63 AS INT)) & 1") == 1)
    return placed.join(F.broadcast(bits), hit, "left_semi").drop("_place")

"""Mix sources to target weights by capped water-filling.

Every source gets a share of the wanted words in proportion to its weight, but no
more than ``max_epochs`` times the words it has; what a capped source cannot take
is shared again among the others by weight, until no source is above its cap.  A
source is then taken in whole repetitions plus a seeded part of its documents.

The part is chosen by a hash of the document's key: documents below a threshold
hash are taken once more.  The threshold is found from word counts per hash bucket,
so no source is ever sorted or gathered, however large, and the choice for a
document depends only on its key, its source and the small plan table.

Null and empty texts have size 0 and are repeated as the threshold says; a null
source is a source of its own; rows that repeat a key share its fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapis.llm.common import lookup, stored, word_count

# Hash buckets per level; two levels place the threshold to within one part in a
# million of a source.
BUCKETS = 1024


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources, ordered by code point with null last, repeating weights.

    ``sources`` has one row per source, which is what the single ordering covers.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(values, (place % len(weights) + 1).cast("int")))


def fill_level(sources: DataFrame, words: float, max_epochs: float) -> float:
    """Words per unit of weight once capped sources are clamped.

    Each pass clamps the sources that the last level puts above their cap and shares
    the rest again.  The level only rises, so it alone carries the state.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        free = cap > F.col("weight") * F.lit(level)
        got = sources.agg(
            F.sum(F.when(free, F.col("weight"))).alias("weight"),
            F.sum(F.when(~free, cap)).alias("clamped"),
        ).first()
        if not got["weight"]:
            return float("inf")
        raised = (words - (got["clamped"] or 0.0)) / got["weight"]
        if raised <= level:
            return level
        level = raised


def _bucket(key: str, seed: int, level: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), F.col(key))
    return F.shiftrightunsigned(hashed, 10 * level).bitwiseAND(BUCKETS - 1).cast("int")


def _same(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"])


def _cut(bins: DataFrame, bucket: str, wanted: str) -> DataFrame:
    """The bucket in which a source's running words pass ``wanted``, and what it misses."""
    order = Window.partitionBy("source").orderBy(bucket)
    before = F.sum("words").over(order) - F.col("words")
    missing = F.col(wanted) - F.col("before")
    found = bins.withColumn("before", before).where(missing > 0)
    return found.groupBy("source").agg(F.max_by(F.struct(bucket, missing.alias("missing"), "words"), bucket).alias("cut"))


def plan(sized: DataFrame, key: str, weigh, max_epochs: float = 3.0, words: float | None = None, seed: int = 17) -> DataFrame:
    """The mixing plan, one row per source, from rows of (key, source, size).

    ``weigh`` maps the table of sources to the same table with a ``weight`` column.
    ``words`` is the size of the mix; by default that of all sources together.
    """
    sources = stored(weigh(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-sources")
    if words is None:
        words = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level = fill_level(sources, words, max_epochs)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    targets = lookup(
        sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        .withColumn("whole", F.floor(rate).cast("int"))
        .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size")),
        "mix-targets",
    )
    bins = sized.groupBy("source", _bucket(key, seed, 0).alias("b")).agg(F.sum("size").alias("words"))
    first = lookup(
        _cut(bins.join(targets, _same(bins, targets)).select(bins["*"], "part"), "b", "part")
        .select("source", F.col("cut.b").alias("cut"), F.col("cut.missing").alias("missing")),
        "mix-cuts",
    )
    fine = (
        sized.join(first, _same(sized, first) & (_bucket(key, seed, 0) == first["cut"]))
        .groupBy(sized["source"], _bucket(key, seed, 1).alias("b"))
        .agg(F.sum("size").alias("words"), F.first("missing").alias("part"))
    )
    # The last bucket is taken when that comes nearer to the target than leaving it.
    second = _cut(fine, "b", "part").select(
        "source", (F.col("cut.b") + (F.col("cut.missing") * 2 >= F.col("cut.words")).cast("int")).alias("fine_cut")
    )
    cuts = first.join(second, _same(first, second), "left").select(first["source"], "cut", "fine_cut")
    return lookup(
        targets.join(cuts, _same(targets, cuts), "left").select(
            targets["source"], "source_size", "target", "whole",
            F.coalesce("cut", F.lit(0)).alias("cut"), F.coalesce("fine_cut", F.lit(0)).alias("fine_cut"),
        ),
        "mix-plan",
    )


def copies(mix: DataFrame, key: str, seed: int = 17) -> Column:
    """How often a row is taken, once it is joined with its source's plan row ``mix``."""
    coarse, fine = _bucket(key, seed, 0), _bucket(key, seed, 1)
    more = (coarse < mix["cut"]) | ((coarse == mix["cut"]) & (fine < mix["fine_cut"]))
    return mix["whole"] + more.cast("int")


def sizes(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Key, source and number of words of every document, stored once."""
    return stored(documents.select(key, "source", word_count(F.col("text")).alias("size")), "mix-sizes")


def taken(sized: DataFrame, mix: DataFrame, key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Per document, its source's plan and the words that the mix takes of it."""
    return sized.join(mix, _same(sized, mix)).select(
        sized[key], sized["size"], mix["source_size"], mix["target"],
        (copies(mix, key, seed) * sized["size"]).alias("taken"), sized["source"],
    )


def mix(documents: DataFrame, weigh, key: str = "doc_id", max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: every document as often as its source's plan takes it.

    Columns are those of ``documents``, whatever their names.
    """
    made = plan(sizes(documents, key), key, weigh, max_epochs, seed=seed)
    rows = documents.select(F.struct("*").alias("_row"), key, "source")
    repeated = rows.join(made, _same(rows, made)).select("_row", F.explode(F.array_repeat(F.lit(0), copies(made, key, seed))))
    return repeated.select("_row.*")

"""Exact deduplication of texts that does not gather copies, however many there are.

Texts are equal if they are the same without white space.  Copies are combined three times:
within each task before anything is sent, then in salted groups, so that the copies of one
text spread over several tasks, and then the winners of the salted groups with each other.
Every stage compares whole texts; a digest only spreads and later finds them.

Of equal texts, the row with the longest original text stays, then the one with the
smallest key; null keys come last.  Of rows that agree in all of this, exactly one stays.
Null texts count as empty, and all texts without a character are equal.  Everything runs
as built-in functions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapis.llm.common import stored

SALTS = 16

# Groups with more than this part of all rows are joined by broadcast; there are fewer
# than its inverse of them.
LARGE_PART = 0.001


def without_space(text: Column) -> Column:
    """The text without its white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def winners(documents: DataFrame, key: str, text: str, digest) -> DataFrame:
    """Rows (digest, size, length, keep_id): one per distinct text, and the document that stays."""
    content = without_space(F.col(text))
    length = F.length(F.coalesce(F.col(text), F.lit("")))
    id_ = F.col(key).cast("long")
    # Longest text, then smallest key, as one number; null counts as a key beyond all others.
    rank = length.cast("decimal(10,0)") * F.lit(Decimal(2**65)) - F.coalesce(id_.cast("decimal(20,0)"), F.lit(Decimal(2**63)))
    rows = documents.select(
        content.alias("content"), (F.spark_partition_id() % SALTS).alias("salt"),
        id_.alias("keep_id"), rank.alias("rank"), length.alias("length"),
    ).withColumn("digest", digest(F.col("content")))
    best = [F.max_by("keep_id", "rank").alias("keep_id"), F.max("rank").alias("rank"), F.max("length").alias("length")]
    salted = rows.groupBy("digest", "salt", "content").agg(F.count("*").alias("size"), *best)
    whole = salted.groupBy("digest", "content").agg(F.sum("size").alias("size"), *best)
    return whole.select("digest", "size", "length", "keep_id")


def deduplicate(documents: DataFrame, key: str = "doc_id", text: str = "text", digest=_sha256) -> DataFrame:
    """Rows (key, keep_id, group_size, kept, digest), one for every row of ``documents``.

    ``keep_id`` is the key of the row that stays of each group of equal texts.  The job
    fails if different texts share a digest.
    """
    groups = stored(winners(documents, key, text, digest), "equal-texts")
    clash = groups.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").limit(1).collect()
    if clash:
        raise ValueError("different texts share a digest")
    rows = stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"),
            digest(without_space(F.col(text))).alias("digest"), F.length(F.coalesce(F.col(text), F.lit(""))).alias("length"),
        ),
        "text-digests",
    )
    # Rows may repeat a key; the first of those that could stay does.
    first = rows.groupBy("digest", "id", "length").agg(F.min("row").alias("keep_row"))
    same = (groups["digest"] == first["digest"]) & groups["keep_id"].eqNullSafe(first["id"]) & (groups["length"] == first["length"])
    kept = stored(groups.join(first, same).select(groups["digest"], "size", "keep_id", "keep_row"), "kept-texts")
    total = kept.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") > LARGE_PART * total
    placed = rows.join(F.broadcast(kept.where(large).select("digest", "size", "keep_id", "keep_row")), "digest", "left")
    own = [F.col("id").alias(key), "keep_id", F.col("size").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"), "digest"]
    rest = placed.where("size is null").select("digest", "row", "id").join(kept.where(~large), "digest")
    return placed.where("size is not null").select(own).union(rest.select(own))

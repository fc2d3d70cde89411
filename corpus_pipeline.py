"""Prepare a training corpus: filter, clean, deduplicate, mix and encode documents.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir), works on all
rows that the step before it kept, and returns them with the columns of ``documents``;
the last returns token ids.  Null and empty texts fail the quality rules.  Ids may be
null or shared: only its text decides whether a row is a near duplicate of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapis.llm import line_dedup, mixing, quality, simhash, subword_sampling
from lapis.llm.common import documents, stored
from lapis.llm.queries import PIECE_MODEL, tokenizer_file, weigh_in_turn

# Copies of one document that are segmented together.
COPIES_AT_ONCE = 16


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    # The key tells rows apart that share an id but not their content.
    row = F.struct("doc_id", F.xxhash64("text", "lang", "source").alias("content"))
    judged = quality.verdicts(docs.select(row.alias("row"), "text", "lang", "source"), "row")
    rejected = judged.where(~F.col("kept")).select("row.doc_id", "row.content").distinct()
    same = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        F.xxhash64(docs["text"], docs["lang"], docs["source"]) == rejected["content"]
    )
    return docs.join(rejected, same, "left_anti")


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own that stays fixed, and the name of its column."""
    name = "number"
    while name in map(str.lower, docs.columns):
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "corpus-numbered-rows"), name


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove boilerplate lines from the texts; every document stays, and the first keeps its copy."""
    cleaned = line_dedup.remove_boilerplate(*numbered(docs))
    changed = F.col("n_removed") > 0
    new = {"text": F.col("text"), "n_chars": F.when(changed, F.length("text")).otherwise(F.col("row.n_chars"))}
    return cleaned.select(*[new.get(c, F.col(f"row.`{c}`")).cast(kind).alias(c) for c, kind in docs.dtypes])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the row with the smallest id of every group of near duplicates; null ids come last."""
    rows, number = numbered(docs)
    groups = simhash.near_duplicates(rows, number).join(rows.select(number, "doc_id"), number)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", number)
    first = groups.groupBy("component_id").agg(F.min(rank).alias("first")).select(f"first.{number}")
    return rows.join(first, number, "left_semi").select([F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until the sources have their target weights."""
    return mixing.mix(docs, weigh_in_turn)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One sampled segmentation of every row as vocabulary ids.

    Copies of a document get different segmentations from one draw without replacement, as
    far as there are any; after ``COPIES_AT_ONCE`` copies they start again.
    """
    copies = docs.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    taken = F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_AT_ONCE))).alias("before")
    parts = copies.select("doc_id", "text", "copies", taken)
    count = F.least(F.lit(COPIES_AT_ONCE), F.col("copies") - F.col("before"))
    return subword_sampling.sampled_segmentations(parts, tokenizer_file(PIECE_MODEL), count, fill=True)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_similar),
    ("source_mix", mix_sources),
    ("subword_encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; what each returns is written and read again."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace('_', '-')}")
    return docs

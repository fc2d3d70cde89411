"""The operators of this subpackage applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapis.llm import (
    clustering, exact_dedup, language_id, line_dedup, mixing, quality, repeats, simhash, subword_sampling, token_files, topk_search,
    toxicity,
)
from lapis.llm.common import documents

# Weights of the mix, given in turn to the sources in code-point order.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)

# Id that ends every document in the token files.
END_ID = 2

# Vocabulary of the sampled segmentations, and how many are drawn per document.
PIECE_MODEL = "piece_bpe_32k.model"
SEGMENTATIONS = 2

# Documents that score this much count as toxic.
TOXIC_FROM = 0.3

# Number of components of the embeddings that are clustered, and of centroids.
DIMENSIONS = 64
CENTROIDS = 40


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document, beside its source's size and target."""
    sized = mixing.sizes(documents(spark, tables_dir))
    made = mixing.plan(sized, "doc_id", weigh_in_turn)
    return mixing.taken(sized, made)


def weigh_in_turn(sources: DataFrame) -> DataFrame:
    return mixing.cyclic_weights(sources, SOURCE_WEIGHTS)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether it is kept."""
    return quality.verdicts(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.round("distance", 3).alias("distance"),
    )


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the token files just written."""
    manifest = token_files.write(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_files.read(manifest).withColumnRenamed("key", "doc_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    return simhash.near_duplicates(documents(spark, tables_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sampled segmentations of each document, and the text they decode to."""
    return subword_sampling.sampled_segmentations(documents(spark, tables_dir), tokenizer_file(PIECE_MODEL), SEGMENTATIONS, with_text=True)


def held_out() -> Column:
    """Whether a document is set aside for testing, by a checksum of its key."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def line_dedup_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that many sources share."""
    return line_dedup.remove_boilerplate(documents(spark, tables_dir)).select("doc_id", "n_lines", "n_removed", "text")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document."""
    texts = documents(spark, tables_dir)
    model = language_id.train_on(texts, ~held_out())
    return language_id.identify(texts, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "reliable")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document and the labelled examples it rests on."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    scored = toxicity.score(documents(spark, tables_dir), labels, ~held_out())
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence"
    )


def exact_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the greatest inner product for every fiftieth vector."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").alias("id"), topk_search.whole_numbers(F.col("embedding"), 256).alias("vector"))
    return topk_search.search(vectors.where(F.col("id") % 50 == 0), vectors, 5)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere."""
    return repeats.remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays of each group of equal texts, for every document."""
    return exact_dedup.deduplicate(documents(spark, tables_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of each embedding, by five rounds from forty centroids."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet").where(F.size("embedding") == DIMENSIONS)
    vectors = table.select(F.col("vec_id").alias("id"), topk_search.whole_numbers(F.col("embedding"), 256).alias("vector"))
    order = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    return clustering.cluster(vectors, CENTROIDS, order).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )

"""Language identification with averaged subword embeddings.

Character n-grams of the lower-cased letters are hashed to embeddings; a text is their
mean, and a linear softmax gives the language.  The model is trained by stochastic
gradient descent in numpy on a bounded sample of labelled texts.  One part of the sample
is held back to calibrate the confidence and the level below which an answer is
rejected as unsure.

Null texts and texts without a letter are ``und`` with score 0.  Without labelled texts
every answer is ``und``.  Repeated rows are answered one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapis.llm.common import lookup

UNKNOWN = "und"

# The training sample: texts per language, their greatest length, and languages.
SAMPLE_PER_LANGUAGE = 400
SAMPLE_CHARS = 20_000
SAMPLE_ROWS = 8_000
# Candidates per sampled text, so that enough are left after texts that are too long go.
SPARE = 16

GRAMS = (2, 3, 4)
BUCKETS = 1 << 16
DIMENSIONS = 16
EPOCHS = 6
RATE = 20.0

# Answers are rejected below the confidence at which this share is right.
WANTED_PRECISION = 0.99

# Characters looked at in one piece, which bounds memory for very long texts.
PIECE = 1 << 19


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def subwords(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of a text's character n-grams, piece by piece; none without letters."""
    letters = _letters()
    for at in range(0, len(text), PIECE):
        piece = text[at : at + PIECE + max(GRAMS) - 1].lower()
        codes = np.frombuffer(f" {piece} ".encode("utf-32-le", "surrogatepass"), "<u4")
        known = letters[codes]
        if not known.any():
            continue
        codes = np.where(known, codes, np.uint32(32))
        # Runs of other characters count as one space.
        codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
        found = []
        mixed = codes * np.uint32(0x9E3779B1)
        for n in range(2, max(GRAMS) + 1):
            mixed = (mixed[:-1] ^ (mixed[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[n - 1 :]
            if n in GRAMS:
                final = mixed * np.uint32(0xC2B2AE3D)
                found.append(final >> np.uint32(32 - BUCKETS.bit_length() + 1))
        yield np.concatenate(found)


@dataclass(frozen=True)
class Model:
    """Languages, their score per subword bucket, bias, temperature and rejection level."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        total, count = np.zeros(len(self.languages)), 0
        for buckets in subwords(text or "") if self.languages else ():
            total += self.table[buckets].sum(axis=0, dtype=np.float64)
            count += len(buckets)
        if not count:
            return UNKNOWN, 0.0
        chances = _softmax((total / count + self.bias) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 7) -> Model:
    """Fit the model; every fourth text calibrates it instead."""
    bags = []
    for text, label in zip(texts, labels):
        pieces = list(subwords(text))
        if pieces:
            buckets, times = np.unique(np.concatenate(pieces), return_counts=True)
            bags.append((buckets, (times / times.sum()).astype(np.float32), label))
    languages = tuple(sorted({label for *_, label in bags}))
    if not languages:
        return Model((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, 0.0)
    random = np.random.default_rng(seed)
    random.shuffle(bags)
    target = {language: i for i, language in enumerate(languages)}
    held = bags[::4] if len(bags) >= 40 else bags
    taught = [bag for i, bag in enumerate(bags) if i % 4 or held is bags]
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(len(taught)):
            buckets, share, label = taught[i]
            mean = share @ vectors[buckets]
            error = _softmax(mean @ weights + bias)
            error[target[label]] -= 1
            pull = weights @ error
            weights -= 0.05 * rate * np.outer(mean, error)
            bias -= 0.001 * rate * error
            vectors[buckets] -= rate * share[:, None] * pull
    table = vectors @ weights
    scores = np.array([share @ table[buckets] + bias for buckets, share, _ in held])
    truth = np.array([target[label] for *_, label in held])
    fits = [(-np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean(), t) for t in np.geomspace(0.1, 10, 41)]
    temperature = float(min(fits)[1])
    chances = _softmax(scores / temperature)
    order = np.argsort(-chances.max(axis=1))
    right = np.cumsum((chances.argmax(axis=1) == truth)[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= WANTED_PRECISION)
    level = float(chances.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return Model(languages, table, bias, temperature, level)


def train_on(documents: DataFrame, may_learn: Column, key: str = "doc_id") -> Model:
    """Train on a sample of the labelled documents for which ``may_learn`` holds.

    The sample takes the same documents on every run: those with the smallest hashes of
    their keys, ``SAMPLE_PER_LANGUAGE`` of each language.
    """
    labelled = documents.where(may_learn & F.col("lang").isNotNull() & (F.length("text") <= SAMPLE_CHARS))
    order = F.xxhash64(F.lit("language sample"), F.col(key))
    # Only hashes low enough for ``SPARE`` times the sample are ranked, so that the rows
    # of a frequent language that meet in one task don't grow with the corpus.
    sizes = documents.where(may_learn & F.col("lang").isNotNull()).groupBy("lang").agg(F.count("*").alias("size"))
    below = F.lit(-(2.0**63)) + F.lit(2.0**64 * SPARE * SAMPLE_PER_LANGUAGE) / F.col("size")
    low = labelled.select(key, "lang", order.alias("h")).join(lookup(sizes, "language-sizes"), "lang").where(F.col("h") <= below)
    ranked = low.select(key, "lang", "h").withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h")))
    chosen = ranked.where(F.col("n") <= SAMPLE_PER_LANGUAGE).orderBy("n", "h").limit(SAMPLE_ROWS).select(key)
    rows = labelled.join(F.broadcast(chosen.distinct()), key, "left_semi").select(key, "lang", "text").limit(SAMPLE_ROWS).collect()
    rows.sort(key=lambda r: (r[0], r["lang"], r["text"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(documents: DataFrame, model: Model, key: str = "doc_id") -> DataFrame:
    """Rows (key, lang_pred, score, reliable) for every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(x.as_py()) for x in batch.column(1)]
            languages, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), languages, scores], names=[key, "lang_pred", "score"])

    kind = dict(documents.dtypes)[key]
    found = documents.select(key, "text").mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")
    return found.withColumn("reliable", (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= model.reject_below))

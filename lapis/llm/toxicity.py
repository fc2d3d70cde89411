"""Toxicity by the nearest labelled examples under TF-IDF cosine.

A bounded sample of labelled texts gives the examples.  Terms are words and the beginnings
and ends of longer words, so a compound is found by its parts.  They are numbered by a hash
into ``TERMS`` places, so no vocabulary is kept, however large the texts are; rarely, two
terms share a place.  Inverse document frequencies come from the whole corpus.  Terms that
are more frequent in toxic examples than in others weigh more, the more so the surer the
difference is; none is left out.

Every text is compared with all examples through a block-max inverted index: examples
are cut into blocks, each with a table of the terms that are frequent in it and their
greatest weights, and a block is scored in full only if its upper bound can reach the
nearest examples.  Similar examples stand in the same blocks, so most blocks of other
languages or subjects are passed over.
The nearest vote with their similarity; the votes are calibrated on the examples themselves,
each left out in turn.

Texts without a vocabulary term, null and empty ones included, get the share of toxic
examples among such texts.  Equal similarities go to the example with the smaller key.
Rows that repeat a key are scored one by one; of an example's texts, the first counts.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapis.llm.common import stored

# Most labelled texts that serve as examples.
SAMPLE_ROWS = 12_000

# Longer words also count by their first and last so many characters.
PARTS = (4, 6)

NEIGHBOURS = 15
BLOCK = 128
# Texts compared at once.
STEP = 128
# A term is frequent in a block if more than one in so many of its examples has it.
FREQUENT = 10
# Bound of the rounding errors of products in single precision.
ROUGH = 1e-5
# Weight of the overall share beside the neighbours' votes.
PRIOR = 0.5

# Places that terms are hashed into.
TERMS = 1 << 20

# Groups of similar examples, and the frequent terms that tell them apart.
GROUPS, TELLING = 16, 256

_FACTOR = 0x9E3779B97F4A7C15


@cache
def _in_word() -> np.ndarray:
    """Whether each character belongs to words: letters, digits and underscores."""
    found = np.zeros(sys.maxunicode + 1, bool)
    found[[ord(c) for c in re.findall(r"\w", "".join(map(chr, range(sys.maxunicode + 1))))]] = True
    return found


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a factor and of its inverse modulo 2^64."""
    both = (np.full(size, x, np.uint64) for x in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    return tuple(np.r_[np.uint64(1), np.cumprod(x)] for x in both)


def numbered(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Numbers and counts of each text's terms.

    Terms are lower-cased words and, of longer words, their beginnings and ends.  The hash of
    any stretch of characters follows from two sums over all texts before its ends.
    """
    lowered = [(t or "").lower() for t in texts]
    joined = np.frombuffer("".join(f"\0{t}" for t in lowered).encode("utf-32-le", "surrogatepass") + bytes(4), np.uint32)
    power, inverse = _powers(1 << max(16, int(len(joined)).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * power[: len(joined)])]
    inside = _in_word()[joined]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    first, last = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in lowered]), first, "right")
    found = []

    def add(start: np.ndarray, end: np.ndarray, owner: np.ndarray, kind: int) -> None:
        hashed = (sums[end] - sums[start]) * inverse[start] + np.uint64(kind)
        hashed = (hashed ^ (hashed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        found.append(owner * TERMS + (hashed >> np.uint64(44)).astype(np.int64))

    add(first, last, text, 0)
    for size in PARTS:
        longer = last - first > size
        add(first[longer], first[longer] + size, text[longer], 1)
        add(last[longer] - size, last[longer], text[longer], 2)
    terms, times = np.unique(np.concatenate(found), return_counts=True)
    cuts = np.searchsorted(terms, np.arange(1, len(texts)) * TERMS)
    return list(zip(np.split((terms % TERMS).astype(np.int32), cuts), np.split(times, cuts)))


def by_likeness(matrix: np.ndarray) -> np.ndarray:
    """An order of the rows that puts similar ones together."""
    centres = matrix[:: max(1, len(matrix) // GROUPS)][:GROUPS]
    for _ in range(8):
        group = (matrix @ centres.T).argmax(axis=1)
        sums = np.stack([matrix[group == g].sum(axis=0) for g in range(len(centres))])
        centres = sums / np.maximum(np.sqrt((sums * sums).sum(axis=1, keepdims=True)), 1e-9)
    return np.argsort(group, kind="stable")


class BlockMaxIndex:
    """Exact nearest neighbours by inner product over sparse vectors of positive weights.

    Each posting is an example (``rows``), a term and its weight; the order of the
    examples breaks ties.  Terms that many examples of a block have stand in that block's
    own table, all other postings in lists by term.  Terms are renumbered from the most
    frequent on, so what is read most lies close together.
    """

    def __init__(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int, vocabulary: int):
        self.size, self.blocks = size, -(-size // BLOCK)
        self.number = np.empty(vocabulary, np.int32)
        self.number[np.argsort(-np.bincount(terms, minlength=vocabulary), kind="stable")] = np.arange(vocabulary)
        terms = self.number[terms]
        telling = np.zeros((size, min(TELLING, vocabulary)), np.float32)
        told = terms < TELLING
        telling[rows[told], terms[told]] = weights[told]
        # Rows are stored by likeness: ``outer`` gives their numbers, ``inner`` their places.
        self.outer = by_likeness(telling) if size else np.empty(0, int)
        self.inner = np.argsort(self.outer).astype(np.int32)
        rows = self.inner[rows]
        place = terms.astype(np.int64)
        place *= size
        place += rows
        order = np.argsort(place)
        del place, telling, told
        rows, terms, weights = rows[order], terms[order], weights[order].astype(np.float32)
        del order
        # Postings of one term in one block stand together.
        block = (rows // BLOCK).astype(np.int32)
        first = np.flatnonzero(np.r_[len(rows) > 0, (terms[1:] != terms[:-1]) | (block[1:] != block[:-1])])
        sizes = np.diff(np.r_[first, len(rows)])
        many = sizes * FREQUENT > BLOCK
        tabled, first, sizes = np.repeat(many, sizes), first[many], sizes[many]
        block, term = block[first], terms[first]
        # Row and weight of a posting are read together, as one number.
        self.postings = np.stack([rows[~tabled].astype(np.int32), weights[~tabled].view(np.int32)], axis=1).view(np.int64)[:, 0]
        self.starts = np.r_[0, np.cumsum(np.bincount(terms[~tabled], minlength=vocabulary))]
        often = np.unique(term)
        self.place = np.full(vocabulary, -1, np.int32)
        self.place[often] = np.arange(len(often))
        # Greatest weight of each frequent term in every block.
        self.most = np.zeros((len(often), self.blocks), np.float32)
        # Of each block: places of its frequent terms, and their weights in its examples.
        self.tables = []
        for i in range(self.blocks):
            own = np.flatnonzero(block == i)
            at = np.repeat(first[own] - np.cumsum(sizes[own]) + sizes[own], sizes[own]) + np.arange(sizes[own].sum())
            table = np.zeros((BLOCK, len(own)), np.float32)
            table[rows[at] % BLOCK, np.repeat(np.arange(len(own)), sizes[own])] = weights[at]
            self.tables.append((self.place[term[own]], table))
            self.most[self.place[term[own]], i] = table.max(axis=0)

    def nearest(
        self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, without: np.ndarray | None = None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Row numbers and products of the ``k`` best rows that share a term with each query.

        ``without`` names one row per query that does not count.
        """
        if not self.size:
            return [(np.empty(0, int), np.empty(0))] * len(queries)
        each, k = np.arange(len(queries)), min(k, self.size)
        without = None if without is None else self.inner[without]
        rare, common = np.zeros((len(queries), self.blocks * BLOCK)), np.zeros((len(queries), len(self.most)))
        for i, (query, weights) in enumerate(queries):
            query = self.number[query]
            place = self.place[query]
            common[i, place[place >= 0]] = weights[place >= 0]
            sizes = self.starts[query + 1] - self.starts[query]
            at = np.repeat(self.starts[query] - np.cumsum(sizes) + sizes, sizes)
            at += np.arange(len(at))
            found = self.postings.take(at)
            rare[i] = np.bincount(found.view(np.int32)[::2], np.repeat(weights, sizes) * found.view(np.float32)[1::2], rare.shape[1])
        if without is not None:
            rare[each, without] = 0
        total, rough = rare.astype(np.float32), common.T.astype(np.float32, order="C")
        bounds = total.reshape(len(queries), self.blocks, BLOCK).max(axis=2) + rough.T @ self.most
        # The k-th best cannot fall below that of each query's most promising block.
        least = np.zeros(len(queries), np.float32)
        enough, likely = k + (without is not None), bounds.argmax(axis=1)
        for block in np.unique(likely) if enough <= BLOCK else ():
            own, (places, table) = np.flatnonzero(likely == block), self.tables[block]
            full = total[own, block * BLOCK : (block + 1) * BLOCK] + (table @ rough.take(places, axis=0).take(own, axis=1)).T
            least[own] = np.partition(full, -enough, axis=1)[:, -enough] - ROUGH
        for block, (places, table) in enumerate(self.tables):
            near = np.flatnonzero(bounds[:, block] >= least - ROUGH)
            total[near, block * BLOCK : (block + 1) * BLOCK] += (table @ rough.take(places, axis=0).take(near, axis=1)).T
        if without is not None:
            total[each, without] = 0
        least = np.partition(total, -k, axis=1)[:, -k]
        # What may be among the best is multiplied again in full precision.
        query, best = np.nonzero((total >= least[:, None] - ROUGH) & (total > 0))
        scores = rare[query, best]
        for block in np.unique(best // BLOCK):
            some, (places, table) = np.flatnonzero(best // BLOCK == block), self.tables[block]
            scores[some] += (common[query[some, None], places] * table[best[some] % BLOCK]).sum(axis=1)
        best = self.outer[best]
        order = np.lexsort((best, -scores.round(12), query))
        return [(best[own[:k]], scores[own[:k]]) for own in np.split(order, np.searchsorted(query, each[1:]))]


@dataclass(frozen=True)
class Model:
    """Labelled examples with their terms; each task builds the index from them once."""

    numbers: np.ndarray
    times: np.ndarray
    sizes: np.ndarray
    worth: np.ndarray
    toxic: np.ndarray
    keys: np.ndarray
    share: float
    without_terms: float

    @cached_property
    def index(self) -> BlockMaxIndex:
        """The examples under their TF-IDF weights, each scaled to length one."""
        count = len(self.sizes)
        row = np.repeat(np.arange(count, dtype=np.int32), self.sizes)
        weights = (1 + np.log(self.times.astype(np.float32))) * self.worth[self.numbers]
        weights /= np.sqrt(np.bincount(row, weights * weights, count)).astype(np.float32)[row]
        return BlockMaxIndex(row, self.numbers, weights, count, TERMS)

    def vote(self, texts: list[tuple[np.ndarray, np.ndarray]], without: np.ndarray | None = None) -> list[tuple[float, np.ndarray]]:
        """Similarity-weighted share of toxic neighbours, and the neighbours, of each text."""
        queries = [(numbers, unit(times, self.worth[numbers])) for numbers, times in texts]
        found = self.index.nearest(queries, NEIGHBOURS, without)
        return [(float((s @ self.toxic[near] + PRIOR * self.share) / (s.sum() + PRIOR)), near) for near, s in found]

    def score(self, texts: list[tuple[np.ndarray, np.ndarray]], votes: np.ndarray, chances: np.ndarray) -> list[tuple[float, list[int]]]:
        """Probability of each text, from what votes stand for, and the keys of the examples that it rests on."""
        return [
            (float(np.interp(vote, votes, chances)), self.keys[near].tolist()) if len(numbers) else (self.without_terms, [])
            for (numbers, _), (vote, near) in zip(texts, self.vote(texts))
        ]


def unit(times: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """TF-IDF weights scaled to length one."""
    weights = (1 + np.log(times)) * worth
    return weights / np.sqrt((weights * weights).sum())


def rising(values: np.ndarray) -> np.ndarray:
    """Closest sequence that never falls, by pooling neighbours that do."""
    pools: list[list[float]] = []
    for value in values:
        pools.append([float(value), 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, m), (b, n) = pools[-2:]
            pools[-2:] = [[(a * m + b * n) / (m + n), m + n]]
    return np.repeat([p[0] for p in pools], [int(p[1]) for p in pools])


def marking(seen: np.ndarray, in_toxic: np.ndarray, n: int, toxic: int) -> np.ndarray:
    """Factor, one or more, by which terms weigh more that mark toxic examples.

    It grows with the log-likelihood ratio of a term's counts in ``toxic`` of ``n`` examples.
    """
    ratio = np.zeros(len(seen))
    for part, whole in ((in_toxic, toxic), (seen - in_toxic, n - toxic)):
        for count, of_all in ((part, seen), (whole - part, n - seen)):
            expected = of_all * (whole / max(1, n))
            ratio += 2 * count * np.log(np.maximum(count, 1) / np.where(count > 0, expected, 1))
    return np.sqrt(1 + np.where(in_toxic * n > seen * toxic, np.maximum(ratio, 0), 0))


def _in_steps(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Parts of batches with the numbered terms of their texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, STEP):
            part = batch.slice(at, STEP)
            yield part, numbered(part.column(text).to_pylist())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts that have each term."""
    seen = np.zeros(TERMS, np.int64)
    for _, found in _in_steps(batches, 0):
        seen += np.bincount(np.concatenate([f[0] for f in found]), minlength=TERMS)
    some = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], names=["i", "n"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, toxic, text) with numbers and counts of terms in place of the text."""
    for part, found in _in_steps(batches, 2):
        terms = [pa.array([f[i] for f in found], pa.list_(pa.int32())) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *terms], names=["key", "toxic", "numbers", "times"])


def score(documents: DataFrame, labels: DataFrame, may_learn: Column, key: str = "doc_id") -> DataFrame:
    """Rows (key, score, evidence) for every document.

    ``labels`` has the key and ``toxic``, 0 or 1; ``may_learn`` is a condition on the key
    that a label must meet to be used.  Keys are integers.
    """
    context = documents.sparkSession.sparkContext
    usable = labels.where(may_learn & F.col("toxic").isNotNull()).groupBy(key).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64(F.lit("toxicity sample"), F.col(key)), key).limit(SAMPLE_ROWS)
    # One row per key and at most SAMPLE_ROWS of them.
    texts = documents.select(key, "text").join(F.broadcast(chosen), key).groupBy(key).agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
    rows = texts.select(F.col(key).cast("long"), "toxic", "text").mapInArrow(_examples, "key long, toxic int, numbers array<int>, times array<int>")
    sample = stored(rows, "toxicity-sample")
    counted = documents.select("text").mapInArrow(_count, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.ones(TERMS)
    frequency[counted["i"].to_numpy()] = counted["n"].to_numpy()
    model = fit(sample.orderBy("key").toArrow(), np.log(1 + documents.count() / frequency))
    shared = context.broadcast(model)
    votes, chances = calibration(model, sample, shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _in_steps(batches, 1):
            made = shared.value.score(found, votes, chances)
            scores, evidence = pa.array([m[0] for m in made], pa.float64()), pa.array([m[1] for m in made], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), scores, evidence], names=[key, "score", "evidence"])

    return documents.select(key, "text").mapInArrow(run, f"`{key}` {dict(documents.dtypes)[key]}, score double, evidence array<long>")


def fit(examples: pa.Table, idf: np.ndarray) -> Model:
    """The model of examples (key, toxic, numbers, times), sorted by key."""
    toxic, keys = examples["toxic"].to_numpy().astype(float), examples["key"].to_numpy()
    numbers, times = (np.concatenate([c.flatten().to_numpy() for c in examples[n].chunks] or [np.empty(0, np.int32)]) for n in ("numbers", "times"))
    sizes = np.array([len(x) for x in examples["numbers"]], int)
    seen, in_toxic = np.zeros(TERMS), np.zeros(TERMS)
    for at, own in zip(np.cumsum(sizes).tolist(), sizes.tolist()):
        seen[numbers[at - own : at]] += 1
    for row in np.flatnonzero(toxic).tolist():
        in_toxic[examples["numbers"][row].values.to_numpy()] += 1
    worth = idf * marking(seen, in_toxic, len(toxic), int(toxic.sum()))
    share = toxic.sum() / max(1, len(toxic))
    rest = (toxic[sizes == 0].sum() + share) / ((sizes == 0).sum() + 1)
    told = sizes > 0
    small = np.min_scalar_type(int(times.max(initial=0)))
    return Model(numbers, times.astype(small), sizes[told], worth.astype(np.float32), toxic[told], keys[told], share, rest)


def calibration(model: Model, sample: DataFrame, shared) -> tuple[np.ndarray, np.ndarray]:
    """Rising votes and the chances they stand for, from each example's vote by the others."""
    if len(model.keys) < 20:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                terms = [(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(part.column(1), part.column(2))]
                own = np.searchsorted(shared.value.keys, part.column(0).to_numpy())
                votes = [vote for vote, _ in shared.value.vote(terms, own)]
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(votes, pa.float64())], names=["row", "vote"])

    # One row per example.
    found = sample.where("size(numbers) > 0").select("key", "numbers", "times").mapInArrow(run, "row long, vote double").toArrow()
    votes = np.empty(len(model.keys))
    votes[found["row"].to_numpy()] = found["vote"].to_numpy()
    order = np.argsort(votes, kind="stable")
    return votes[order], rising(model.toxic[order])

"""Exact top-k search by inner product with a pivot-distance index.

Vectors get one more component that makes all of them equally long; a query gets zero
there.  The nearest vector is then the one with the greatest inner product, and the
triangle inequality holds.  Every vector is keyed by its nearest pivot and its distance
to it, and the index keeps these in sorted blocks: thin annuli around a pivot.

Queries are searched in groups.  The annulus that a group lies in gives every query a
first k-th best score and so a radius.  Only annuli that meet the radius around a pivot
can hold better vectors; of those, only the stretch of rows within the bound is scored.
A block never outgrows ``BLOCK_ROWS``, even if a third of all vectors are equal.

Components are whole numbers.  Vectors that are null or hold a null take no part, shorter
vectors count as padded with zeros, and rows that repeat an id are found one by one.
Scores must fit into 64 bits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapis.llm.common import stored

# Pivots are chosen from at most this many vectors; every vector is indexed.
PIVOT_SAMPLE = 4096
PIVOTS = 16
BLOCK_ROWS = 2048
QUERY_ROWS = 512


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components as floor(scale * x); null for vectors with null or non-finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors, width: int) -> np.ndarray:
    made = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(made, vectors):
        row[: len(vector)] = vector
    return made


def _raised(vectors: np.ndarray, square: float) -> np.ndarray:
    """Vectors as doubles with the component that makes their squared length ``square``."""
    real = vectors.astype(float)
    return np.hstack([real, np.sqrt(np.maximum(0, square - (real * real).sum(axis=1)))[:, None]])


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points * points).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(0, squares))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; doubles are exact, and faster, while sums stay below 2^53."""
    greatest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return np.rint(a.astype(float) @ b.astype(float).T).astype(np.int64) if greatest < 2**53 else a @ b.T


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Spread pivots over a sample: each is the vector furthest from those before it."""
    chosen = [0]
    away = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < count and away.max(initial=0) > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


_BLOCK = "block string, pivot int, low double, high double, ids binary, places binary, vectors binary"


def _blocks(vectors: DataFrame, pivots: np.ndarray, square: float, width: int, size: int, query: bool) -> DataFrame:
    """Pack rows (id, vector) into blocks of one pivot each, sorted by distance to it."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = _matrix(batch["vector"], width)
            points = np.hstack([values.astype(float), np.zeros((len(values), 1))]) if query else _raised(values, square)
            away = _distances(points, pivots)
            near = away.argmin(axis=1)
            yield pd.DataFrame({"id": batch["id"], "vector": batch["vector"], "pivot": near, "place": away[np.arange(len(near)), near]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            while len(rest) > size or len(rest) and rest["pivot"].iloc[0] != rest["pivot"].iloc[-1]:
                end = min(size, int(np.searchsorted(rest["pivot"], rest["pivot"].iloc[0], "right")))
                yield row(rest[:end])
                rest = rest[end:]
        if rest is not None and len(rest):
            yield row(rest)

    def row(rows: pd.DataFrame) -> pd.DataFrame:
        places = rows["place"].to_numpy()
        arrays = (rows["id"].to_numpy(np.int64), places, _matrix(rows["vector"], width))
        made = [uuid.uuid4().hex, int(rows["pivot"].iloc[0]), places[0], places[-1], *(a.tobytes() for a in arrays)]
        return pd.DataFrame([made], columns=[c.split()[0] for c in _BLOCK.split(", ")])

    placed = vectors.mapInPandas(place, "id long, vector array<long>, pivot int, place double")
    order = ["pivot", "place", "id"]
    return stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pack, _BLOCK), "vector-blocks")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` best vectors of every query.

    Both tables have rows (id, vector) of whole numbers.  A query's own id is left out;
    ties go to the smaller id.
    """
    vectors, queries = (t.where(F.col("vector").isNotNull() & F.col("id").isNotNull()) for t in (vectors, queries))
    square_of = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size = vectors.agg(F.max(square_of).alias("square"), F.max(F.size("vector")).alias("width")).first()
    wide = queries.agg(F.max(F.size("vector"))).first()[0]
    empty = "query_id long, rank int, vec_id long, score long"
    if size["width"] is None or wide is None:
        return queries.sparkSession.createDataFrame([], empty)
    square, width = size["square"], max(size["width"], wide)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("vector").collect()
    pivots = choose_pivots(_raised(_matrix([r[0] for r in sample], width), square), PIVOTS)
    index = _blocks(vectors, pivots, square, width, BLOCK_ROWS, False)
    groups = _blocks(queries, pivots, square, width, QUERY_ROWS, True).withColumnsRenamed(
        {c.split()[0]: f"q_{c.split()[0]}" for c in _BLOCK.split(", ")}
    )

    def unpack(row, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        get = lambda name: getattr(row, prefix + name)
        ids = np.frombuffer(get("ids"), np.int64)
        return ids, np.frombuffer(get("places")), np.frombuffer(get("vectors"), np.int64).reshape(len(ids), width)

    def radii(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """From a group's home annulus: each query's k-th best score, and the reach around each pivot."""
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                (q_ids, _, q), (ids, _, x) = unpack(row, "q_"), unpack(row)
                scores = _products(q, x).astype(float)
                scores[q_ids[:, None] == ids] = -np.inf
                bar = np.sort(scores, axis=1)[:, -k] if len(ids) >= k else np.full(len(q_ids), -np.inf)
                radius = np.sqrt(np.maximum(0, (q.astype(float) ** 2).sum(axis=1) + square - 2 * bar)) * (1 + 1e-9) + 1e-3
                away = _distances(np.hstack([q.astype(float), np.zeros((len(q), 1))]), pivots)
                reach = zip((away - radius[:, None]).min(axis=0).tolist(), (away + radius[:, None]).max(axis=0).tolist())
                rows.append([row.q_block, bar.tobytes(), [(p, a, b) for p, (a, b) in enumerate(reach)]])
            yield pd.DataFrame(rows, columns=["q_block", "bar", "reach"])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Score the rows of an annulus that the triangle inequality leaves for each group."""
        for batch in batches:
            for row in batch.itertuples(index=False):
                (q_ids, _, q), (ids, places, x) = unpack(row, "q_"), unpack(row)
                bar = np.frombuffer(row.bar)
                radius = np.sqrt(np.maximum(0, (q.astype(float) ** 2).sum(axis=1) + square - 2 * bar)) * (1 + 1e-9) + 1e-3
                away = _distances(np.hstack([q.astype(float), np.zeros((len(q), 1))]), pivots[[row.pivot]])[:, 0]
                first, last = np.searchsorted(places, away - radius), np.searchsorted(places, away + radius, "right")
                some = np.flatnonzero(first < last)
                if not len(some):
                    continue
                start, end = first[some].min(), last[some].max()
                scores = _products(q[some], x[start:end])
                found = []
                for i, own in zip(some, scores):
                    hits = np.flatnonzero((own >= bar[i]) & (ids[start:end] != q_ids[i]))
                    hits = hits[_best(own[hits], ids[start:end][hits], k)]
                    found.append(pd.DataFrame({"query_id": q_ids[i], "vec_id": ids[start:end][hits], "score": own[hits]}))
                yield pd.concat(found)

    middle = F.abs(F.col("low") + F.col("high") - F.col("q_low") - F.col("q_high"))
    places = index.select("block", "pivot", "low", "high")
    # A group whose pivot has no vectors of its own starts from another annulus.
    own = groups.select("q_block", "q_pivot", "q_low", "q_high").join(places, F.col("pivot") == F.col("q_pivot"), "left")
    spare = places.agg(F.min("block")).first()[0]
    home = own.groupBy("q_block").agg(F.coalesce(F.min_by("block", middle), F.lit(spare)).alias("block"))
    reached = "q_block string, bar binary, reach array<struct<pivot: int, from: double, to: double>>"
    bounds = stored(index.join(home.join(groups, "q_block"), "block").mapInPandas(radii, reached), "search-radii")
    near = bounds.select("q_block", F.explode("reach").alias("r")).join(
        places, (F.col("r.pivot") == F.col("pivot")) & (F.col("low") <= F.col("r.to")) & (F.col("high") >= F.col("r.from"))
    )
    work = near.select("q_block", "block").join(groups.join(bounds.select("q_block", "bar"), "q_block"), "q_block")
    found = index.join(work, "block").mapInPandas(scan, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

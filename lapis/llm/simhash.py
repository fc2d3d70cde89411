"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

A document's 64-bit fingerprint holds the majority of each bit over the hashes of its
word shingles.  Documents whose fingerprints differ in at most three bits are linked,
and links are followed to connected components.

Only distinct fingerprints are compared.  With three differing bits among four blocks
of 16, one block is equal; of the other 48 bits, cut into four blocks of 12, one is
equal again.  These 28 shared bits are the topmost nodes of the index and the key by
which Spark deals out the work, so nodes stay small as the corpus grows.  Inside a node
the fingerprints are sorted by Gray rank, which puts similar ones side by side; runs of
them are factored into upper nodes that hold the bits all members share, and two nodes
are compared further only while the differences of their shared bits stay within the
bound.  A node crowded by variants of one text is cut into blocks, and every two blocks
are compared in a task of their own.  What a task finds is reduced to one link per fingerprint before it leaves.

Null and empty texts have fingerprint zero and are linked like any other.  Repeated
rows and keys are allowed; a component is named after its smallest key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapis.llm.common import lookup, stored
from lapis.llm.components import component_roots

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Members of a node, at every level of the index.
FAN_OUT = 32
# Pairs of nodes expanded at once.
STEP = 2048
# Fingerprints of a topmost node that stay together; more are cut into blocks.
BLOCK = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text over its word shingles, as an unsigned 64-bit integer."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    ends = (ends[shingle_words - 1 :] - 1).tolist() or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s:e], HASH_SEED) for s, e in zip(starts, ends)), np.uint64, len(ends))
    votes = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 65536):
        part = hashes[block : block + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(documents: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (key, fp): each document's fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([fingerprint(x.as_py() or b"", shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], names=[key, "fp"])

    texts = documents.select(key, F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, f"`{key}` {dict(documents.dtypes)[key]}, fp long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _index(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of (pattern, mask) over sorted values, from single values to the top.

    A node's mask marks the bits that all values below it share.
    """
    levels = [(values, np.full(len(values), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN_OUT:
        pattern, mask = levels[-1]
        first = np.arange(0, len(pattern), FAN_OUT)
        own = np.repeat(pattern[first], FAN_OUT)[: len(pattern)]
        levels.append((pattern[first], ~np.bitwise_or.reduceat((pattern ^ own) | ~mask, first)))
    return levels


def similar_pairs(values: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of index pairs (i < j) of Gray-sorted values within ``max_bits``."""
    levels = _index(values)
    top = len(levels[-1][0])
    stack = [(len(levels) - 1, *np.triu_indices(top))]
    while stack:
        level, a, b = stack.pop()
        pattern, mask = levels[level]
        apart = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b])
        a, b = a[apart <= max_bits], b[apart <= max_bits]
        if level == 0:
            yield a[a < b], b[a < b]
            continue
        below, size = np.arange(FAN_OUT), len(levels[level - 1][0])
        for at in range(0, len(a), STEP):
            left = (a[at : at + STEP, None, None] * FAN_OUT + below[:, None]).repeat(FAN_OUT, 2).ravel()
            right = (b[at : at + STEP, None, None] * FAN_OUT + below).repeat(FAN_OUT, 1).ravel()
            fits = (left <= right) & (right < size)
            stack.append((level - 1, left[fits], right[fits]))


def star(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links to one per node: (node, smallest node that the links reach)."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b, label[a], label[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            far = label != np.arange(len(nodes))
            return nodes[far], nodes[label[far]]
        label = new


def _link_nodes(max_bits: int):
    """Compare the fingerprints of each index node; rows arrive sorted by node."""

    def compare(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        values, ids = rows["fp"].to_numpy().view(np.uint64), rows["node"].to_numpy()
        order = np.lexsort((gray_rank(values), rows["key"].to_numpy()))
        values, ids, keys = values[order], ids[order], rows["key"].to_numpy()[order]
        edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        sizes = np.diff(edges)
        found = []
        # Nodes that fit into a leaf, all at once: each value against those after it.
        small = np.repeat(sizes <= FAN_OUT, sizes)
        left = np.repeat(edges[1:], sizes) - np.arange(len(keys)) - 1
        for step in range(1, FAN_OUT):
            i = np.flatnonzero(small & (left >= step))
            if not len(i):
                break
            i = i[np.bitwise_count(values[i] ^ values[i + step]) <= max_bits]
            found.append((ids[i], ids[i + step]))
        for at in np.flatnonzero(sizes > FAN_OUT):
            own = slice(edges[at], edges[at + 1])
            links = (np.empty(0, np.int64),) * 2
            for i, j in similar_pairs(values[own], max_bits):
                if len(i):
                    links = star(np.r_[links[0], ids[own][i]], np.r_[links[1], ids[own][j]])
            found.append(links)
        a, b = (np.concatenate([x[k] for x in found] or [np.empty(0, np.int64)]) for k in (0, 1))
        return star(a, b) if len(a) else (a, b)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            open_node = rows["key"] == rows["key"].iloc[-1]
            rest, rows = rows[open_node], rows[~open_node]
            if len(rows):
                yield pd.DataFrame(dict(zip("ab", compare(rows))))
        if rest is not None:
            yield pd.DataFrame(dict(zip("ab", compare(rest))))

    return run


def index_keys(fp):
    """The 16 topmost nodes of a fingerprint: 28 of its bits and where they stand."""
    keys = []
    for block in range(4):
        turned = F.shiftleft(fp, 16 * block).bitwiseOR(F.shiftrightunsigned(fp, 64 - 16 * block)) if block else fp
        head = F.shiftrightunsigned(turned, 48)
        for part in range(4):
            tail = F.shiftrightunsigned(turned, 36 - 12 * part).bitwiseAND(0xFFF)
            keys.append(F.shiftleft(F.lit(4 * block + part).cast("long"), 28).bitwiseOR(F.shiftleft(head, 12)).bitwiseOR(tail))
    return F.array(*keys)


def split_crowded(keyed: DataFrame, block: int = BLOCK) -> DataFrame:
    """Give fingerprints of a crowded index key one row per pair of blocks to compare.

    A key has 32 bits; the number of the pair goes above them.
    """
    crowded = keyed.groupBy("key").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    marked = keyed.join(lookup(crowded, "simhash-crowded"), "key", "left")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: F.least(i, own) * F.col("blocks") + F.greatest(i, own))
    dealt = marked.withColumn("pair", F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("long")))))
    return dealt.select("fp", "node", F.shiftleft("pair", 32).bitwiseOR(F.col("key")).alias("key"))


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, block: int = BLOCK
) -> DataFrame:
    """Rows (key, fp, component_id) for every document.

    ``component_id`` is the smallest key that links of at most ``MAX_BITS`` differing
    bits reach.  Keys must be integers.
    """
    marked = stored(fingerprints(documents, key, shingle_words), "simhash-fingerprints")
    nodes = stored(marked.groupBy("fp").agg(F.min(key).cast("long").alias("node")), "simhash-nodes")
    keyed = nodes.select("fp", "node", F.explode(index_keys(F.col("fp"))).alias("key"))
    links = split_crowded(keyed, block).repartition("key").sortWithinPartitions("key").mapInPandas(_link_nodes(MAX_BITS), "a long, b long")
    roots = component_roots(links)
    grouped = nodes.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return marked.join(grouped, "fp").select(key, "fp", "component_id")

"""Trie of the openings that conversations share, for caching and deduplicating them.

Each distinct sequence of first turns is a node.  Conversations are sorted as sequences
of turn digests, so the members of a node stand next to each other, and the number of
turns that neighbours have in common (the LCP) tells where they end.  A candidate prefix
is a conversation and a depth.  It finds the first and the last member by two independent
binary searches over a sparse table of range minima of the LCPs; no stack is kept.

The order is cut into blocks of bounded size.  A block knows its outer neighbours, so all
figures of its nodes are plain sums over members and only the few nodes that go on in
another block are added up across blocks.  Neither a very common opening nor a very common
whole conversation ever gathers in one task: only its blocks' sums do.

Null roles and texts count as empty, a null list of turns as no turns.  Conversations
without turns are members of the root alone; those without a key take no part; rows that
repeat a key count one by one.  Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapis.llm.common import lookup, stored

# Bytes of a turn's digest.
DIGEST = 16
# A block ends with the conversation that reaches so many turns or so many conversations.
BLOCK_TURNS = 1 << 17

NO_ENDS = hashlib.sha256(b"").hexdigest()

_BLOCK = "block long, ids binary, lengths binary, path binary, sizes binary, first binary, last binary"
_FIGURES = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_PART = f"{_FIGURES}, name binary, parent_name binary, ends_from long, ends binary"


def turn_lists(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Rows (key, turns): the turns (role, text) of each conversation, ordered by ``turn``.

    A null ``turn`` comes first; equal ones are ordered by role and text.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    listed = turns.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
    return listed.select(key, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


class RangeMinimum:
    """Minima of all stretches of an array whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            half, below = 1 << len(self.levels) - 1, self.levels[-1]
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def run(self, start: np.ndarray, floor: np.ndarray, step: int) -> np.ndarray:
        """How many values from ``start`` on, rightwards (1) or leftwards (-1), are at least ``floor``."""
        length = np.zeros_like(start)
        for k in range(len(self.levels) - 1, -1, -1):
            place = start + step * length - ((1 << k) - 1 if step < 0 else 0)
            some = np.flatnonzero((place >= 0) & (place < len(self.levels[k])))
            some = some[self.levels[k][place[some]] >= floor[some]]
            length[some] += 1 << k
        return length

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each stretch, both ends included."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k, values in enumerate(self.levels):
            own = level == k
            found[own] = np.minimum(values[first[own]], values[last[own] - (1 << k) + 1])
        return found


def common_turns(path: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number of leading turns that each conversation shares with the next."""
    most, same = np.minimum(lengths[:-1], lengths[1:]), np.zeros(len(lengths) - 1, np.int64)
    active = np.flatnonzero(most > 0)
    while len(active):
        a, b = (path[first[active + i] + same[active]] for i in (0, 1))
        active = active[(a == b).all(axis=1)]
        same[active] += 1
        active = active[same[active] < most[active]]
    return same


def _names(path: bytes, depth: int) -> list[bytes]:
    """Digests of the first 0, 1, ... ``depth`` turns of a path."""
    running = hashlib.sha256()
    found = [running.digest()]
    for at in range(0, depth * DIGEST, DIGEST):
        running.update(path[at : at + DIGEST])
        found.append(running.copy().digest())
    return found


def block_nodes(ids: np.ndarray, lengths: np.ndarray, path: bytes, sizes: np.ndarray, before: bytes | None, after: bytes | None) -> dict:
    """The nodes of a block of sorted conversations, as columns; see ``shared_openings``.

    ``path`` holds the digests of all turns and ``sizes`` their lengths; ``before`` and
    ``after`` are the paths of the conversations next to the block, null where it ends.
    A node that goes on beyond the block gets a name, by which its parts are merged.
    """
    n = len(ids)
    around = [len(before or b"") // DIGEST, *lengths, len(after or b"") // DIGEST]
    whole = np.frombuffer((before or b"") + path + (after or b""), np.uint64).reshape(-1, 2)
    common = common_turns(whole, np.cumsum([0, *around[:-1]]), np.array(around))
    common[0], common[n] = (c if x is not None else -1 for c, x in ((common[0], before), (common[n], after)))

    # Candidates: each conversation from the depth at which it leaves the one before it.
    leaves_at = np.r_[0, common[1:n]]
    count = lengths - leaves_at + 1
    base = np.cumsum(count) - count
    owner = np.repeat(np.arange(n), count)
    depth = np.arange(len(owner)) - base[owner] + leaves_at[owner]
    between = RangeMinimum(common[1:n])
    left = owner - between.run(owner - 1, depth, -1)
    right = owner + between.run(owner, depth, 1)
    home = base[left] + depth - leaves_at[left]

    node = np.flatnonzero(left == owner)
    left, right, depth = left[node], right[node], depth[node]
    above = np.where(node > 0, home[node - 1], 0)
    new = (node > 0) & ((left > 0) | (depth > common[0]))
    children = np.bincount(above[new], minlength=len(owner))

    first = np.cumsum(lengths) - lengths
    total = np.r_[0, np.cumsum(sizes)]
    shared = total[first + np.maximum(common[:n], 0)] - total[first]
    sums = np.r_[0, np.cumsum(shared)]
    passed = total[first[left] + np.maximum(depth - 1, 0)] - total[first[left]]
    goes_back = (left == 0) & (common[0] >= depth)
    saved = sums[right + 1] - sums[left + 1] - (right - left) * passed + np.where(goes_back, shared[0] - passed, 0)
    ended = np.r_[0, np.cumsum(common[1:] < lengths)]
    least = RangeMinimum(ids).least(left, right)
    by_place = np.zeros(len(owner), np.int64)
    by_place[node] = least

    # Conversations of equal turns follow each other by id; the first of them owns their node.
    repeats = np.r_[False, (common[1:n] == lengths[1:]) & (lengths[1:] == lengths[:-1])]
    starts = np.flatnonzero(~repeats)
    stops = dict(zip(starts.tolist(), [*starts[1:].tolist(), n]))
    goes_on = goes_back | (right == n - 1) & (common[n] >= depth)
    end_path = path[first[-1] * DIGEST :]
    names = [_names(path, max(0, common[0])), _names(end_path, max(0, common[n]))]
    digests, blobs, starts_at, own, parents = [NO_ENDS] * len(node), [None] * len(node), [None] * len(node), [None] * len(node), [None] * len(node)
    for i in np.flatnonzero(depth == lengths[left]).tolist():
        members = ids[left[i] : stops[int(left[i])]]
        joined = ",".join(map(str, members.tolist())).encode()
        if goes_on[i]:
            blobs[i], starts_at[i] = joined, int(members[0])
        else:
            digests[i] = hashlib.sha256(joined).hexdigest()
    named: dict[int, bytes] = {}
    for i in np.flatnonzero(goes_on).tolist():
        own[i] = named[int(node[i])] = names[0 if goes_back[i] else 1][depth[i]]
    if named:
        for i in np.flatnonzero(np.isin(above, list(named)) & (node > 0)).tolist():
            parents[i] = named[int(above[i])]
    return {
        "depth": depth, "conv_id": least, "parent_conv_id": pa.array(by_place[above], mask=depth == 0),
        "n_convs": right - left + 1, "n_children": children[node], "n_leaves": ended[right + 1] - ended[left],
        "saved_tokens": saved, "ends_sha256": digests, "name": pa.array(own, pa.binary()),
        "parent_name": pa.array(parents, pa.binary()), "ends_from": pa.array(starts_at, pa.int64()), "ends": pa.array(blobs, pa.binary()),
    }


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted conversations (id, path, sizes) as blocks."""
    from pyspark import TaskContext

    number, rows, turns = TaskContext.get().partitionId() << 32, [], 0

    def block() -> pa.RecordBatch:
        ids, paths, sizes = zip(*rows)
        arrays = np.array(ids, np.int64), np.array([len(p) // DIGEST for p in paths], np.int64), np.concatenate(sizes).astype(np.int64)
        made = [number, arrays[0].tobytes(), arrays[1].tobytes(), b"".join(paths), arrays[2].tobytes(), paths[0], paths[-1]]
        kinds = [pa.int64()] + [pa.binary()] * 6
        return pa.RecordBatch.from_arrays([pa.array([m], k) for m, k in zip(made, kinds)], names=[c.split()[0] for c in _BLOCK.split(", ")])

    for batch in batches:
        sizes = batch.column(2)
        values, edges = sizes.flatten().to_numpy(), np.cumsum([0, *(len(s) for s in sizes)])
        for i, (key, path) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
            rows.append((key, path, values[edges[i] : edges[i + 1]]))
            turns += len(path) // DIGEST + 1
            if turns >= BLOCK_TURNS:
                yield block()
                number, rows, turns = number + 1, [], 0
    if rows:
        yield block()


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each block, joined with the paths next to it."""
    for batch in batches:
        for ids, lengths, path, sizes, before, after in zip(*(c.to_pylist() for c in batch.columns)):
            made = block_nodes(*(np.frombuffer(x, np.int64) for x in (ids, lengths)), path, np.frombuffer(sizes, np.int64), before, after)
            table = pa.RecordBatch.from_pydict(made)
            for at in range(0, table.num_rows, 10_000):
                yield table.slice(at, 10_000)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each node, which come sorted by name and by their first end."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for name, parts in groupby(rows, itemgetter("name")):
        ends, some, made = hashlib.sha256(), False, None
        for part in parts:
            if part["ends"] is not None:
                ends.update(b"," + part["ends"] if some else part["ends"])
                some = True
            if made is None:
                made = part
                continue
            made["conv_id"] = min(made["conv_id"], part["conv_id"])
            for figure in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                made[figure] += part[figure]
        made |= {"ends_sha256": ends.hexdigest(), "ends": None, "ends_from": None}
        kinds = {"ends_sha256": pa.string(), "name": pa.binary(), "parent_name": pa.binary(), "ends": pa.binary()}
        yield pa.RecordBatch.from_pydict({k: pa.array([v], kinds.get(k, pa.int64())) for k, v in made.items()})


def shared_openings(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per distinct sequence of first turns, from rows (key, turns).

    ``turns`` lists structs (role, text).  A node is told by ``depth`` and ``conv_id``, its
    smallest member; ``parent_conv_id`` is that of its parent, null for the root.  ``n_convs``
    counts members, ``n_children`` children and ``n_leaves`` childless nodes below or at the
    node.  ``saved_tokens`` are the characters that the subtree need not hold again because
    members share them.  ``ends_sha256`` is the SHA-256 of the members that end at the node,
    as ascending numbers joined by commas.
    """
    text = lambda value: F.coalesce(value, F.lit(""))
    digest = lambda t: F.substring(
        F.sha2(F.concat(F.length(text(t["role"])).cast("string"), F.lit(":"), text(t["role"]), text(t["text"])), 256), 1, 2 * DIGEST
    )
    turns = F.coalesce("turns", F.array().cast(dict(conversations.dtypes)["turns"]))
    paths = stored(
        conversations.where(F.col(key).isNotNull()).select(
            F.col(key).cast("long").alias("id"),
            F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
            F.transform(turns, lambda t: F.length(text(t["text"]))).alias("sizes"),
        ),
        "conversation-paths",
    )
    blocks = stored(paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id").mapInArrow(_pack, _BLOCK), "conversation-blocks")
    # One row per block, so this order covers few rows.
    order = Window.orderBy("block")
    beside = blocks.select("block", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    joined = blocks.join(beside, "block").select("ids", "lengths", "path", "sizes", "before", "after")
    parts = stored(joined.mapInArrow(_nodes, _PART), "opening-parts")
    open_parts = parts.where("name is not null").repartition("name").sortWithinPartitions("name", "ends_from")
    merged = stored(open_parts.mapInArrow(_merge, _PART), "merged-openings")
    closed = parts.where("name is null").union(merged)
    parents = lookup(merged.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("merged_parent")), "opening-parents")
    below = closed.where("parent_name is not null").join(parents, "parent_name")
    figures = [c.split()[0] for c in _FIGURES.split(", ")]
    return closed.where("parent_name is null").select(figures).union(
        below.select([F.col("merged_parent") if c == "parent_conv_id" else F.col(c) for c in figures])
    )

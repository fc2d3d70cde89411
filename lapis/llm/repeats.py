"""Remove long passages that occur more than once in the corpus.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts somewhere
else.  A suffix array of every position would be hundreds of times the corpus, so only
anchors are kept: in every stretch of ``LENGTH`` bytes, the 128-byte gram with the
smallest hash.  Equal stretches have equal anchors, wherever they stand.

Anchors whose gram occurs once are dropped.  The others are grouped by gram; occurrences
with the same surroundings are combined, and the distinct surroundings of a gram form an
enhanced suffix array: sorted by what follows, with the lengths of common prefixes.  A
scan with a stack walks its tree of common-prefix intervals from the deepest up.  Where
intervals meet, their members are merged in the order of what precedes them, so that
each meets the member that agrees with it furthest to the left while they differ further
on.  This gives every occurrence the largest repeat around its anchor, not just that
with a neighbour in the array.

A gram with more than ``MAX_GROUP`` distinct surroundings is not gathered: its stretches
are counted one by one instead, with the same result.

Null texts count as empty.  Rows that repeat a key and text are occurrences of their own.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapis.llm.common import stored

LENGTH = 400
GRAM = 128
MARGIN = LENGTH - GRAM
MAX_GROUP = 30_000

# Bytes hashed at once, and the part of a longer text that is looked at in one piece.
BLOCK = 1 << 20

_MULTIPLY, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position, by joining halves."""
    hashes, size = _BYTES[data], 1
    while size < GRAM:
        joined = hashes[:-size] * _MULTIPLY
        joined += hashes[size:]
        joined ^= joined >> np.uint64(29)
        joined *= _MIX
        hashes, size = joined, 2 * size
    return hashes


def _first_least(hashes: np.ndarray) -> np.ndarray:
    """Position of the smallest hash, the first of equal ones, in each stretch."""
    width = MARGIN + 1
    packed = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        packed = np.minimum(packed[:-size], packed[size:])
        size *= 2
    if size < width:
        packed = np.minimum(packed[: len(packed) - width + size], packed[width - size :])
    return (packed & np.uint64(0xFFFFFFFF)).astype(np.int64)


def anchors(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of (text number, position, gram hash, hash of surroundings, bytes before, bytes from)."""
    block, size = [], 0
    for number, text in enumerate(texts):
        for start in range(0, len(text) - LENGTH + 1, BLOCK):
            end = min(start + BLOCK, len(text) - LENGTH + 1)
            low, high = max(0, start - MARGIN), min(len(text), end + 2 * LENGTH)
            block.append((number, low, start, end, len(text), text[low:high]))
            size += high - low
            if size >= BLOCK:
                yield _block_anchors(block)
                block, size = [], 0
    if block:
        yield _block_anchors(block)


def _block_anchors(block) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b"".join(piece[-1] for piece in block), np.uint8)
    numbers, lows, starts, ends, lengths = np.array([piece[:-1] for piece in block], np.int64).T
    bases = np.cumsum([0, *(len(piece[-1]) for piece in block[:-1])])
    hashes = gram_hashes(data)
    least = _first_least(hashes)
    wanted = np.zeros(len(least), bool)
    for a, b in zip((bases + starts - lows).tolist(), (bases + ends - lows).tolist()):
        wanted[a:b] = True
    places = least[wanted]
    places = places[np.r_[True, places[1:] != places[:-1]]]
    piece = np.searchsorted(bases, places, "right") - 1
    at = places - bases[piece] + lows[piece]
    before = np.minimum(at, MARGIN)
    after = np.minimum(lengths[piece] - at, LENGTH)
    # The surroundings are covered by grams, the last of which may overlap the one before.
    around = (before * 1024 + after).astype(np.uint64) * _MULTIPLY
    for step in range(0, MARGIN + LENGTH, GRAM):
        spot = np.minimum(places - before + step, places + after - GRAM)
        around = (around ^ hashes[spot]) * _MIX
        around ^= around >> np.uint64(31)
    return numbers[piece], at, hashes[places].view(np.int64), around.view(np.int64), before, after


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high - 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def largest_repeats(contexts: list[tuple[bytes, bytes]]) -> list[tuple[int, int]]:
    """Bytes before and from the anchor that each context repeats of any other.

    ``contexts`` are distinct pairs: what precedes the anchor, last byte first, and what
    follows from its first byte on.  (0, 0) stands for no repeat of ``LENGTH`` bytes.
    """
    reach = [(0, 0)] * len(contexts)
    by_left = sorted(range(len(contexts)), key=lambda i: contexts[i][0])
    rank = {i: r for r, i in enumerate(by_left)}

    def meet(a: int, b: int, depth: int) -> None:
        a, b = by_left[a], by_left[b]
        left = common(contexts[a][0], contexts[b][0])
        if left + depth >= LENGTH:
            for i in (a, b):
                reach[i] = (max(reach[i][0], left), max(reach[i][1], depth))

    def merge(some: list[int], more: list[int], depth: int) -> list[int]:
        if len(some) < len(more):
            some, more = more, some
        for member in more:
            at = bisect_left(some, member)
            if at:
                meet(some[at - 1], member, depth)
            if at < len(some):
                meet(member, some[at], depth)
            some.insert(at, member)
        return some

    order = sorted(range(len(contexts)), key=lambda i: contexts[i][1])
    open_intervals: list[tuple[int, list[int]]] = []
    for i, following in zip(order, [*order[1:], None]):
        depth = -1 if following is None else common(contexts[i][1], contexts[following][1])
        members = [rank[i]]
        while open_intervals and open_intervals[-1][0] >= depth:
            deeper, waiting = open_intervals.pop()
            members = merge(waiting, members, deeper)
        open_intervals.append((depth, members))
    return reach


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x.as_py() or b"" for x in batch.column(2)]
        for number, *found in anchors(texts):
            columns = [batch.column(0).take(pa.array(number)), batch.column(1).take(pa.array(number))]
            columns += [pa.array(x, kind) for x, kind in zip(found, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "version", "at", "gram", "around", "before", "after"])


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each wanted anchor of a text."""
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column(0), batch.column(1)):
            text = text.as_py()
            for w in wanted.as_py():
                at = w["at"]
                rows.append((w["gram"], w["around"], w["many"], text[at - w["before"] : at][::-1], text[at : at + w["after"]]))
        columns = list(zip(*rows)) or [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["gram", "around", "many", "left", "right"])


def _scan_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Largest repeats of each gram's contexts; rows arrive sorted by gram."""

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        grams = rows["gram"].to_numpy()
        edges = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1], True]).tolist()
        contexts = list(zip(rows["left"], rows["right"]))
        found = np.array([r for a, b in zip(edges, edges[1:]) for r in largest_repeats(contexts[a:b])]).reshape(-1, 2)
        made = pd.DataFrame({"gram": grams, "around": rows["around"].to_numpy(), "back": found[:, 0], "on": found[:, 1]})
        return made[made["on"] > 0]

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows["gram"] == rows["gram"].iloc[-1]
        rest = rows[last]
        if not last.all():
            yield scan(rows[~last])
    if rest is not None:
        yield scan(rest)


def _single_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every stretch around an anchor, by its hash and the bytes it has before the anchor."""
    for batch in batches:
        for gram, around, left, right in zip(batch["gram"], batch["around"], batch["left"], batch["right"]):
            text, at = left[::-1] + right, len(left)
            starts = np.arange(max(0, at - MARGIN), min(at, len(text) - LENGTH) + 1)
            hashes = [xxhash.xxh64_intdigest(text[s : s + LENGTH]) for s in starts.tolist()]
            yield pd.DataFrame({"gram": gram, "around": around, "back": at - starts, "stretch": np.array(hashes, np.uint64).view(np.int64)})


def repeated_spans(documents: DataFrame, key: str = "doc_id", max_group: int = MAX_GROUP) -> DataFrame:
    """Rows (key, version, spans) for texts with repeats; spans are [from, to) in bytes and may overlap."""
    texts = _versions(documents, key)
    schema = "key long, version long, at long, gram long, around long, before int, after int"
    found = stored(texts.mapInArrow(_find_anchors, schema), "repeat-anchors")
    # Grouped sides are stored before they are joined: Spark then splits the rows of a
    # frequent gram among tasks instead of dealing them out with the groups.
    again = stored(found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "repeat-grams")
    repeated = stored(found.join(again, "gram"), "repeat-candidates")
    one = F.min(F.struct("key", "version", "at", "before", "after")).alias("one")
    places = stored(repeated.groupBy("gram", "around").agg(F.count("*").alias("n"), one), "repeat-places")
    # The same surroundings twice: all of them repeat.
    whole = places.where((F.col("n") > 1) & (F.col("one.before") + F.col("one.after") >= LENGTH)).select(
        "gram", "around", F.col("one.before").alias("back"), F.col("one.after").alias("on")
    )
    several = stored(places.groupBy("gram").agg(F.count("*").alias("m")).where("m > 1"), "repeat-groups")
    wanted = places.join(several, "gram").select("gram", "around", (F.col("m") > max_group).alias("many"), "one.*")
    listed = wanted.groupBy("key", "version").agg(F.collect_list(F.struct("gram", "around", "many", "at", "before", "after")).alias("wanted"))
    contexts = stored(
        texts.join(listed, ["key", "version"]).select("text", "wanted")
        .mapInArrow(_cut_contexts, "gram long, around long, many boolean, left binary, right binary"),
        "repeat-contexts",
    )
    few = contexts.where(~F.col("many")).repartition("gram").sortWithinPartitions("gram")
    scanned = few.mapInPandas(_scan_groups, "gram long, around long, back long, on long")
    stretches = stored(
        contexts.where("many").mapInPandas(_single_stretches, "gram long, around long, back long, stretch long"), "repeat-stretches"
    )
    same = ["gram", "back", "stretch"]
    counted = stretches.join(stretches.groupBy(*same).agg(F.count("*").alias("n")).where("n > 1"), same)
    counted = counted.select("gram", "around", "back", (LENGTH - F.col("back")).alias("on"))
    reach = whole.union(scanned).union(counted).groupBy("gram", "around").agg(F.max("back").alias("back"), F.max("on").alias("on"))
    reach = stored(reach, "repeat-reach")
    span = F.struct((F.col("at") - F.col("back")).alias("from"), (F.col("at") + F.col("on")).alias("to"))
    return repeated.join(reach, ["gram", "around"]).groupBy("key", "version").agg(F.collect_set(span).alias("spans"))


def _versions(documents: DataFrame, key: str) -> DataFrame:
    """Key, hash of the text and the text as bytes; the first two name a text."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return documents.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("version"), text.alias("text"))


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The bytes outside all spans, and how many runs the spans form."""
    kept, at, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x.as_py() for x in batch.column(1)]
        spans = [[(s["from"], s["to"]) for s in x.as_py() or ()] for x in batch.column(2)]
        made = [cut(text, some) for text, some in zip(texts, spans)]
        sizes = pa.array([len(t) for t in texts], pa.int64())
        kept, runs = pa.array([m[0] for m in made], pa.binary()), pa.array([m[1] for m in made], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), sizes, runs, kept], names=["key", "n_bytes", "n_spans", "kept"])


def remove_repeats(documents: DataFrame, key: str = "doc_id", max_group: int = MAX_GROUP) -> DataFrame:
    """Rows (key, n_bytes, n_spans, kept): every text's length, removed runs and remaining bytes."""
    spans = repeated_spans(documents, key, max_group)
    joined = _versions(documents, key).join(spans, ["key", "version"], "left").select("key", "text", "spans")
    return joined.mapInArrow(_remove, "key long, n_bytes long, n_spans long, kept binary").withColumnRenamed("key", key)

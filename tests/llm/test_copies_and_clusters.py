"""Exact duplicates, centroid clusters and shared openings against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import ODD, documents, prose
from pyspark.sql import functions as F

from lapis.llm import clustering, exact_dedup, prefix_trie


def test_exact_duplicates_match_plain_groups(spark):
    text = prose(1, 50)
    rows = ODD + [(i, text.replace(" ", " " * (1 + i % 3)), "en", "a") for i in range(300)]
    rows += [(None, text, "en", "a"), (None, "only without an id", "en", "a"), (1000, "a b", "en", "a"), (1001, "ab", "en", "a")]
    groups = defaultdict(list)
    for i, t, _, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i))
    expected = sorted((str(i), str(min(g)[2]), len(g)) for g in groups.values() for _, _, i in g)
    found = exact_dedup.deduplicate(documents(spark, rows).repartition(7)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) == len({bytes(r.digest) for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_different_texts_of_one_digest_are_not_mixed(spark):
    rows = documents(spark, [(1, "abc", "en", "a"), (2, "xyz", "en", "a")])
    with pytest.raises(ValueError):
        exact_dedup.deduplicate(rows, digest=lambda content: F.length(content)).collect()


def test_clusters_match_all_distances(spark):
    draw = np.random.default_rng(4)
    vectors = np.r_[draw.integers(-9, 9, (500, 3)), np.repeat([[1, 2, 3]], 300, axis=0)]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)] + [(900, None, "x", 1), (None, [1, 2, 3], "x", 1)]
    table = spark.createDataFrame(rows, "id long, vector array<long>, cluster string, distance int")
    found = clustering.cluster(table.repartition(5), 12, F.col("id"), rounds=4).collect()
    centroids = vectors[:12].copy()
    for step in range(5):
        away = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        for c in set(nearest) if step < 4 else ():
            centroids[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    least = away.min(axis=1)
    expected = [(i, c, d, least[nearest == c].sum(), least.sum(), centroids[c].tolist()) for i, (c, d) in enumerate(zip(nearest, least))]
    assert sorted(tuple(r) for r in found) == expected


def test_few_and_no_vectors_to_cluster(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "id long, vector array<long>")
    assert {(r.id, r.cluster, r.distance) for r in clustering.cluster(table, 40, F.col("id")).collect()} == {(1, 0, 0), (2, 0, 0)}
    assert clustering.cluster(table.limit(0), 40, F.col("id")).count() == 0


def plain_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members, below = defaultdict(list), defaultdict(set)
    for i in sorted(conversations):
        for d in range(len(conversations[i]) + 1):
            members[conversations[i][:d]].append(i)
            if d:
                below[conversations[i][: d - 1]].add(conversations[i][:d])
    rows = []
    for node, own in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(i) for i in own if conversations[i] == node)
        rows.append((
            len(node), own[0], members[node[:-1]][0] if node else None, len(own), len(below[node]),
            sum(not below[n] for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows)


# Small blocks let nodes, and conversations of equal turns, go on over many of them.
@pytest.mark.parametrize("block_turns", [prefix_trie.BLOCK_TURNS, 9, 1])
def test_openings_match_a_plain_trie(block_turns):
    # Made-up chat turns.
    draw = np.random.default_rng(5)
    turns = [("user", "hello"), ("assistant", "hello"), ("user", "çé \U0001f600"), ("", ""), ("user", "a longer question")]
    made = {i: tuple(turns[k] for k in draw.integers(0, 5, draw.integers(0, 6)) % 3) for i in range(150)}
    made |= {i: (turns[0], turns[3], turns[4]) for i in range(200, 260)} | {300: (), 301: tuple(turns[1:2] * 70), 302: tuple(turns[1:2] * 69)}
    path = lambda c: b"".join(hashlib.md5(repr(t).encode()).digest() for t in c)
    rows = sorted((path(c), i) for i, c in made.items())
    blocks, size = [[]], 0
    for row in rows:
        if size >= block_turns:
            blocks.append([])
            size = 0
        blocks[-1].append(row)
        size += len(made[row[1]]) + 1
    parts = []
    for before, block, after in zip([None, *blocks], blocks, [*blocks[1:], None]):
        ids = np.array([i for _, i in block])
        lengths = np.array([len(made[i]) for i in ids])
        sizes = np.array([len(t[1]) for i in ids for t in made[i]], np.int64)
        nodes = prefix_trie.block_nodes(
            ids, lengths, b"".join(p for p, _ in block), sizes, before and before[-1][0], after and after[0][0]
        )
        parts += prefix_trie.pa.RecordBatch.from_pydict(nodes).to_pylist()
    assert (len(blocks) == 1) == all(p["name"] is None for p in parts)
    open_parts = sorted((p for p in parts if p["name"]), key=lambda p: (p["name"], p["ends_from"] or 0))
    merged = []
    if open_parts:
        kinds = {"ends_sha256": "string", "name": "binary", "parent_name": "binary", "ends": "binary"}
        batch = prefix_trie.pa.RecordBatch.from_pydict(
            {k: prefix_trie.pa.array([p[k] for p in open_parts], kinds.get(k, "int64")) for k in open_parts[0]}
        )
        merged = [row for b in prefix_trie._merge(iter([batch])) for row in b.to_pylist()]
    parent = {m["name"]: m["conv_id"] for m in merged}
    names = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = [{**p, "parent_conv_id": parent.get(p["parent_name"], p["parent_conv_id"])} for p in [*merged, *(p for p in parts if not p["name"])]]
    assert sorted(tuple(p[n] for n in names) for p in found) == plain_trie(made)


def test_openings_of_a_table(spark):
    # Made-up chat turns, with a null turn number, role and text, and columns whose names could clash.
    rows = [(i, t, "user", f"turn {t}" if t < 3 else f"{i}", "x") for i in range(40) for t in range(5)]
    rows += [(50, 0, "user", "turn 0", "x"), (50, None, None, None, "x"), (51, None, "", "", "x"), (51, 7, "user", "turn 0", "x"), (None, 0, "user", "x", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(3)
    listed = prefix_trie.turn_lists(turns)
    extra = spark.createDataFrame([(60, []), (61, None)], "conv_id long, turns array<struct<role: string, text: string>>")
    found = prefix_trie.shared_openings(listed.union(extra)).collect()
    plain = {i: (*((("user", f"turn {t}")) for t in range(3)), ("user", str(i)), ("user", str(i))) for i in range(40)}
    plain |= {50: (("", ""), ("user", "turn 0")), 51: (("", ""), ("user", "turn 0")), 60: (), 61: ()}
    names = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(tuple(r[n] for n in names) for r in found) == plain_trie(plain)
    assert prefix_trie.shared_openings(listed.limit(0)).count() == 0
    assert exact_dedup.deduplicate(documents(spark, [])).count() == 0

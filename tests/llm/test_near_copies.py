"""SimHash groups, repeated passages and boilerplate lines against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from corpus_rows import ODD, documents, prose
from pyspark.sql import functions as F

from lapis.llm import line_dedup, repeats, simhash


def plain_fingerprint(text: str | None) -> int:
    words = ("" if text is None else "".join(c.lower() if c.isascii() else c for c in text)).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [simhash.BLOCK, 3])
def test_simhash_components_match_all_pairs(spark, block):
    base = prose(1, 400)
    rows = ODD + [(i, prose(i, 60), "en", "a") for i in range(20, 60)]
    rows += [(100 + i, base + " extra" * (i % 3), "en", "a") for i in range(40)]
    fps = [plain_fingerprint(t) for _, t, _, _ in rows]
    root = {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(fps):
        for j in range(i):
            if (a ^ fps[j]).bit_count() <= 3:
                low, high = sorted((find(rows[i][0]), find(rows[j][0])))
                root[high] = low
    expected = sorted((r[0], fp, find(r[0])) for r, fp in zip(rows, fps))
    found = simhash.near_duplicates(documents(spark, rows), block=block).collect()
    assert sorted((r.doc_id, r.fp & (1 << 64) - 1, r.component_id) for r in found) == expected


def test_blocks_of_a_crowded_node_all_meet(spark):
    crowd = spark.range(40).select(F.col("id").alias("fp"), F.col("id").alias("node"), F.lit((15 << 28) + 7).alias("key"))
    alone = crowd.limit(4).withColumn("key", F.lit(8).cast("long"))
    rows = simhash.split_crowded(crowd.union(alone), 9).collect()
    tasks = defaultdict(set)
    for r in rows:
        tasks[r.key].add(r.fp)
    assert len(tasks.pop(8)) == 4
    assert all(key & (1 << 32) - 1 == (15 << 28) + 7 for key in tasks) and max(map(len, tasks.values())) < 40
    assert all(any({a, b} <= own for own in tasks.values()) for a in range(40) for b in range(a))


def test_gray_index_finds_every_similar_pair():
    draw = np.random.default_rng(3)
    values = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = values ^ (np.uint64(1) << draw.integers(0, 64, 300).astype(np.uint64))
    values = np.unique(np.r_[values, near, near ^ np.uint64(0b1010), near ^ np.uint64(0b11110000)])
    values = values[np.argsort(simhash.gray_rank(values))]
    found = {(int(i), int(j)) for a, b in simhash.similar_pairs(values) for i, j in zip(a, b)}
    apart = np.bitwise_count(values[:, None] ^ values[None, :])
    i, j = np.nonzero(np.triu(apart <= 3, 1))
    assert found == set(zip(i.tolist(), j.tolist()))


def plain_removal(texts: list[bytes], width: int = 400) -> list[tuple[int, int, str]]:
    starts = defaultdict(int)
    for text in texts:
        for i in range(len(text) - width + 1):
            starts[text[i : i + width]] += 1
    out = []
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - width + 1):
            if starts[text[i : i + width]] > 1:
                gone[i : i + width] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum() + (len(text) > 0 and gone[0]))
        out.append((len(text), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("max_group", [repeats.MAX_GROUP, 4])
def test_repeated_passages_match_every_window(spark, max_group):
    passage, other = prose(11, 120), prose(12, 75)
    rows = [r for r in ODD if r[0] != 905]
    rows += [(i, f"{prose(200 + i, 40)} {passage} {prose(300 + i, 30)}", "en", "a") for i in range(6)]
    rows += [(10, passage[:399], "en", "a"), (11, passage[5:405], "en", "a"), (12, f"{other} {other} end", "en", "a")]
    rows += [(13, "a" * 1500, "en", "a"), (14, "é" * 450 + "x", "en", "a"), (15, "ab" * 199, "en", "a")]
    expected = plain_removal([(t or "").encode() for _, t, _, _ in rows])
    found = repeats.remove_repeats(documents(spark, rows), max_group=max_group).collect()
    actual = sorted((r.doc_id, r.n_bytes, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found)
    assert actual == sorted((r[0], *e) for r, e in zip(rows, expected))


def test_boilerplate_lines_match_plain_counts(spark):
    rows = ODD + [(i, f"own {i}\nshared by all \n\nby nine" if i % 12 < 9 else f"own {i}\n shared by all", "en", f"s{i % 12}") for i in range(48)]
    sites, first = defaultdict(set), {}
    for i, text, _, source in rows:
        for line in (text or "").split("\n"):
            sites[line.strip()].add(source or "")
            first[line.strip()] = min(i, first.get(line.strip(), i))

    def clean(i, text):
        if text is None:
            return None
        keep = [x for x in text.split("\n") if not x.strip() or len(sites[x.strip()]) < 10 or first[x.strip()] == i]
        return "\n".join(keep)

    found = line_dedup.remove_boilerplate(documents(spark, rows)).collect()
    order = lambda pair: (pair[0], pair[1] or "")
    assert sorted(((r.doc_id, r.text) for r in found), key=order) == sorted(((r[0], clean(r[0], r[1])) for r in rows), key=order)
    assert sum(r.n_removed for r in found) == 47


def test_empty_tables(spark):
    none = documents(spark, [])
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert line_dedup.remove_boilerplate(none).count() == 0

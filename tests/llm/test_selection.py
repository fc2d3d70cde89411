"""Vector search, source mixing, quality rules and the two learned classifiers."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from corpus_rows import ODD, documents, prose
from pyspark.sql import functions as F

from lapis.llm import language_id, mixing, quality, topk_search, toxicity
from lapis.llm.queries import held_out, weigh_in_turn

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_search_matches_all_products(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(400, 8)).round(1)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (1004, [0.0] * 8)]
    table = spark.createDataFrame(rows, "id long, v array<double>").select("id", topk_search.whole_numbers(F.col("v"), 256).alias("vector"))
    found = topk_search.search(table.where("id % 50 = 0"), table, 5).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows if i < 400 or i == 1004}
    expected = []
    for q in [i for i in whole if i % 50 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r)[:4] for r in found) == sorted(expected)


def test_mix_meets_its_targets(spark):
    rows = [(10_000 + i, prose(i, 20), "en", "abc"[i % 3] if i % 10 else None) for i in range(3000)] + ODD
    rows += [(5000 + i, prose(i, 15), "en", "tiny") for i in range(40)]
    table = documents(spark, rows)
    sized = mixing.sizes(table)
    found = mixing.taken(sized, mixing.plan(sized, "doc_id", weigh_in_turn)).toPandas()
    assert len(found) == len(rows)
    assert found["size"].sum() == sum(len(WORD.findall(t or "")) for _, t, _, _ in rows)
    assert (found["taken"] <= 3 * found["size"]).all()
    per = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (per["target"] <= 3 * per["size"] + 1e-6).all()
    assert abs(per["target"].sum() - found["size"].sum()) < 1e-3
    largest = found.groupby("source", dropna=False)["size"].max()
    assert ((per["taken"] - per["target"]).abs() <= largest + 20).all()
    mixed = Counter(r.doc_id for r in mixing.mix(table, weigh_in_turn).select("doc_id").collect())
    some = found[(found["size"] > 0) & (found["doc_id"] != 906)]
    assert all(mixed[i] * s == t for i, s, t in zip(some["doc_id"], some["size"], some["taken"]))


def plain_counts(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_outliers(spark):
    rows = [(i, prose(i, 100 + i % 90), "en", "a") for i in range(400)] + ODD
    rows += [(1000 + i, " ".join("#$%<>|&*" + w for w in prose(i, 90).split()), "en", "a") for i in range(5)]
    rows += [(1100, "one two three four\n" * 30, "en", "a"), (1101, "a b c a b c d\x1fe\n\na b c", "en", "a")]
    found = quality.verdicts(documents(spark, rows)).collect()
    counts = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert counts == sorted((i, *plain_counts(t or "")) for i, t, _, _ in rows)
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id for r in found if r.kept}
    assert kept >= set(range(400))
    assert not kept & set(range(1000, 1101))


def test_texts_of_repeated_lines_are_rejected(spark):
    # Made-up texts: every own word is followed by the same two lines, so no three words recur.
    menu = "\n".join(f"{word}\nhome\ncontact" for word in prose(8, 60).split())
    refrain = "\n".join(f"{prose(50 + i, 12)}\n{'a short refrain' if i % 5 == 0 else prose(90 + i, 9)}" for i in range(20))
    rows = [(i, prose(i, 100 + i % 90), "en", "a") for i in range(400)] + [(1000, menu, "en", "a"), (1001, refrain, "en", "a")]
    found = {r.doc_id: r for r in quality.verdicts(documents(spark, rows)).where("doc_id >= 1000").collect()}
    assert not found[1000].base_failed and not found[1000].kept and found[1001].kept


def test_distances_match_a_plain_estimate(spark):
    rows = [(i, prose(i, 60 + 7 * i % 300), "en", "a") for i in range(300)]
    rows += [(300 + i, prose(i, 70) + " #$%" * (3 + i), "en", "a") for i in range(60)]
    found = quality.verdicts(documents(spark, rows)).orderBy("doc_id").toPandas()
    x = found[list(quality.FEATURES)].to_numpy()
    low, centre, high = np.quantile(x, [0.25, 0.5, 0.75], axis=0)
    inverse = np.diag(1 / np.maximum(quality.FLOORS, (high - low) / 1.349) ** 2)
    for _ in range(60):
        away = x - centre
        squares = np.einsum("ni,ij,nj->n", away, inverse, away)
        core = x[squares <= np.sort(squares)[int(quality.CORE * len(x)) - 1]]
        centre, spread = core.mean(axis=0), quality._WIDEN * np.cov(core.T, bias=True)
        inverse = np.linalg.inv(spread + np.diag(np.maximum(0, np.square(quality.FLOORS) - np.diag(spread))))
    away = x - centre
    plain = np.sqrt(np.einsum("ni,ij,nj->n", away, inverse, away))
    assert np.allclose(found["distance"], plain, rtol=0.05, atol=0.05)


def test_language_sample_is_that_of_the_lowest_hashes(spark, monkeypatch):
    rows = [(i, f"text {i}", "en" if i % 3 else "de", "a") for i in range(3000)] + [(1, "text again", "fr", "a")]
    monkeypatch.setattr(language_id, "SAMPLE_PER_LANGUAGE", 20)
    monkeypatch.setattr(language_id, "train", lambda texts, labels: sorted(zip(texts, labels)))
    table = documents(spark, rows)
    hashed = table.select("doc_id", "text", "lang", F.xxhash64(F.lit("language sample"), "doc_id").alias("h")).collect()
    expected = []
    for lang in ("de", "en", "fr"):
        expected += sorted((r.h, r.doc_id) for r in hashed if r.lang == lang)[:20]
    # A key in the sample brings all its rows.
    chosen = {i for _, i in expected}
    assert language_id.train_on(table, F.lit(True)) == sorted((r.text, r.lang) for r in hashed if r.doc_id in chosen)


def test_language_on_held_out_documents(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.train_on(table, ~held_out())
    scored = language_id.identify(table, model).join(table, "doc_id").where(held_out() & F.col("lang").isNotNull())
    assert scored.where("lang_pred != 'und'").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.95
    odd = {r.doc_id: r for r in language_id.identify(documents(spark, ODD), model).collect()}
    assert [odd[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in odd.values())


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_toxicity_on_held_out_documents(spark, data_root, size):
    table, labels = (spark.read.parquet(f"{data_root}/{size}/{t}.parquet") for t in ("documents", "labels"))
    every = table.unionByName(documents(spark, ODD).select(table.columns).withColumn("doc_id", F.col("doc_id") + 10_000_000))
    found = toxicity.score(every, labels, ~held_out())
    assert found.count() == table.count() + len(ODD)
    assert found.where("score is null or score < 0 or score > 1").count() == 0
    tested = found.join(labels, "doc_id").where(held_out() & F.col("toxic").isNotNull()).toPandas()
    toxic, clean = (tested.loc[tested["toxic"] == x, "score"].to_numpy() for x in (1, 0))
    ahead = (toxic[:, None] > clean).mean() + (toxic[:, None] == clean).mean() / 2
    assert ahead >= 0.9


def test_nearest_examples_match_all_products():
    draw = np.random.default_rng(2)
    matrix = draw.random((700, 300)) * (draw.random((700, 300)) < np.linspace(0.005, 0.5, 300))
    matrix = matrix.astype(np.float32).astype(float)
    matrix[400:420] = matrix[3]
    rows, terms = np.nonzero(matrix)
    index = toxicity.BlockMaxIndex(rows, terms, matrix[rows, terms], 700, 300)
    queries = [(np.flatnonzero(row), row[row > 0]) for row in matrix[:100]]
    for i, (best, scores) in enumerate(index.nearest(queries, 15, np.arange(100))):
        products = matrix @ matrix[i]
        products[i] = 0
        expected = np.lexsort((np.arange(700), -products.round(12)))[:15]
        assert best.tolist() == expected.tolist()
        assert np.allclose(scores, products[expected])


def test_terms_of_one_subject_stand_in_tables():
    # Twenty subjects of 128 examples; each term is common within one subject but rare overall.
    draw = np.random.default_rng(3)
    subject = np.repeat(np.arange(20), 128)
    matrix = (draw.random((2560, 200)) < 0.9) * (subject[:, None] == np.arange(200) // 10) * draw.integers(1, 9, (2560, 200)) / 8
    rows, terms = np.nonzero(matrix)
    index = toxicity.BlockMaxIndex(rows, terms, matrix[rows, terms], 2560, 200)
    assert len(index.postings) < len(rows) / 4
    queries = [(np.flatnonzero(row), row[row > 0]) for row in matrix[::100]]
    for row, (best, _) in zip(matrix[::100], index.nearest(queries, 15)):
        assert best.tolist() == np.lexsort((np.arange(2560), -(matrix @ row)))[:15].tolist()


def test_toxicity_compares_all_terms(spark):
    # Made-up texts; no word is frequent enough to mark toxic texts by itself.
    rows = [(i, f"{prose(i, 30)} topic{i // 4} matter{i // 4}", "en", "a") for i in range(80)]
    labels = spark.createDataFrame([(i, int(i // 4 % 4 == 0)) for i in range(80) if i % 4], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score(documents(spark, rows), labels, F.lit(True)).collect()}
    assert all(found[i].evidence and found[i].evidence[0] // 4 == i // 4 for i in range(0, 80, 4))

"""The corpus pipeline stage by stage, on a small corpus with odd rows."""

from __future__ import annotations

from collections import Counter

from corpus_rows import ODD, documents, prose
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rows = [(i, f"{prose(i, 120)}\nshared line", "en", f"s{i % 12}") for i in range(120)]
    rows += [(500 + i, rows[3][1], "en", "s1") for i in range(10)] + ODD
    table = docs = documents(spark, rows)
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "")
        if name != "subword_encoding":
            assert out.dtypes == table.dtypes
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        sizes.append(docs)
    good, lines, single, mixed, encoded = sizes
    kept = sorted(r.doc_id for r in good.collect())
    assert set(range(120)) <= set(kept) and not {900, 901, 902, 903, 904} & set(kept)
    assert kept.count(906) == 3
    assert lines.count() == good.count()
    assert lines.where("text like '%shared line'").count() == 1
    assert lines.where("length(text) != n_chars").count() == 0
    ids = sorted(r.doc_id for r in single.collect())
    # Rows with id 906 hold two different texts.
    assert ids.count(906) == 2 and len(set(ids)) == len(ids) - 1
    assert not set(range(500, 510)) & set(ids)
    assert set(range(120)) <= set(ids)
    assert encoded.count() == mixed.count() > 0


def test_empty_corpus(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), "").count() == 0


def test_near_duplicates_go_by_text_not_by_id(spark):
    # Made-up texts: two without an id, three that share one, and copies of some of them.
    texts = [prose(i, 60) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[4])]
    rows += [(7, texts[4]), (3, texts[2]), (None, texts[3]), (None, texts[0])]
    table = documents(spark, [(i, text, "en", "a") for i, text in rows])
    kept = corpus_pipeline.keep_one_of_similar(spark, table, "").collect()
    expected = [(None, texts[0]), (None, texts[1]), (3, texts[2]), (7, texts[3]), (7, texts[4])]
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(expected)


def test_rows_without_an_id_lose_shared_lines(spark):
    # Made-up texts without ids, and a column named like one of the stage.
    table = documents(spark, [(None, f"{prose(i, 20)}\nshared line", "en", f"s{i}") for i in range(30)]).withColumn("number", F.lit("own"))
    found = corpus_pipeline.drop_shared_lines(spark, table, "").collect()
    assert sum(r.text.endswith("shared line") for r in found) == 1 and {r.number for r in found} == {"own"}


def test_columns_survive_whatever_their_names(spark):
    table = documents(spark, [(i, prose(i % 3, 60), "en", "a") for i in range(6)]).withColumn("_row", F.col("doc_id") * 10)
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, table, "")
        assert found.columns == table.columns and all(r._row == 10 * r.doc_id and r.row == 1 for r in found.collect()), name


def test_copies_of_a_document_are_segmented_differently(spark):
    rows = [(1, prose(1, 60), "en", "a")] * 3 + [(2, prose(2, 60), "en", "a")] + [(None, "a", "en", "a")] * 40 + [(3, None, "en", "a")] * 2
    found = corpus_pipeline.encode(spark, documents(spark, rows), "").collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _, _, _ in rows)
    assert len({tuple(r.pieces) for r in found if r.doc_id == 1}) == 3
    assert len({tuple(r.pieces) for r in found if r.doc_id is None}) == 2

"""Token-id files and sampled segmentations: exact round trips."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
from corpus_rows import ODD, documents, prose
from tokenizers import Tokenizer

from lapis.llm import subword_sampling, token_files


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_hold_what_the_tokenizer_gives(spark):
    rows = [r for r in ODD if r[0] != 906] + [(i, prose(i, 50) + "'s  <|endoftext|>\n\n 12", "en", "a") for i in range(30)]
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected, start = [], 0
    for i, text, _, _ in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = token_files.read(token_files.write(documents(spark, rows), path, 2)).collect()
    assert sorted(tuple(r)[:4] for r in found) == expected


def test_letters_are_learned_once_for_all_marks_and_lines():
    encoder = token_files.Encoder(vocabulary("byte_bpe_50k.json"))
    texts = [
        "Un zorbel, zorbel### zorbel&&&\nzorbel.\nÉté zorbel", "", " ", "\n", "a\n", "\nzorbel", "x  y\n\nz", "It's 'so' l'été, don'' x's'", "русский, 中文。 ª ʰ x² 12,3 _a_ (b)",
    ]
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for group in (texts, *([t] for t in texts)):
        found = [np.frombuffer(x, encoder.dtype).tolist() if x else [] for x in encoder(group)]
        assert found == [expected[texts.index(t)] for t in group]
    assert encoder([]) == []
    assert "zorbel" in encoder.after_space and {"###", "&&&", "\n"} <= set(encoder.verbatim)


def test_segmentations_are_distinct_and_decode_to_the_text(spark):
    model = vocabulary("piece_bpe_32k.model")
    rows = ODD + [(i, prose(i, 20), "en", "a") for i in range(20)]
    texts = {(i, t or "") for i, t, _, _ in rows}
    drawn = subword_sampling.sampled_segmentations(documents(spark, rows), model, 4, with_text=True)
    found = subword_sampling.decoded(drawn.withColumnRenamed("text", "same"), model).collect()
    again = subword_sampling.sampled_segmentations(documents(spark, rows[::-1]).repartition(3), model, 4).collect()
    plain = lambda rows: sorted((r.doc_id, r.sample, tuple(r.pieces)) for r in rows)
    assert plain(found) == plain(again)
    by_text = {}
    for r in found:
        assert r.text == r.same and r.log_prob <= 0 and r.log_inclusion <= 0
        by_text.setdefault((r.doc_id, r.text), []).append(tuple(r.pieces))
    assert set(by_text) == texts
    assert by_text[900, ""] == by_text[901, ""] == [()]
    # The repeated row gets the same segmentations twice.
    repeated = by_text.pop((906, prose(6, 80)))
    assert sorted(repeated[:4]) == sorted(repeated[4:]) or len(set(repeated)) == 4
    assert all(len(set(v)) == len(v) for v in by_text.values())
    assert all(len(by_text[i, prose(i, 20)]) == 4 for i in range(20))


def every_segmentation(words: subword_sampling.Vocabulary, text: str) -> dict[tuple, float]:
    """All ways to write a short text in pieces, with their chances."""
    model = words.model
    chance = {model.id_to_piece(int(i)): c * math.exp(-4 * len(model.id_to_piece(int(i)))) for i, c in zip(words.piece, words.chance) if i >= 0}
    id_of = {p: model.piece_to_id(p) for p in chance}

    def ways(rest: str):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in chance:
                yield from (((id_of[rest[:n]], *more), chance[rest[:n]] * c) for more, c in ways(rest[n:]))

    found = dict(ways(model.normalize(text)))
    total = sum(found.values())
    return {k: v / total for k, v in found.items()}


def test_short_texts_give_every_segmentation_once():
    words = subword_sampling.Vocabulary(vocabulary("piece_bpe_32k.model"))
    for text in ("a", "on", "the", "ingots"):
        expected = every_segmentation(words, text)
        [found] = subword_sampling.sample(words, [text], [9], [200])
        assert len(found) == len(expected) < 200
        for pieces, log_prob, log_inclusion in found:
            assert math.isclose(log_prob, math.log(expected[tuple(pieces.tolist())]), rel_tol=1e-9, abs_tol=1e-12)
            assert log_inclusion == 0


def test_inclusion_chances_make_up_for_what_is_not_drawn():
    words = subword_sampling.Vocabulary(vocabulary("piece_bpe_32k.model"))
    chances, draws = every_segmentation(words, "ingots"), 6000
    seen, weighed = Counter(), Counter()
    for own in subword_sampling.sample(words, ["ingots"] * draws, list(range(draws)), [3] * draws):
        for n, (pieces, log_prob, log_inclusion) in enumerate(own):
            seen[n, tuple(pieces.tolist())] += 1
            weighed[tuple(pieces.tolist())] += math.exp(log_prob - log_inclusion) / draws
    assert math.isclose(sum(weighed.values()), 1, abs_tol=0.02)
    for pieces, chance in chances.items():
        assert abs(seen[0, pieces] / draws - chance) < 4 * math.sqrt(chance / draws) + 1e-3
        assert abs(weighed[pieces] - chance) < 0.02


def test_empty_tables(spark):
    none = documents(spark, [])
    assert token_files.read(token_files.write(none, vocabulary("byte_bpe_50k.json"), 2)).count() == 0
    assert subword_sampling.sampled_segmentations(none, vocabulary("piece_bpe_32k.model"), 2).count() == 0

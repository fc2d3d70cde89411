"""Sampled SentencePiece segmentations without replacement, and their decoding.

A text has very many segmentations into pieces of a vocabulary.  This draws ``k``
distinct ones with the probabilities of a unigram model, by Gumbel top-k: give every
segmentation its log-probability plus a Gumbel draw and take the largest.  None of them
is listed.  The greatest perturbed value of any *set* of segmentations can be drawn from
the set's total probability alone, so a best-first (A-star) search keeps sets in order
of that value, takes the best, draws its winner and splits the rest into new sets: those
that agree with the winner up to some word and differ there.

Pieces never span words, so the lattice of a text is a chain of word lattices.  Texts are
taken in groups of bounded size.  The lattices of a group's distinct words are built
together, character by character over all words at once, and words are drawn backwards
through them in the same way.  Nothing is kept from one group to the next, so memory is
bounded by the group, or by its longest text.

The probability that a segmentation is among the ``k`` drawn follows from the next
perturbed value that was not taken; it is given as a logarithm, since it underflows for
long texts.  All draws depend on the seed and the row's key only, so rows that repeat a key
and a text get the same segmentations.  Null and empty texts have one segmentation, without
pieces; texts with fewer than ``k`` give all they have, however unlikely.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts are taken in groups of about so many characters.
GROUP_CHARS = 1 << 19

SPACE = chr(0x2581)
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_STEP, _A, _B = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))

_vocabularies: dict[str, Vocabulary] = {}


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit counters into independent-looking numbers."""
    x = (x ^ (x >> np.uint64(30))) * _A
    x = (x ^ (x >> np.uint64(27))) * _B
    return x ^ (x >> np.uint64(31))


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers in the open interval (0, 1)."""
    return ((_mix(keys) >> np.uint64(12)).astype(float) + 0.5) * 2.0**-52


class Vocabulary:
    """A SentencePiece vocabulary as a trie of its pieces.

    A unigram vocabulary has log-probabilities.  One made by merging has ranks in their
    place, which are taken as the ranks of Zipf's law.  Characters without a piece are
    written as their bytes.

    An edge of the trie leads from the piece beginnings that one edge spells to those one
    character longer, so it is found by that edge's number and the character.
    """

    def __init__(self, path: str):
        model = self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        usable = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        scores = np.array([model.get_score(i) for i in usable])
        if (scores == np.round(scores)).all():
            scores = -np.log(2.7 - scores)
            scores -= np.log(np.exp(scores).sum())
        pieces = {model.id_to_piece(i): (i, s) for i, s in zip(usable, scores.tolist())}
        self.longest = max(map(len, pieces), default=1)
        characters = sorted({c for p in pieces for c in p})
        code = {c: i for i, c in enumerate(characters)}
        # Code points beyond the last one of a piece share the last place, which is none's.
        self.code = np.full(max(map(ord, characters), default=0) + 2, -1, np.int32)
        self.code[[ord(c) for c in characters]] = np.arange(len(characters))
        self.count = len(characters)
        self.rare = math.exp(float(scores.min(initial=0.0)) + 4)
        beginnings = [""] + sorted({p[:n] for p in pieces for n in range(1, len(p) + 1)}, key=lambda p: (len(p), p))
        number = {p: i for i, p in enumerate(beginnings)}
        edges = np.array([number[p[:-1]] * self.count + code[p[-1]] for p in beginnings[1:]], np.int64)
        order = np.argsort(edges)
        self.edges, self.leads_to = edges[order], order + 1
        self.first = np.array([number[c] for c in characters], np.int64)
        # A constant factor per character cancels out and keeps the sums near one.
        found = [pieces.get(p) for p in beginnings]
        self.chance = np.array([math.exp(f[1] + 4 * len(p)) if f else 0.0 for p, f in zip(beginnings, found)])
        self.piece = np.array([f[0] if f else -1 for f in found], np.int32)
        self.spelled = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        written = [b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, i in self.spelled.items():
            written[i] = bytes([byte])
        self.letters = np.frombuffer(b"".join(written) or b" ", np.uint8)
        self.sizes = np.fromiter(map(len, written), np.int64, len(written))
        self.starts = np.cumsum(self.sizes) - self.sizes

    @staticmethod
    def of(path: str) -> Vocabulary:
        """The vocabulary of a file, loaded once per process."""
        return _vocabularies.get(path) or _vocabularies.setdefault(path, Vocabulary(path))

    def spell_out(self, found: np.ndarray) -> np.ndarray:
        """Piece ids of trie nodes; negative numbers stand for characters and become their bytes."""
        odd = np.flatnonzero(found < 0)
        if not len(odd):
            return self.piece[found]
        characters, own = np.unique(-1 - found[odd], return_inverse=True)
        unknown = self.model.unk_id()
        spelled = [[self.spelled.get(b, unknown) for b in chr(c).encode("utf-8", "replace")] if self.spelled else [unknown] for c in characters.tolist()]
        sizes = np.array([len(x) for x in spelled])
        lengths = np.ones(len(found), np.int64)
        lengths[odd] = sizes[own]
        pieces = np.repeat(self.piece[np.maximum(found, 0)], lengths)
        first = (np.cumsum(lengths) - lengths)[odd]
        for byte in range(sizes.max()):
            some = sizes[own] > byte
            pieces[first[some] + byte] = np.array([x[byte] if len(x) > byte else 0 for x in spelled], np.int32)[own[some]]
        return pieces

    def decode(self, pieces: np.ndarray, edges: np.ndarray) -> pa.Array:
        """The texts that pieces stand for, without the space put before each; ``edges`` part the pieces by text."""
        sizes = self.sizes[pieces]
        ends = np.cumsum(sizes)
        text = self.letters[np.repeat(self.starts[pieces] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        places = np.r_[0, ends][edges]
        first = places[:-1][places[:-1] < places[1:]]
        spaces = first[text[first] == 32]
        places = places - np.searchsorted(spaces, places)
        found = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(np.delete(text, spaces))])
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:  # pieces that are not a whole text, such as a lone byte
            return pa.array([x.decode("utf-8", "replace") for x in found.to_pylist()], pa.string())


class Lattices:
    """The lattices of a set of words.

    Words are numbered from the longest on, and the characters of all words are stored by
    their place in the word, so those of one place stand together.  ``parts`` holds, for
    each character and piece length, how likely the last piece up to there has that length;
    ``nodes`` tells which piece it is.
    """

    def __init__(self, vocabulary: Vocabulary, words: set[str]):
        ordered = sorted(words, key=len, reverse=True)
        self.number = {w: i for i, w in enumerate(ordered)}
        self.lengths = np.fromiter(map(len, ordered), np.int64, len(ordered))
        longest = int(self.lengths[0]) if len(ordered) else 0
        reach = len(ordered) - np.searchsorted(self.lengths[::-1], np.arange(1, longest + 2))
        self.start = np.r_[0, np.cumsum(reach[:-1])]
        text = np.frombuffer("".join(ordered).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(ordered)), self.lengths)
        place = np.arange(len(text)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        characters = np.empty(len(text), np.int64)
        characters[self.start[place] + owner] = text
        matches = self._match(vocabulary, characters, np.repeat(np.arange(longest), reach[:-1]), reach)
        width = max((size for size, (at, _) in enumerate(matches, 1) if len(at)), default=1)
        self.parts, self.nodes = np.zeros((len(text), width)), np.zeros((len(text), width), np.int32)
        for size, (at, node) in enumerate(matches[:width]):
            self.parts[at, size], self.nodes[at, size] = vocabulary.chance[node], node
        single = self.parts[:, 0] == 0
        self.parts[single, 0], self.nodes[single, 0] = vocabulary.rare, -1 - characters[single]
        # Sums over short rows are products with these, which is much faster.
        self.ones, self.up_to = np.ones(width), np.triu(np.ones((width, width)))
        before = np.zeros((len(ordered), width))
        before[:, 0] = 1
        for i in range(longest):
            some = reach[i]
            own = self.parts[self.start[i] : self.start[i] + some]
            own *= before[:some]
            total = (own @ self.ones)[:, None]
            own /= total
            before[:some, 1:] = before[:some, :-1] / total

    def _match(self, vocabulary: Vocabulary, characters: np.ndarray, place: np.ndarray, reach: np.ndarray) -> list[tuple]:
        """For each length, where pieces end and which: a walk of the trie from every character at once."""
        found = []
        code = vocabulary.code[np.minimum(characters, len(vocabulary.code) - 1)].astype(np.int64)
        at = np.flatnonzero(code >= 0)
        node = vocabulary.first[code[at]]
        for size in range(vocabulary.longest):
            if size:
                wanted = node * vocabulary.count + code[at]
                edge = np.minimum(np.searchsorted(vocabulary.edges, wanted), len(vocabulary.edges) - 1)
                keep = (vocabulary.edges[edge] == wanted) & (code[at] >= 0)
                at, node = at[keep], vocabulary.leads_to[edge[keep]]
            whole = vocabulary.piece[node] >= 0
            found.append((at[whole], node[whole]))
            here = place[at]
            keep = at - self.start[here] < reach[here + 1]
            at, node = (at + reach[here])[keep], node[keep]
        return found

    def draw(self, words: np.ndarray, keys: np.ndarray):
        """Draw a segmentation of every word.

        Returns all trie nodes in order, the number per word and log-probabilities.
        """
        left, active = self.lengths[words], np.arange(len(words))
        count, chance = np.zeros(len(words), np.int64), np.zeros(len(words))
        steps = []
        while len(active):
            keys = keys + _STEP
            at = self.start[left[active] - 1] + words[active]
            parts = self.parts[at]
            sums = parts @ self.up_to
            size = np.argmax(sums >= (_uniform(keys) * sums[:, -1])[:, None], axis=1)
            steps.append((active, count[active], self.nodes[at, size]))
            count[active] += 1
            chance[active] += _log_part(parts, size)
            left[active] -= size + 1
            more = left[active] > 0
            active, keys = active[more], keys[more]
        ends = np.cumsum(count)
        found = np.empty(ends[-1] if len(ends) else 0, np.int32)
        for active, place, nodes in steps:
            found[ends[active] - 1 - place] = nodes
        return found, count, chance

    def others(self, word: int, excluded: list[tuple[int, ...]]):
        """The chance of a word's segmentations that are not excluded, and how to draw one.

        Follows the excluded ones from the end of the word.  Where a path leaves them, all
        that lies before it is free, so the chances only add up and none is lost to rounding.
        """
        states, choices = [(int(self.lengths[word]), 0, excluded)], []
        for left, done, along in states:
            own = []
            for node, size, _ in self._last(word, left):
                same = [e for e in along if e[-1 - done] == node]
                if same and size == left:
                    continue
                own.append((size, len(states) if same else None))
                if same:
                    states.append((left - size, done + 1, same))
            choices.append(own)
        total = [0.0] * len(states)
        part = lambda left, size: float(self.parts[self.start[left - 1] + word, size - 1])
        chance = lambda left, size, state: part(left, size) * (1.0 if state is None else total[state])
        for i in range(len(states) - 1, -1, -1):
            total[i] = sum(chance(states[i][0], *c) for c in choices[i])

        def draw(key: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            left, state, found, log_chance = states[0][0], 0, [], 0.0
            keys = np.array([key], np.uint64)
            while left:
                options = [(size, None) for _, size, _ in self._last(word, left)] if state is None else choices[state]
                keys = keys + _STEP
                sums = np.cumsum([chance(left, *o) for o in options])
                size, state = options[int(np.searchsorted(sums[:-1], float(_uniform(keys)[0]) * sums[-1], "right"))]
                at = self.start[left - 1] + word
                found.append(self.nodes[at, size - 1])
                log_chance += float(_log_part(self.parts[[at]], np.array([size - 1]))[0])
                left -= size
            return np.array(found[::-1], np.int32), np.array([len(found)]), np.array([log_chance])

        return total[0], draw

    def _last(self, word: int, left: int) -> list[tuple[int, int, float]]:
        """The pieces that can end a word's first ``left`` characters: node, length and chance."""
        at = self.start[left - 1] + word
        return [(int(self.nodes[at, i]), int(i) + 1, float(self.parts[at, i])) for i in np.flatnonzero(self.parts[at])]


def _log_part(parts: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Logarithm of one of each row's parts, which add up to 1; the rows are used up.

    Exact near 1 as well, where it is the sum of the other parts that counts.
    """
    each = np.arange(len(parts))
    own = parts[each, place]
    parts[each, place] = 0
    rest = parts @ np.ones(parts.shape[1])
    return np.where(rest < 0.5, np.log1p(-np.minimum(rest, 0.5)), np.log(own))


class _Search:
    """The open sets of one text: (value, sample, word, excluded segmentations of the word)."""

    def __init__(self, key: int):
        self.key, self.open, self.samples = key, [], []

    def split(self, sample: int, start: int, excluded: list, others: float | None, value: float, keep: int) -> None:
        """Add the sets that agree with a sample up to each word from ``start`` on and differ there.

        At ``start`` they differ from the ``excluded`` too; ``others`` is what chance that leaves.
        """
        pieces, counts, chances = self.samples[sample]
        if start >= len(chances):
            return
        before = np.r_[0.0, np.cumsum(chances)[:-1]][start:]
        rest = -np.expm1(chances[start:])
        if others is not None:
            rest[0] = others
        some = np.flatnonzero(rest > 0)
        if not len(some):
            return
        draws = _uniform(np.uint64(self.key) + _STEP * (np.uint64((sample + 1) << 40) + (some + start).astype(np.uint64)))
        free = before[some] + np.log(rest[some]) - np.log(-np.log(draws))
        values = np.minimum(free, value) - np.log1p(np.exp(-np.abs(free - value)))
        for i in np.argsort(-values, kind="stable")[:keep].tolist():
            word = int(some[i]) + start
            first = int(counts[:word].sum())
            own = tuple(pieces[first : first + counts[word]].tolist())
            self.open.append((float(values[i]), sample, word, [*(excluded if word == start else []), own]))
        self.open.sort(key=lambda o: -o[0])
        del self.open[keep:]


def sample(vocabulary: Vocabulary, texts: list[str], seeds: list[int], counts: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text, ``counts`` distinct segmentations: pieces, log-probability, log of the inclusion probability."""
    words = [_WORDS.findall(t) for t in vocabulary.model.normalize(texts)] if texts else []
    lattices = Lattices(vocabulary, set(chain.from_iterable(words)))
    numbers = [np.fromiter(map(lattices.number.__getitem__, w), np.int64, len(w)) for w in words]
    searches = [_Search(s & (1 << 64) - 1) for s in seeds]
    # The first sample has nothing to agree with; every later one starts at the best open set.
    chosen = [(i, (0.0, -1, 0, [])) for i in range(len(texts))]
    turn = 0
    while chosen:
        parts = [(numbers[i][o[2] :], searches[i].key, o[2]) for i, o in chosen]
        lengths = np.array([len(p[0]) for p in parts])
        number = np.concatenate([p[0] for p in parts])
        place = np.concatenate([np.arange(p[2], p[2] + n, dtype=np.uint64) for p, n in zip(parts, lengths.tolist())])
        owner = _mix(np.array([p[1] for p in parts], np.uint64) + _STEP * np.array([turn + 1], np.uint64))
        keys = _mix(np.repeat(owner, lengths) + place * _STEP)
        pieces, sizes, chances = lattices.draw(number, keys)
        words_to, pieces_to = np.cumsum(lengths).tolist(), np.r_[0, np.cumsum(sizes)]
        next_chosen = []
        for (i, (value, base, word, excluded)), end, n in zip(chosen, words_to, lengths.tolist()):
            a, search = end - n, searches[i]
            new = (pieces[pieces_to[a] : pieces_to[end]], sizes[a:end], chances[a:end])
            if turn:
                if tuple(new[0][: new[1][0]].tolist()) in excluded:
                    first = lattices.others(int(number[a]), excluded)[1](int(keys[a]))
                    new = (np.r_[first[0], new[0][new[1][0] :]], *(np.r_[f, x[1:]] for f, x in zip(first[1:], new[1:])))
                own = tuple(new[0][: new[1][0]].tolist())
                others = lattices.others(int(number[a]), [*excluded, own])[0]
                old = search.samples[base]
                new = (np.r_[old[0][: old[1][:word].sum()], new[0]], *(np.r_[o[:word], x] for o, x in zip(old[1:], new[1:])))
            else:
                others = None
                value = -math.log(-math.log(float(_uniform(np.array([search.key], np.uint64))[0])))
            search.samples.append(new)
            search.split(len(search.samples) - 1, word, excluded, others, value, counts[i] - turn)
            if search.open and turn + 1 < counts[i]:
                next_chosen.append((i, search.open.pop(0)))
        chosen = next_chosen
        turn += 1
    found = []
    for search in searches:
        bar = search.open[0][0] if search.open else -math.inf
        own = []
        for pieces, _, chances in search.samples:
            total = float(chances.sum())
            own.append((vocabulary.spell_out(pieces), total, log_inclusion(total - bar)))
        found.append(own)
    return found


def log_inclusion(x: float) -> float:
    """Logarithm of 1 - exp(-exp(x))."""
    if x < -30:
        return x
    return math.log(-math.expm1(-math.exp(min(x, 700.0))))


def sampled_segmentations(
    documents: DataFrame, model: str, k: int | Column, key: str = "doc_id", seed: int = 23, with_text: bool = False, fill: bool = False
) -> DataFrame:
    """Rows (key, sample, pieces, log_prob, log_inclusion): ``k`` segmentations of every text.

    ``model`` is a SentencePiece file that every executor has.  ``k`` may be a column, one or
    more for each text.  ``with_text`` adds ``text``, decoded from the pieces.  With ``fill``,
    texts that have fewer segmentations repeat them until there are ``k``.
    """
    kind = dict(documents.dtypes)[key]
    schema = f"`{key}` {kind}, sample int, pieces array<int>, log_prob double, log_inclusion double" + ", text string" * with_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.of(model)
        for batch in batches:
            texts = [x or "" for x in batch.column(3).to_pylist()]
            start = size = 0
            for end, text in enumerate(texts, 1):
                size += len(text)
                if size >= GROUP_CHARS or end == len(texts):
                    yield rows(vocabulary, batch.slice(start, end - start), texts[start:end])
                    start, size = end, 0

    def rows(vocabulary: Vocabulary, batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        counts = batch.column(2).to_pylist()
        found = sample(vocabulary, texts, batch.column(1).to_pylist(), counts)
        if fill:
            found = [[own[i % len(own)] for i in range(k)] for own, k in zip(found, counts)]
        owner = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
        flat = list(chain.from_iterable(found))
        offsets = np.cumsum([0, *(len(f[0]) for f in flat)]).astype(np.int32)
        pieces = np.concatenate([f[0] for f in flat])
        number = pa.array([i for f in found for i in range(len(f))], pa.int32())
        columns = [batch.column(0).take(owner), number, pa.ListArray.from_arrays(pa.array(offsets), pa.array(pieces)), *(pa.array([f[i] for f in flat], pa.float64()) for i in (1, 2))]
        if with_text:
            columns.append(vocabulary.decode(pieces, offsets))
        return pa.RecordBatch.from_arrays(columns, names=[key, "sample", "pieces", "log_prob", "log_inclusion", "text"][: len(columns)])

    count = F.lit(k) if isinstance(k, int) else k
    keyed = documents.select(key, F.xxhash64(F.lit(seed), F.col(key)).alias("seed"), count.cast("int").alias("k"), "text")
    return keyed.mapInArrow(run, schema)


def decoded(segmentations: DataFrame, model: str) -> DataFrame:
    """The same rows with ``text``, decoded from ``pieces``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.of(model)
        for batch in batches:
            lists = batch.column("pieces")
            edges = np.cumsum([0, *(len(x) if x.is_valid else 0 for x in lists)])
            yield batch.append_column("text", vocabulary.decode(lists.flatten().to_numpy(), edges))

    schema = ", ".join([f"`{c}` {kind}" for c, kind in segmentations.dtypes] + ["text string"])
    return segmentations.mapInArrow(run, schema)

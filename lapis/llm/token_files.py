"""Token ids of a corpus as flat binary files with document offsets.

The corpus is dealt out in key order; every task encodes its documents and writes three
files to a shared folder: ``.ids`` with the token ids (unsigned 16- or 32-bit, little
endian), ``.starts`` with 64-bit offsets of its documents in that file, one more than
documents, and ``.keys`` with their 64-bit keys.  A manifest lists the files of the
attempts that succeeded, in order, with the number of ids before each: the running sum
of the counts.  A document's place in the whole is that base plus its offset.

Readers map the files into memory where the folder is mounted.  Null texts count as
empty and get the end id alone.  Rows that repeat a key are all written, side by side.
"""

from __future__ import annotations

import codecs
import json
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapis.llm.common import stored
from lapis.sources.tables import work_dir

# Words whose ids a worker remembers before it starts afresh.
CACHED_WORDS = 700_000

# White space as Unicode defines it, which is where pre-tokenizers split.
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_RUN = re.compile(_SPACE * 2)
_CHUNK = re.compile(rf"{_SPACE}*[^{_SPACE[1:-1]}]+|{_SPACE}+")

# How byte-level vocabularies write each byte: itself if it can be seen, else a character from 256 on.
_SEEN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_UNSEEN = [b for b in range(256) if b not in _SEEN]
_WRITTEN = "".join(chr(b if b in _SEEN else 256 + _UNSEEN.index(b)) for b in range(256))

# Every character below this that Python calls a letter is one for any tokenizer too.
_BEYOND = chr(0x530)

_encoders: dict[str, Encoder] = {}


class Encoder:
    """Encodes texts with a tokenizer file and remembers the ids of frequent words.

    A byte-level tokenizer never joins a character with white space after it, so the ids
    of a text are those of its words, each with the white space before it.  Nor does it join
    letters with the marks after them, so these are remembered apart.  Tokenizers of other
    kinds encode whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # The same vocabulary and merges without the steps that find words.
        self.merger = Tokenizer(self.tokenizer.model)
        with open(path, encoding="utf-8") as file:
            said = json.load(file)
        splits = said.get("pre_tokenizer") or {}
        self.by_word = said.get("normalizer") is None and splits.get("type") == "ByteLevel" and (
            splits.get("use_regex", True) and not splits.get("add_prefix_space", True)
        )
        special = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        self.merges_only = said["model"].get("type") == "BPE" and not any(said["model"].get(x) for x in special)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.leads = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.leads[i] = token.startswith(_WRITTEN[32])
        self.after_space: dict[str, bytes] = {}
        self.verbatim: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        made = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in made]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word after a space, from one call for all of them."""
        return self._part(self.tokenizer.encode(" " + " ".join(words), add_special_tokens=False).ids, words)

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """The same for words of letters only, which need no search for where words end."""
        lines = [" " + " ".join(words[at : at + 100]) for at in range(0, len(words), 100)]
        written = [codecs.charmap_decode(line.encode(), "strict", _WRITTEN)[0] for line in lines]
        made = self.merger.encode_batch_fast(written, add_special_tokens=False)
        return self._part(list(chain.from_iterable(x.ids for x in made)), words)

    def _part(self, ids: list[int], words: list[str]) -> list[bytes]:
        """Ids of all words, parted by word: no token but a word's first starts with a space."""
        ids = np.array(ids, self.dtype)
        edges = np.append(np.flatnonzero(self.leads[ids]), len(ids)) * ids.itemsize
        if len(edges) != len(words) + 1:
            return self._encode([" " + w for w in words])
        found = ids.tobytes()
        return [found[a:b] for a, b in zip(edges.tolist(), edges[1:].tolist())]

    def _learn(self, known: dict[str, bytes], new: set[str], encode) -> None:
        words = list(new)
        for at in range(0, len(words), 10_000):
            part = words[at : at + 10_000]
            known.update(zip(part, encode(part)))

    def _learn_after_space(self, words: set[str]) -> None:
        known = self.after_space
        new = words.difference(known)
        # A line's first word has the line break in place of the space.
        lines = {w for w in new if w[:1] == "\n"}
        self._learn(self.verbatim, {w[1:] for w in lines}.union("\n").difference(self.verbatim), self._encode)
        known.update((w, self.verbatim["\n"] + self.verbatim[w[1:]]) for w in lines)
        new -= lines
        letters = {w for w in new if w.isalpha()}
        new -= letters
        stems = {w: w.rstrip(string.punctuation) for w in new}
        marked = {w: stem for w, stem in stems.items() if len(stem) < len(w) and stem.isalpha()}
        new -= marked.keys()
        letters.update(set(marked.values()).difference(known))
        far = {w for w in letters if not w.isascii() and max(w) >= _BEYOND}
        letters -= far
        new |= far
        odd = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        self._learn(known, odd, lambda some: self._encode([" " + w for w in some]))
        self._learn(known, new - odd, self._encode_words)
        self._learn(known, letters, self._encode_letters if self.merges_only else self._encode_words)
        self._learn(self.verbatim, {w[len(stem) :] for w, stem in marked.items()}.difference(self.verbatim), self._encode)
        known.update((w, known[stem] + self.verbatim[w[len(stem) :]]) for w, stem in marked.items())

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as the bytes of an array of ``dtype``."""
        if not self.by_word:
            return self._encode(texts)
        for known in (self.verbatim, self.after_space):
            if len(known) > CACHED_WORDS:
                known.clear()
        spaced = [_RUN.search(text) is not None for text in texts]
        chunks = [_CHUNK.findall(text) for text, runs in zip(texts, spaced) if runs]
        self._learn(self.verbatim, set(chain.from_iterable(chunks)).difference(self.verbatim), self._encode)
        found = iter(self._single_spaced([text for text, runs in zip(texts, spaced) if not runs]))
        own = iter(chunks)
        return [b"".join(map(self.verbatim.__getitem__, next(own))) if runs else next(found) for runs in spaced]

    def _single_spaced(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without runs of white space; each distinct word is looked up once."""
        words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " \n"), " ")
        edges = words.offsets.to_numpy()
        coded = words.values.dictionary_encode()
        distinct, place = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64)
        # Nothing stands before a text's first word.
        first = [distinct[i] for i in place[edges[:-1]].tolist()]
        self._learn(self.verbatim, set(first).difference(self.verbatim), self._encode)
        self._learn_after_space(set(distinct))
        place[edges[:-1]] = len(distinct) + np.arange(len(first))
        known = [*map(self.after_space.__getitem__, distinct), *map(self.verbatim.__getitem__, first)]
        ids = np.frombuffer(b"".join(known), self.dtype)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // self.dtype.itemsize
        starts, sizes = (np.cumsum(sizes) - sizes)[place], sizes[place]
        ends = np.r_[0, np.cumsum(sizes)]
        ids = ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return [ids[a:b].tobytes() for a, b in pairwise(ends[edges].tolist())]


def _encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a Hadoop-style address; local files are memory-mapped."""
    system, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), inner


def write(documents: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id") -> DataFrame:
    """Write the token files and return their manifest, one row per group of files.

    ``tokenizer`` is a file that every executor has; keys are integers.
    """
    folder = work_dir(documents.sparkSession, "token-files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        end = np.array([end_id], encode.dtype).tobytes()
        path = f"{folder}/{uuid.uuid4().hex}"
        system, inner = _open(path)
        out, keys, ends = None, [], []
        size = 0
        for batch in batches:
            if out is None:
                system.create_dir(inner.rpartition("/")[0])
                out = system.open_output_stream(f"{inner}.ids")
            # A few hundred documents at a time, so that long ones do not add up.
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                for ids in encode([x or "" for x in part.column(1).to_pylist()]):
                    out.write(ids)
                    out.write(end)
                    size += len(ids) // encode.dtype.itemsize + 1
                    ends.append(size)
            keys.append(batch.column(0).to_numpy(zero_copy_only=False).astype("<i8"))
        if out is None:
            return
        out.close()
        for name, values in (("starts", np.array([0, *ends], "<i8")), ("keys", np.concatenate(keys))):
            with system.open_output_stream(f"{inner}.{name}") as file:
                file.write(values.tobytes())
        row = [TaskContext.get().partitionId(), path, len(ends), size, encode.dtype.itemsize]
        yield pa.RecordBatch.from_pylist([dict(zip(("place", "path", "documents", "ids", "width"), row))])

    texts = documents.select(F.col(key).cast("long").alias("key"), "text")
    dealt = texts.repartitionByRange("key").sortWithinPartitions("key")
    files = stored(dealt.mapInArrow(run, "place long, path string, documents long, ids long, width long"), "token-manifest")
    before = F.sum("ids").over(Window.orderBy("place")) - F.col("ids")
    return files.withColumn("base", before)


def read(manifest: DataFrame) -> DataFrame:
    """Per document, from the files: key, start in the whole, number of ids and their CRC-32.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, starts, ids = arrays(row["path"], row["width"])
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, starts[1:])]
                made = (keys, row["base"] + starts[:-1], np.diff(starts), np.array(sums, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in made], names=["key", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, manifest.count())
    return manifest.repartition(tasks).mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long")


def arrays(path: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, offsets and token ids of one group of files."""
    system, inner = _open(path)
    found = []
    for name, kind in (("keys", "<i8"), ("starts", "<i8"), ("ids", f"<u{width}")):
        with system.open_input_file(f"{inner}.{name}") as file:
            found.append(np.frombuffer(file.read_buffer(), kind))
    return tuple(found)

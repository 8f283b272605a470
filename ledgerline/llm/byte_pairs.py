"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

A task splits its texts into words and takes each distinct one once.  An index
holds, for every merge that is possible now, the places of its pair in all
those words.  The merges are then applied in the order of their ranks, each to
all of its places; only the pairs on either side of a merged place change, and
they enter the index anew.  This costs time in proportion to the bytes of the
distinct words, also for a single word of a million bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from ledgerline.llm.words import give_back

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split into words before bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text, and bytes of distinct words, that are worked on at once, about.
CHARS = 1 << 20
#: Words whose ids a worker remembers, and as many again that it met before those.
REMEMBERED = 200_000


def read_vocabulary(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file of a folder, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


class BytePairs:
    """A vocabulary of byte strings, each ranked by the merge that makes it."""

    def __init__(self, vocabulary: bytes):
        lines = map(bytes.split, vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.letters = np.array([ranks[bytes([b])] for b in range(256)])
        #: For each token: the pairs that make it, and what it makes with a token after or before it.
        none: dict[int, int] = {}
        self.made_of, self.makes_before, self.makes_after = ([none] * (max(ranks.values()) + 1) for _ in range(3))
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    for table, at, key, value in ((self.made_of, rank, left, right), (self.makes_before, left, right, rank),
                                                  (self.makes_after, right, left, rank)):
                        if table[at] is none:
                            table[at] = {}
                        table[at][key] = value
        self.first = np.full((256, 256), -1)
        for a in range(256):
            for b in range(256):
                self.first[a, b] = ranks.get(bytes([a, b]), -1)
        tokens = [b""] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.size = np.array([len(t) for t in tokens])
        self.start = np.concatenate(([0], np.cumsum(self.size)[:-1]))
        self.split = regex.compile(SPLIT)
        self.seen: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as 32-bit numbers in a row; no word may be empty."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        beyond = len(data)  # the place before and after each word
        after = np.arange(1, beyond + 2)
        before = after - 2
        after[ends - 1], before[np.concatenate(([0], ends[:-1]))] = beyond, beyond
        ranks = np.where(after[: beyond - 1] < beyond, self.first[data[:-1], data[1:]], -1)
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0):]
        kinds, cuts = np.unique(ranks[order], return_index=True)
        places: list[list[int]] = [[] for _ in self.made_of]
        waiting = kinds.tolist()  # in order, so it is a heap
        for rank, part in zip(waiting, np.split(order, cuts[1:]), strict=False):
            places[rank] = part.tolist()
        tokens, after, before = [*self.letters[data].tolist(), -1], after.tolist(), before.tolist()
        while waiting:
            rank = heappop(waiting)
            found, places[rank] = places[rank], []
            pair, makes_before, makes_after = self.made_of[rank], self.makes_before[rank], self.makes_after[rank]
            for at in sorted(found):
                right = after[at]
                if pair.get(tokens[at], -2) != tokens[right]:
                    continue  # one of the two has been merged with another neighbour
                tokens[at], tokens[right] = rank, -1
                right = after[at] = after[right]
                before[right] = at
                new = makes_before.get(tokens[right])
                if new is not None:
                    if not places[new]:
                        heappush(waiting, new)
                    places[new].append(at)
                left = before[at]
                new = makes_after.get(tokens[left])
                if new is not None:
                    if not places[new]:
                        heappush(waiting, new)
                    places[new].append(left)
        tokens.pop()
        kept = np.array(tokens, np.int32)
        ids, bounds = kept[kept >= 0].tobytes(), np.concatenate(([0], np.cumsum(kept >= 0)[ends - 1])) * 4
        return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit numbers in a row."""
        out: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, list[str]]] = []
        size = 0
        for k, text in enumerate(texts):
            if len(text) < CHARS:
                parts = iter([self.split.findall(text)])
            else:
                found = (m.group() for m in self.split.finditer(text))
                parts = iter(lambda found=found: list(islice(found, CHARS // 8)), [])
            for part in parts:
                held.append((k, part))
                size += sum(map(len, part)) if len(text) >= CHARS else len(text)
                if size >= CHARS:
                    self._append(held, out)
                    held, size = [], 0
        self._append(held, out)
        return [b"".join(parts) for parts in out]

    def _append(self, held: list[tuple[int, list[str]]], out: list[list[bytes]]) -> None:
        words = set().union(*(part for _, part in held))
        if len(self.seen) > REMEMBERED:
            self.older, self.seen = self.seen, {}
        words.difference_update(self.seen)
        self.seen.update((w, self.older[w]) for w in words if w in self.older)
        new = [w for w in words if w not in self.older]
        if new:
            self.seen.update(zip(new, self.replay([w.encode() for w in new]), strict=True))
        for k, part in held:
            out[k].append(b"".join(map(self.seen.__getitem__, part)))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of runs of ids that begin at ``bounds``, and where each run's bytes begin."""
        ids = np.where((ids >= 0) & (ids < len(self.size)), ids, len(self.size) - 1)
        size = self.size[ids]
        ends = np.concatenate(([0], np.cumsum(size)))
        place = np.arange(ends[-1]) + np.repeat(self.start[ids] - ends[:-1], size)
        return self.data[place], ends[bounds]


@lru_cache(maxsize=1)
def byte_pairs(vocabulary: bytes) -> BytePairs:
    return BytePairs(vocabulary)


def _groups(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` together, or one larger row."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield first, last
        first = last


def _encoded(vocabulary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(vocabulary)
        for batch in batches:
            *kept, texts = batch.columns
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(False)
            for a, b in _groups(sizes, CHARS):
                codes = pairs.encode([t or "" for t in texts[a:b].to_pylist()])
                bounds = np.concatenate(([0], np.cumsum([len(c) // 4 for c in codes]))).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(codes), np.int32)))
                yield pa.record_batch([*(c[a:b] for c in kept), ids], [*batch.schema.names[:-1], "ids"])
            give_back()

    return run


def _decoded(vocabulary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(vocabulary)
        for batch in batches:
            *kept, ids = batch.columns
            sizes = np.diff(ids.offsets.to_numpy()) if len(ids) else np.zeros(0, np.int64)
            for a, b in _groups(sizes, CHARS):
                part = ids[a:b]
                data, bounds = pairs.decode(part.flatten().fill_null(-1).to_numpy(False), np.concatenate(
                    ([0], np.cumsum(part.value_lengths().fill_null(0).to_numpy(False)))))
                found = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), b - a, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data.tobytes())])
                yield pa.record_batch([*(c[a:b] for c in kept), found.cast(pa.binary())],
                                      [*batch.schema.names[:-1], "decoded"])
            give_back()

    return run


def encode(docs: DataFrame, text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Replace ``text_col`` by ``ids``, the token ids of the whole text, as an array.

    Special tokens are not recognised: their names are ordinary text.  A null or
    empty text has no ids.  All rows, repeated ones included, and all other
    columns are kept, but for one named ``ids``.
    """
    kept = [c for c in docs.columns if c not in (text_col, "ids")]
    schema = StructType([*docs.select(*kept).schema, StructField("ids", ArrayType(IntegerType()))])
    return docs.select(*kept, text_col).mapInArrow(_encoded(read_vocabulary(tokenizer_dir)), schema)


def decode(encoded: DataFrame, ids_col: str = "ids", tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the token ids in ``ids_col`` stand for.

    The bytes of any ids but a whole text's may break off inside a character, so
    they are not a string.  A null array has no bytes, nor has an id that is null
    or outside the vocabulary.  All rows and other columns are kept, but for one
    named ``decoded``.
    """
    kept = [c for c in encoded.columns if c != "decoded"]
    schema = StructType([*encoded.select(*kept).schema, StructField("decoded", BinaryType())])
    found = encoded.select(*kept, F.col(ids_col).cast("array<int>").alias("_ids"))
    return found.mapInArrow(_decoded(read_vocabulary(tokenizer_dir)), schema)

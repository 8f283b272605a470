"""Packing of tokenized documents into training sequences by vector bin packing.

A sequence has three limits: tokens, segments (pieces of documents) and tokens
that bear loss.  Each open sequence takes, among the pieces that fit, the one
whose needs have the largest dot product with the room left in all three, so
large pieces come first and small ones fill the gaps.  If nothing fits a gap
worth filling, a piece is cut.  Sequences whose length is a power of two need
no padding; what can't be filled up is cut into such lengths.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_pairs import SPLIT, VOCABULARY, byte_pairs
from ledgerline.llm.words import give_back
from ledgerline.session import run_dir
from ledgerline.sources.sinks import write_snapshot

LENGTH = 1024
SEGMENTS = 64
#: The end mark after each document.
END = 0
#: Gaps under this many tokens are padded rather than filled with a cut piece.
LEAST_CUT = 8
#: Documents packed together, about.
GROUP = 8000

END_OF_TEXT = "<|endoftext|>"
SPECIAL = {END_OF_TEXT: 50256}
#: Rows whose texts are held at once.
ROWS = 256
#: More white space in a row than the tokenizer's pattern can look back over.
LONG_SPACE = re.compile(r"\s{20000}")
#: A line end between two words, which no token spans.
LINE_END = re.compile(r"(?<=\S)\n(?=\S)")


class Encoder:
    """Token ids as little-endian 32-bit bytes, with a memory of words seen before.

    A token never spans a single space and the character before it, so words
    that are parted by single spaces are encoded one by one, each with the
    space before it.  A text with any other white space around a space is
    encoded as a whole.
    """

    REMEMBERED = 150_000

    def __init__(self, vocabulary: bytes):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.vocabulary = vocabulary
        self.coder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.seen: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def forget(self) -> None:
        self.seen.clear()
        self.parts.clear()

    def _encode(self, text: str) -> bytes:
        if len(text) >= 20000 and LONG_SPACE.search(text):
            mark = np.uint32(SPECIAL[END_OF_TEXT]).tobytes()
            return mark.join(byte_pairs(self.vocabulary).encode(text.split(END_OF_TEXT)))
        special = "<|" in text
        ids = self.coder.encode(text, allowed_special="all") if special else self.coder.encode_ordinary(text)
        return array("I", ids).tobytes()

    def _learn(self, text: str) -> bytes:
        """Encode a word by parts that other words share: lines, and the word before a stop or comma."""
        code = self.parts.get(text)
        if code is None:
            lines = LINE_END.split(text)
            if len(lines) > 1:
                return self._learn("\n").join(map(self._learn, lines))
            if text[-1] in ",." and text[-2:-1].isalpha():
                return self._learn(text[:-1]) + self._learn(text[-1])
            if len(self.parts) >= self.REMEMBERED:
                self.parts.clear()
            code = self.parts[text] = self._encode(text)
        return code

    def __call__(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if first[-1:].isspace() or (rest and not first):
            return self._encode(text)
        out = [self._encode(first)]
        seen = self.seen
        for word in rest:
            code = seen.get(word)
            if code is None:
                if not word or word[0].isspace() or word[-1].isspace():
                    return self._encode(text)
                code = self._learn(" " + word)
                if len(seen) >= self.REMEMBERED:
                    seen.clear()
                seen[word] = code
            out.append(code)
        return b"".join(out)


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> Encoder:
    return Encoder(vocabulary)


def _pieces(vocabulary: bytes, length: int, loss: int):
    """Full sequences of each document, of which the checksum is enough, and what is still to be packed, with its ids.

    A full run of tokens with more than ``loss`` that bear loss is still to be packed.
    """
    names = ["id", "start", "length", "crc", "doc_tokens", "prompt", "rest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in (b[k : k + ROWS] for b in batches for k in range(0, b.num_rows, ROWS)):
            rows, size = [], 0
            for name, prompt, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                asked = encode(prompt) if prompt else b""
                ids = asked + (encode(text) if text else b"") + np.uint32(END).tobytes()
                n, whole = len(ids) // 4, len(ids) // (4 * length) * length
                for start in range(0, whole, length):
                    if start + length - max(start, min(len(asked) // 4, start + length)) > loss:
                        rows.append((name, start, length, 0, n, len(asked) // 4, ids[4 * start : 4 * (start + length)]))
                        size += length
                        continue
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
                    rows.append((name, start, length, crc, n, len(asked) // 4, None))
                if n > whole:
                    rows.append((name, whole, n - whole, 0, n, len(asked) // 4, ids[4 * whole :]))
                    size += n - whole
                if size > 1 << 21:
                    yield _table(rows, names)
                    rows, size = [], 0
            yield _table(rows, names)
        encode.forget()
        give_back()

    return run


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)


def fill_sequences(sizes: list[tuple[int, int]], length: int = LENGTH, segments: int = SEGMENTS,
                   loss: int = LENGTH) -> list[list[tuple[int, int, int]]]:
    """Pack pieces into sequences of (piece, first token, tokens).

    ``sizes`` has, for each piece, its tokens and how many of the first bear no loss.
    """
    waiting: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)

    def put(piece: int, start: int) -> None:
        tokens, free = sizes[piece]
        waiting[tokens - start, tokens - max(start, min(free, tokens))].append((piece, start))

    for piece in range(len(sizes)):
        put(piece, 0)
    kinds = np.array(sorted(waiting), np.int64).reshape(-1, 2)
    counts = np.array([len(waiting[tuple(k)]) for k in kinds.tolist()], np.int64)
    limits = np.array([length, loss], np.float64)
    done = []
    while counts.any():
        room, places, own = limits.copy(), segments, []
        while places and room[0]:
            fits = (counts > 0) & (kinds <= room).all(axis=1)
            if fits.any():
                score = kinds @ (room / limits**2) + places / segments**2
                best = int(np.where(fits, score, -1).argmax())
                size = kinds[best]
                piece, start = waiting[tuple(size.tolist())].pop()
                counts[best] -= 1
                own.append((piece, start, int(size[0])))
            else:
                gap = int(room.min())
                larger = np.flatnonzero((counts > 0) & (kinds[:, 0] > gap))
                if gap < LEAST_CUT or not len(larger):
                    break
                best = int(larger[-1])
                piece, start = waiting[tuple(kinds[best].tolist())].pop()
                counts[best] -= 1
                tokens, free = sizes[piece]
                size = np.array([gap, start + gap - max(start, min(free, start + gap))])
                own.append((piece, start, gap))
                put(piece, start + gap)
                rest = (tokens - start - gap, tokens - max(start + gap, min(free, tokens)))
                same = np.flatnonzero((kinds == rest).all(axis=1))
                if len(same):
                    counts[same[0]] += 1
                else:
                    at = int(np.searchsorted(kinds[:, 0], rest[0]))
                    kinds, counts = np.insert(kinds, at, rest, axis=0), np.insert(counts, at, 1)
            room -= size
            places -= 1
        done += _unpadded(own, length)
    return done


def _unpadded(own: list[tuple[int, int, int]], length: int) -> list[list[tuple[int, int, int]]]:
    """One sequence, or several whose lengths are powers of two if it would need much padding."""
    left = sum(p[2] for p in own)
    if length - left < LEAST_CUT or left & (left - 1) == 0:
        return [own]
    out, queue = [], own[::-1]
    while left:
        want = 1 << (left.bit_length() - 1)
        left -= want
        out.append([])
        while want:
            piece, start, tokens = queue.pop()
            take = min(want, tokens)
            out[-1].append((piece, start, take))
            if take < tokens:
                queue.append((piece, start + take, tokens - take))
            want -= take
    return out


def _pack(length: int, segments: int, loss: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "start"], kind="stable").reset_index(drop=True)
        whole, rest = rows[rows["rest"].isna()], rows[rows["rest"].notna()]
        out = [(r.id, r.start, r.length, r.crc, r.doc_tokens, k, 0) for k, r in enumerate(whole.itertuples())]
        parts = list(rest.itertuples())
        sizes = [(r.length, max(0, r.prompt - r.start)) for r in parts]
        for k, sequence in enumerate(fill_sequences(sizes, length, segments, loss), len(whole)):
            offset = 0
            for piece, start, tokens in sequence:
                r = parts[piece]
                crc = zlib.crc32(r.rest[4 * start : 4 * (start + tokens)])
                out.append((r.id, r.start + start, tokens, crc, r.doc_tokens, k, offset))
                offset += tokens
        found = pd.DataFrame(out, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
        found["sequence_id"] += int(key[0]) << 32
        return found

    return run


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None,
                   length: int = LENGTH, segments: int = SEGMENTS, loss: int = LENGTH,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most ``length`` tokens.

    A document is the ids of its text and an end mark; with ``prompt_col``, the
    prompt's ids come first and bear no loss.  Returns one row per piece:
    ``id_col``, ``start`` and ``length`` (its place in the document's ids),
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in
    the sequence).  Every id lies in one piece.  A null or empty text is an end
    mark alone; repeated rows are packed each for itself; a row without an id
    is packed with a null one.  Other columns are ignored.  ``tokenizer_dir``
    holds the vocabulary and defaults to the environment's ``TOKENIZER_DIR``.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        vocabulary = file.read()
    spark = docs.sparkSession
    prompt = F.col(prompt_col) if prompt_col else F.lit(None)
    slim = docs.select(F.col(id_col).cast("long").alias("id"), prompt.cast("string").alias("prompt"),
                       F.col(text_col).alias("text"))
    pieces = write_snapshot(
        slim.mapInArrow(_pieces(vocabulary, length, loss),
                        "id long, start long, length long, crc long, doc_tokens long, prompt long, rest binary"),
        f"{run_dir(spark, 'packing')}/pieces",
    )
    groups = max(1, -(-pieces.count() // GROUP))
    spread = F.pmod(F.xxhash64("id", "start", "crc", F.xxhash64("rest")), F.lit(groups))
    return (
        pieces.withColumn("group", spread).groupBy("group")
        .applyInPandas(_pack(length, segments, loss), "id long, start long, length long, ids_crc32 long, "
                       "doc_tokens long, sequence_id long, offset long")
        .withColumnRenamed("id", id_col)
    )

"""Benchmark passages in training documents, found by pieces and verified by edit distance.

An item of ``m`` words may differ from a passage by up to a fifth of its words.
Cut into one piece more than that many edits, at least one piece must occur
unchanged (the pigeonhole principle).  Pieces are looked up by hash; only
around a hit is the item aligned with the text, by Myers' bit-parallel
algorithm over words, which handles one word of text with a few operations on
a bit vector as long as the item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words as W

#: Edits allowed, as a share of an item's words.
ERROR_RATE = 0.2
#: Words of a piece that are looked up.
PIECE = 4
#: Shorter items have no whole piece, occur by chance, and are not searched for.
LEAST_WORDS = PIECE
#: Items held by each task at once; a larger benchmark takes several passes.
ITEMS_AT_ONCE = 20_000


def edit_budget(n_words: int, rate: float = ERROR_RATE) -> int:
    """Edits allowed for an item; its pieces keep at least ``PIECE`` words."""
    return max(0, min(int(rate * n_words), n_words // PIECE - 1))


def closest_passage(item: list[int], text: list[int]) -> tuple[int, int]:
    """The fewest word edits that turn ``item`` into some passage of ``text``, and where that passage ends."""
    m = len(item)
    mask, high = (1 << m) - 1, 1 << (m - 1)
    equal: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        equal[word] |= 1 << i
    plus, minus, score = mask, 0, m
    best = (m, 0)
    for j, word in enumerate(text):
        eq = equal.get(word, 0)
        vertical = eq | minus
        across = (((eq & plus) + plus) ^ plus) | eq
        up, down = minus | (~(across | plus) & mask), plus & across
        score += bool(up & high) - bool(down & high)
        up, down = (up << 1) & mask, (down << 1) & mask
        plus, minus = down | (~(vertical | up) & mask), up & vertical
        best = min(best, (score, j + 1))
    return best


class _Items:
    """The searched items and their pieces, sorted by hash."""

    def __init__(self, ids: list[int], texts: list[str], rate: float):
        data, offsets = W.text_bytes(pa.array(texts, pa.string()))
        self.ids, self.words, self.budget, rows = ids, [], [], []
        for k in range(len(ids)):
            part = data[offsets[k] : offsets[k + 1]]
            words, _ = W.hash_words(part, np.array([0, len(part)]), lower=True)
            budget = edit_budget(len(words), rate)
            self.words.append(words.tolist())
            self.budget.append(budget)
            if len(words) >= LEAST_WORDS:
                grams, length = W.window_hashes(words, PIECE), len(words) // (budget + 1)
                rows += [(int(grams[at]), k, at) for at in range(0, length * (budget + 1), length)]
        rows.sort()
        self.keys = np.array([r[0] for r in rows], np.uint64)
        self.pieces = [r[1:] for r in rows]

    def found(self, words: np.ndarray, hits: np.ndarray, grams: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items within their budget: index, edits, and the word after the closest passage."""
        starts: dict[int, set[int]] = defaultdict(set)
        for at in hits:
            for r in range(np.searchsorted(self.keys, grams[at], "left"), np.searchsorted(self.keys, grams[at], "right")):
                k, offset = self.pieces[r]
                starts[k].add(int(at) - offset)
        for k, places in starts.items():
            size, budget, best, reached = len(self.words[k]), self.budget[k], None, None
            for start in sorted(places):
                if reached is not None and start <= reached:  # within the text already aligned
                    continue
                reached = start + budget
                first = max(0, start - budget)
                edits, end = closest_passage(self.words[k], words[first : reached + size + budget].tolist())
                if edits <= budget and (best is None or edits < best[0]):
                    best = (edits, first + end)
            if best:
                yield k, *best


def _search(items: _Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            data, offsets = W.text_bytes(batch.column(1))
            for i, j in W.slices(offsets):
                words, bounds = W.hash_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], lower=True)
                grams = W.window_hashes(words, PIECE)
                at = np.searchsorted(items.keys, grams)
                hits = np.flatnonzero(items.keys[np.minimum(at, len(items.keys) - 1)] == grams) if len(items.keys) else at[:0]
                owner = np.searchsorted(bounds, hits, "right") - 1
                for doc in np.unique(owner):
                    a, b = bounds[doc], bounds[doc + 1]
                    own = hits[(owner == doc) & (hits + PIECE <= b)] - a
                    for k, edits, end in items.found(words[a:b], own, grams[a:b]):
                        rows.append((batch.column(0)[i + int(doc)].as_py(), items.ids[k], edits, len(items.words[k]), end))
            columns = [pa.array([r[c] for r in rows], pa.int64()) for c in range(5)]
            yield pa.record_batch(columns, ["doc", "item", "edits", "item_words", "end_word"])

    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", rate: float = ERROR_RATE) -> DataFrame:
    """Every document and benchmark item such that the document holds the item, up to a fifth of its words.

    Words are separated by ASCII white space, A-Z count as a-z.  Returns
    ``id_col``, ``item_col``, ``edits``, ``item_words`` and ``end_word`` (words
    of the document up to the end of the closest passage): one row per
    document row and item, none for a clean document.  Null and empty texts hold
    nothing; items of four to seven words must occur unchanged; items under four
    words, null ones included, are not searched for;
    repeated items are reported once, under their smallest id.  An empty
    benchmark finds nothing.  Other columns are ignored.
    """
    wanted = (
        benchmark.where(F.col(item_text_col).isNotNull())
        .groupBy(F.col(item_text_col).alias("text")).agg(F.min(F.col(item_col).cast("long")).alias("item"))
    )
    passes = max(1, -(-wanted.count() // ITEMS_AT_ONCE))
    slim = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    found = None
    for k in range(passes):
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).orderBy("item").toPandas()
        items = _Items(rows["item"].tolist(), rows["text"].tolist(), rate)
        part = slim.mapInArrow(_search(items), "doc long, item long, edits long, item_words long, end_word long")
        found = part if found is None else found.union(part)
    return found.withColumnsRenamed({"doc": id_col, "item": item_col})

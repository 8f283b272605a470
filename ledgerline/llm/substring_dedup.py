"""Removal of passages that repeat earlier text, found by difference-cover anchors.

A window of 20 words is a repeat if the same words start earlier, in a document
of smaller id or further up in the same one.  Hashing every window of a corpus
and bringing all hashes together is costly, so anchors of 8 words are hashed
first, and only where the word's place modulo 13 lies in {0, 1, 3, 9}.  For any
two places there is a shift of at most 12 words that brings both into the
cover; two equal windows of 20 words therefore share an aligned anchor inside.
Only windows around an anchor that occurs elsewhere are extended: hashed in
full and compared.

Each batch of documents first settles its own repeats, so a passage brings one
row per batch to the comparison, even if a third of all documents hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.llm.bloom import Bloom, rows_of
from ledgerline.session import run_dir
from ledgerline.sources.sinks import write_snapshot

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
#: Bits of the filters that pick the texts to read again.
FILTER_BITS = 1 << 25

_IN_COVER = np.isin(np.arange(PERIOD), COVER)


def _settled(key: np.ndarray, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Settle the repeats within one batch: new keys, which rows are later copies, and which have copies.

    The first row of a key, by id and place, keeps it; the others are known to
    be copies and get a key of their own, so that they spread over all tasks.
    """
    order = np.lexsort((at, ids, key))
    key, ids, at = key[order], ids[order], at[order]
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    lead = np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
    later = (ids != ids[lead]) | (at != at[lead])
    own = W.mix(ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + at.astype(np.uint64))
    keys, copies, copied = np.empty_like(key), np.empty(len(key), bool), np.zeros(len(key), bool)
    keys[order], copies[order] = np.where(later, own, key), later
    copied[order[lead[later]]] = True
    return keys, copies, copied


def _rows(keys: list, ids: list, at: list) -> pa.RecordBatch:
    key, doc, place = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((keys, np.uint64), (ids, np.int64), (at, np.int32)))
    key, copy, copied = _settled(key, doc, place)
    return pa.record_batch([W.as_long(key), doc, place, copy, copied], ["key", "id", "at", "copy", "copied"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about a megabyte of text, as words held as objects take many times their bytes."""
    for batch in batches:
        _, offsets = W.text_bytes(batch.column(1))
        for i, j in W.slices(offsets):
            yield batch.slice(i, j - i)
        W.give_back()


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column(0).to_numpy()
        data, offsets = W.text_bytes(batch.column(1))
        keys, ids, places = [], [], []
        for i, j in W.slices(offsets):
            words, bounds = W.hash_words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            grams, owner = W.window_hashes(words, ANCHOR), W.owners(bounds)
            at = np.arange(len(words)) - bounds[owner]
            size = np.diff(bounds)[owner]
            take = np.flatnonzero(_IN_COVER[at % PERIOD] & (at + ANCHOR <= size) & (size >= WINDOW))
            keys.append(grams[take])
            ids.append(names[i + owner[take]])
            places.append(at[take].astype(np.int32))
        yield _rows(keys, ids, places)
        W.give_back()


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of 20 words that hold an anchor found elsewhere."""
    for batch in batches:
        keys, ids, places = [], [], []
        data, offsets = W.text_bytes(batch.column(1))
        for k, name in enumerate(batch.column(0).to_numpy()):
            text = data[offsets[k] : offsets[k + 1]]
            words, _ = W.hash_words(text, np.array([0, len(text)]))
            n = len(words) - WINDOW + 1
            if n <= 0:
                continue
            hit = np.zeros(len(words), np.int64)
            hit[batch.column(2)[k].values.to_numpy()] = 1
            so_far = np.concatenate(([0], np.cumsum(hit)))
            start = np.flatnonzero(so_far[PERIOD : PERIOD + n] > so_far[:n])
            keys.append(W.window_hashes(words, WINDOW)[start])
            ids.append(np.full(len(start), name, np.int64))
            places.append(start.astype(np.int32))
        yield _rows(keys, ids, places)
        W.give_back()


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        words = [(t or "").encode().split() for t in batch.column(1).to_pylist()]
        yield _result(batch.column(0), words, [0] * len(words))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        kept, removed = [], []
        for text, starts in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
            words = (text or "").encode().split()
            if starts.is_valid:
                edge = np.zeros(len(words) + 1, np.int64)
                at = starts.values.to_numpy()
                np.add.at(edge, at, 1)
                np.add.at(edge, at + WINDOW, -1)
                stays = np.cumsum(edge[:-1]) == 0
                removed.append(len(words) - int(stays.sum()))
                words = [w for w, stay in zip(words, stays, strict=True) if stay]
            else:
                removed.append(0)
            kept.append(words)
        yield _result(batch.column(0), kept, removed)


def _result(ids: pa.Array, words: list[list[bytes]], removed: list[int]) -> pa.RecordBatch:
    counts = [len(w) + r for w, r in zip(words, removed, strict=True)]
    text = pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())
    return pa.record_batch([ids, text, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                           ["id", "text", "n_words", "n_removed"])


def _picked(slim: DataFrame, wanted: Bloom, inside: bool) -> DataFrame:
    """The documents whose ids a filter holds, or all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).filter(pa.array(wanted.contains(rows_of(batch.column(2), wanted.hashes)) == inside))

    return slim.withColumn("bits", wanted.positions(F.col("id"))).mapInArrow(run, "id long, text string")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word that a repeated window of 20 words covers.

    Words are separated by ASCII white space and compared as they are.  Windows
    are judged on the input, so a removal never hides another repeat.  Returns
    ``id_col``, ``text`` (the words kept, joined by one space), ``n_words`` and
    ``n_removed``.  A null text has no words; a text of under 20 words stays
    whole.  Ids name documents: rows that share an id are copies of one
    document and don't count as repeats of each other.  A row without an id
    stays whole and is compared with nothing.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "repeated_passages")
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    named = slim.where("id is not null")
    rows = "key long, id long, at int, copy boolean, copied boolean"
    same = Window.partitionBy("key")

    anchors = named.mapInArrow(_anchors, rows).withColumn("often", F.count("key").over(same) > 1)
    hits = write_snapshot(
        anchors.where("copy or copied or often").groupBy("id").agg(F.collect_list("at").alias("at")), f"{folder}/anchors"
    )
    again = _picked(named, Bloom(FILTER_BITS, 2, seed=4).filled(hits, "id"), True).join(hits, "id")
    windows = again.select("id", "text", "at").mapInArrow(_windows, rows)
    windows = windows.withColumn("first", F.min(F.struct("id", "at")).over(same))
    repeats = write_snapshot(
        windows.where(F.col("copy") | (F.col("first") != F.struct("id", "at")))
        .groupBy("id").agg(F.collect_list("at").alias("at")),
        f"{folder}/repeats",
    )
    touched = Bloom(FILTER_BITS, 2, seed=5).filled(repeats, "id")
    result = "id long, text string, n_words long, n_removed long"
    whole = _picked(named, touched, False).union(slim.where("id is null")).mapInArrow(_whole, result)
    cut = _picked(named, touched, True).join(repeats, "id", "left").select("id", "text", "at").mapInArrow(_cut, result)
    return whole.union(cut).withColumnRenamed("id", id_col)

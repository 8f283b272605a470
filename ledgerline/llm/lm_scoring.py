"""Text scoring by prediction by partial matching, with a word-count baseline.

The model is a trie of byte contexts up to four bytes long, with counts from all
training documents.  A byte seen after the longest context takes its share of
the counts there.  Otherwise the context escapes to the one a byte shorter,
with the probability ``kinds / (count + kinds)``, and the bytes already seen in
the longer context are excluded from the shorter one.  Both can be worked out
once the counts are known: each context has one factor for escaping, so scoring
looks up one entry for nearly every byte.

A trie of moderate size is held by each task.  A larger one is a set of tables;
then tasks hold the probabilities of frequent byte runs only, and all other runs
are joined with the tables.

The baseline needs every word's count.  Frequent words are held by each task;
all others, of which a text has few, are joined with the count table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import words as W
from ledgerline.session import run_dir
from ledgerline.sources.sinks import write_snapshot

#: Bytes of context.
ORDER = 4
#: Words and byte runs held by each task, at most: the most frequent ones.  The others are joined.
MOST_WORDS = 1 << 18
MOST_ENTRIES = 1 << 21

_WORD, _BYTES, _TEXTS = 0, 1, 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Index:
    """Where 64-bit keys lie in an array, by open addressing."""

    def __init__(self, keys: np.ndarray):
        size = 1 << max(4, int(2 * len(keys)).bit_length())
        self.shift = np.uint64(64 - size.bit_length() + 1)
        self.slots, self.keys = np.full(size, -1, np.int32), np.append(keys, np.uint64(0))
        left, at = np.arange(len(keys)), self._home(keys)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            lost = self.slots[at] != left
            left, at = left[lost], (at[lost] + 1) & (size - 1)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        at = self._home(keys)
        found = self.slots[at]
        open_rows = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(open_rows):
            at[open_rows] = (at[open_rows] + 1) & (len(self.slots) - 1)
            found[open_rows] = self.slots[at[open_rows]]
            again = found[open_rows]
            open_rows = open_rows[(again >= 0) & (self.keys[again] != keys[open_rows])]
        return found


class Trie:
    """log10 probabilities of bytes after their contexts.

    ``runs`` are distinct runs of ``ORDER + 1`` bytes as numbers, the last byte
    lowest, with their counts.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        self.levels = []
        shorter = None
        for order in range(ORDER + 1):
            entries, place = np.unique(runs & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.bincount(place, counts, len(entries))
            contexts, owner = np.unique(entries >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(owner, seen, len(contexts)), np.bincount(owner, minlength=len(contexts))
            lower = np.full(len(entries), 1 / 256) if shorter is None else 10 ** shorter.score(entries)
            # What the shorter context leaves for bytes not seen in this one.
            left = 1 - np.bincount(owner, lower, len(contexts))
            escapes = left > 1e-9
            kinds = np.where(escapes, kinds, 0)
            with np.errstate(divide="ignore"):
                escape = np.log10(np.where(escapes, kinds, 1) / (total + kinds) / np.where(escapes, left, 1))
            self.levels.append((Index(entries), np.log10(seen / (total + kinds)[owner]), Index(contexts), np.append(escape, 0.0)))
            shorter = self

    def score(self, runs: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each run after the bytes before it."""
        out, left = np.zeros(len(runs)), np.arange(len(runs))
        for order in range(len(self.levels) - 1, -1, -1):
            entries, logs, contexts, escape = self.levels[order]
            own = runs[left] & np.uint64((1 << 8 * (order + 1)) - 1)
            at = entries.find(own)
            out[left] += np.where(at >= 0, np.append(logs, 0.0)[at], 0)
            left, own = left[at < 0], own[at < 0]
            out[left] += escape[contexts.find(own >> np.uint64(8))]
        out[left] += np.log10(1 / 256)
        return out


class FrequentRuns:
    """log10 probabilities of some runs; those of all others are NaN."""

    def __init__(self, runs: np.ndarray, logs: np.ndarray):
        self.index, self.logs = Index(runs), np.append(logs, np.nan)

    def score(self, runs: np.ndarray) -> np.ndarray:
        return self.logs[self.index.find(runs)]


def _last_bytes(run: Column, n: int) -> Column:
    return run.bitwiseAND(F.lit((1 << 8 * n) - 1).cast("long"))


def _small(table: DataFrame, n_bytes: int) -> DataFrame:
    """A table with a row for each run of ``n_bytes`` is sent to all tasks if it has 65,536 rows at most."""
    return F.broadcast(table) if n_bytes <= 2 else table


def trie_tables(runs: DataFrame, folder: str) -> list[DataFrame]:
    """The levels of ``Trie`` as tables: ``key``, its ``log``, and the ``escape`` of its context."""
    levels: list[DataFrame] = []
    for order in range(ORDER + 1):
        entries = runs.groupBy(_last_bytes(F.col("key"), order + 1).alias("key")).agg(F.sum("n").alias("n"))
        if levels:
            lower = levels[-1].select(F.col("key").alias("shorter"), F.pow(F.lit(10.0), "log").alias("lower"))
            entries = entries.withColumn("shorter", _last_bytes(F.col("key"), order)).join(_small(lower, order), "shorter")
        else:
            entries = entries.withColumn("lower", F.lit(1 / 256))
        same = Window.partitionBy(F.shiftright("key", 8))
        entries = entries.select("key", "n", F.sum("n").over(same).alias("total"), F.count("n").over(same).alias("kinds"),
                                 (1 - F.sum("lower").over(same)).alias("left"))
        escapes = F.col("left") > 1e-9
        whole = F.col("total") + F.when(escapes, F.col("kinds")).otherwise(0)
        escape = F.when(escapes, F.log10(F.col("kinds") / whole / F.col("left"))).otherwise(0.0)
        levels.append(write_snapshot(
            entries.select("key", F.log10(F.col("n") / whole).alias("log"), escape.alias("escape")), f"{folder}/{order}"))
    return levels


def _looked_up(runs: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The ``score`` of each ``key``, as ``Trie.score`` gives it."""
    runs = runs.withColumn("score", F.lit(float(np.log10(1 / 256))))
    for order, level in enumerate(levels):
        entries = level.select(F.col("key").alias("entry"), "log")
        contexts = level.select(F.shiftright("key", 8).alias("context"), "escape").groupBy("context").agg(F.first("escape").alias("escape"))
        entry = _last_bytes(F.col("key"), order + 1)
        runs = (
            runs.withColumns({"entry": entry, "context": F.shiftright(entry, 8)})
            .join(_small(entries, order + 1), "entry", "left").join(_small(contexts, order), "context", "left")
            .select("key", F.coalesce("log", F.coalesce("escape", F.lit(0.0)) + F.col("score")).alias("score"))
        )
    return runs


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of consecutive texts with the four before it, and where each text begins.

    A-Z count as a-z.  A text starts after four zero bytes and ends with one,
    which is scored like any other.
    """
    sizes = np.diff(offsets)
    padded = np.zeros(len(data) + (ORDER + 1) * len(sizes), np.uint8)
    begins = offsets[:-1] - offsets[0] + (ORDER + 1) * np.arange(len(sizes)) + ORDER
    at = np.arange(len(data)) + np.repeat(begins - (offsets[:-1] - offsets[0]), sizes)
    padded[at] = _LOWER[data]
    runs = np.zeros(len(padded), np.uint64)
    for back in range(ORDER + 1):
        runs[back:] |= padded[: len(padded) - back].astype(np.uint64) << np.uint64(8 * back)
    scored = np.ones(len(padded), bool)
    scored[(begins[:, None] - np.arange(1, ORDER + 1)).ravel()] = False
    return runs[scored], np.concatenate(([0], np.cumsum(sizes + 1)))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([p[1] for p in parts]), len(keys)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, list] = {_WORD: [], _BYTES: []}

    def rows(kind: int) -> pa.RecordBatch:
        keys, counts = _summed(held[kind])
        held[kind] = []
        return pa.record_batch([np.full(len(keys), kind, np.int32), W.as_long(keys), counts], ["kind", "key", "n"])

    texts = 0
    for batch in batches:
        texts += batch.num_rows
        data, offsets = W.text_bytes(batch.column(0))
        for i, j in W.slices(offsets):
            part, own = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            for kind, found in ((_WORD, W.hash_words(part, own, lower=True)[0]), (_BYTES, byte_runs(part, own)[0])):
                held[kind].append(np.unique(found, return_counts=True))
                if len(held[kind]) >= 8:
                    held[kind] = [_summed(held[kind])]
                    if len(held[kind][0][0]) > 2_000_000:
                        yield rows(kind)
    for kind in held:
        if held[kind]:
            yield rows(kind)
    yield pa.record_batch([np.array([_TEXTS], np.int32), np.array([0]), np.array([texts])], ["kind", "key", "n"])


def _most_frequent(counts: DataFrame, most: int) -> tuple[DataFrame, int]:
    """The rows whose count reaches a power of two, the lowest that leaves ``most`` rows at most; that power."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).cast("int").alias("k")).count().collect())
    least, so_far = 64, 0
    while least and so_far + sizes.get(least - 1, 0) <= most:
        least -= 1
        so_far += sizes.get(least, 0)
    return counts.where(F.floor(F.log2("n")) >= least), least


def _scores(model: Trie | FrequentRuns, frequent: np.ndarray, logs: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(frequent)
        for batch in batches:
            data, offsets = W.text_bytes(batch.column(1))
            for i, j in W.slices(offsets):
                part, own = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
                words, bounds = W.hash_words(part, own, lower=True)
                owner, at = W.owners(bounds), index.find(words)
                known, n = at >= 0, j - i
                rare = np.bincount(owner[~known], minlength=n)
                ends = np.concatenate(([0], np.cumsum(rare))).astype(np.int32)
                runs, begins = byte_runs(part, own)
                scores = model.score(runs)
                unknown = np.flatnonzero(np.isnan(scores))
                scores[unknown] = 0
                run_ends = np.searchsorted(unknown, begins).astype(np.int32)
                yield pa.record_batch(
                    [batch.column(0)[i:j], np.diff(bounds), np.bincount(owner[known], minlength=n),
                     np.bincount(owner[known], logs[at[known]], n).astype(np.float64), np.add.reduceat(scores, begins[:-1]),
                     pa.ListArray.from_arrays(ends, W.as_long(words[~known])),
                     pa.ListArray.from_arrays(run_ends, W.as_long(runs[unknown]))],
                    ["row", "words", "known", "logs", "score", "rare", "rare_runs"],
                )

    return run


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a byte model and a word-count baseline learned where ``training`` holds.

    A-Z count as a-z.  Tokens are words parted by ASCII white space, then one end
    per text.  Returns ``id_col``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (the sum over tokens of
    ``log10((c + 1) / (N + V + 1))``) and ``score`` (log10 probability of the
    text's bytes and its end).  A null text counts as empty.  Every row is scored
    for itself, also if ids repeat or are null.  Without training texts every
    byte has the same probability.  Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "lm_scores")
    counts = write_snapshot(
        docs.where(training).select(F.col(text_col).alias("text")).mapInArrow(_counts, "kind int, key long, n long")
        .groupBy("kind", "key").agg(F.sum("n").alias("n")),
        f"{folder}/counts",
    )
    words = counts.where(f"kind = {_WORD}")
    totals = words.agg(F.count("key"), F.coalesce(F.sum("n"), F.lit(0))).first()
    texts = counts.where(f"kind = {_TEXTS}").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # The end is a token too.
    tokens, kinds = totals[1] + texts, totals[0] + bool(texts)

    common, least = _most_frequent(words, MOST_WORDS)
    common = common.select("key", "n").toPandas()
    runs = counts.where(f"kind = {_BYTES}").select("key", "n")
    held, left_out = _most_frequent(runs, MOST_ENTRIES)
    levels = trie_tables(runs, f"{folder}/trie") if left_out else []
    if levels:
        held = held.join(levels[-1], "key").select("key", "log")
    held = held.toPandas()
    model = (FrequentRuns if levels else Trie)(held["key"].to_numpy(np.int64).view(np.uint64), held.iloc[:, 1].to_numpy(np.float64))

    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("at")).alias("row"),
                       F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    scored = write_snapshot(
        rows.mapInArrow(
            _scores(model, common["key"].to_numpy(np.int64).view(np.uint64), np.log10(common["n"].to_numpy(np.float64) + 1)),
            f"row struct<id: {kind}, at: bigint>, words long, known long, logs double, score double, rare array<long>, "
            "rare_runs array<long>",
        ),
        f"{folder}/texts",
    )
    rare = (
        scored.select(F.col("row.at").alias("at"), F.explode("rare").alias("key"))
        .join(words.where(F.floor(F.log2("n")) < least).select("key", "n"), "key")
        .groupBy("at").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    score = F.col("score")
    scored_texts = scored.drop("rare", "rare_runs").withColumn("at", F.col("row.at")).join(rare, "at", "left")
    if levels:
        places = scored.select(F.col("row.at").alias("at"), F.explode("rare_runs").alias("key"))
        more = places.join(_looked_up(places.select("key").distinct(), levels).withColumnRenamed("score", "log"), "key")
        scored_texts = scored_texts.join(more.groupBy("at").agg(F.sum("log").alias("more_score")), "at", "left")
        score += F.coalesce("more_score", F.lit(0.0))
    none = F.lit(0)
    n_tokens = F.col("words") + 1
    end = (1, float(np.log10(texts + 1))) if texts else (0, 0.0)
    return (
        scored_texts.select(
            F.col("row.id").alias(id_col), n_tokens.alias("n_tokens"),
            (F.col("known") + F.coalesce("more_known", none) + end[0]).alias("n_known"),
            F.lit(int(tokens)).cast("long").alias("train_tokens"),
            (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + end[1]
             - n_tokens * F.lit(float(np.log10(tokens + kinds + 1)))).alias("base_score"),
            score.alias("score"),
        )
    )

"""Groups of spelling variants, found by walking a trie level by level with joins.

The trie is a table of nodes, each a beginning of some word with the letters
that follow it.  The frontier is a table of states: a word, how much of it is
matched, the node reached and whether an edit has been made.  Joining the
frontier with the nodes of one level moves every state one letter on: it follows
the word's next letter, or makes its one edit there.  States that reach the end
of another word with one edit name two near words.

An edit in the first half of a word is one in the second half of the word read
backwards, so a second trie holds the words reversed, and all states begin at
the middle of their word, where few letters can follow.  Of two words that
differ by one letter more, the longer one finds the shorter; of two that differ
in a letter, the one with the smaller letter finds the other.

A trie of very long words would need as many joins as letters.  For those, each
word gives a hash for every letter left out; near words share one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import as_long, mix
from ledgerline.session import run_dir
from ledgerline.sources.sinks import write_snapshot

#: A letter of a word, where A-Z are lower-cased already.
LETTER = "[a-z\u00c0-\u00ff]"
#: Marks the end of a word in the trie; sorts before all letters.
END = "$"
#: Words of this many letters or more are compared by hashes.
LONG = 40
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 1 << 18


def _counts(letters: int):
    run_of_letters = re.compile(f"{LETTER}{{{letters},}}")

    def table(seen: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(run_of_letters.findall((text.as_py() or b"").lower().decode()))
                if len(seen) > COUNTED:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    return run


def count_words(docs: DataFrame, text_col: str = "text", letters: int = 6) -> DataFrame:
    """``word`` and ``n``, its number in all texts, of every run of at least ``letters`` letters.

    Letters are A-Z, which are lower-cased, a-z and U+00C0 to U+00FF.
    """
    found = docs.select(F.col(text_col).cast("binary")).mapInArrow(_counts(letters), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each word as it is, and with each letter left out: together with its place, or with none."""
    for batch in batches:
        for name, word in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) << np.uint64(40)
            place = np.arange(len(codes), dtype=np.uint64)
            none = np.zeros(1, np.uint64)
            before = np.concatenate((none, np.cumsum(mix(codes + place))))
            after = np.concatenate((np.cumsum(mix(codes + place - np.uint64(1))[::-1])[::-1], none))
            shorter = before[:-1] + after[1:]
            keys = np.concatenate((before[-1:], shorter, mix(shorter + place * np.uint64(2) + np.uint64(1))))
            kinds = np.repeat(["whole", "shorter", "replaced"], [1, len(codes), len(codes)])
            yield pa.record_batch([pa.array(np.full(len(keys), name)), pa.array(as_long(keys)), pa.array(kinds, pa.string())],
                                  ["id", "key", "kind"])


def _near_long_words(words: DataFrame) -> DataFrame:
    """Near words of which one has at least ``LONG`` letters."""
    long = words.where(F.length("word") >= LONG - 1).select("word", F.xxhash64("word").alias("id"))
    hashes = long.select("id", "word").mapInArrow(_left_out, "id long, key long, kind string").distinct()
    one, other = hashes, hashes.select(F.col("id").alias("other"), "key", F.col("kind").alias("other_kind"))
    pairs = one.join(other, "key").where(
        "kind = 'whole' and other_kind = 'shorter' or kind = 'replaced' and other_kind = kind and id < other")
    named = pairs.select("id", "other").distinct().join(long, "id").join(
        long.select(F.col("id").alias("other"), F.col("word").alias("near")), "other")
    return named.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def near_words(words: DataFrame, letters: int = 6) -> DataFrame:
    """Pairs ``word`` and ``near`` that differ by one inserted, deleted or replaced letter, each once.

    ``words`` has distinct words of at least ``letters`` letters in its column ``word``.
    """
    folder = run_dir(words.sparkSession, "near_words")
    short = words.select("word").where(F.length("word") < LONG)
    size = F.length("key")
    keys = short.selectExpr("stack(2, false, word, true, reverse(word)) as (reversed, key)")
    first = max(letters // 2, 0)
    following = F.expr(f"substring(concat(key, '{END}{END}'), depth + 1, 2)")
    edges = write_snapshot(
        keys.select("reversed", "key", F.explode(F.sequence(F.lit(first), size)).alias("depth"))
        .select("reversed", "depth", F.expr("left(key, depth)").alias("node"), following.alias("next"))
        .groupBy("reversed", "depth", "node", F.left("next", F.lit(1)).alias("letter"))
        .agg(F.concat_ws("", F.collect_set(F.right("next", F.lit(1)))).alias("then")),
        f"{folder}/edges", partition_by=("depth",))
    # States are many for their bytes, so their number decides how many tasks share a level.
    tasks = min(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + short.count() // 20_000)
    longest = short.agg(F.max(F.length("word"))).first()[0] or 0

    reached = None
    for depth in range(first, longest + 1):
        frontier = keys.where(F.floor(size / 2) == depth).select(
            "reversed", "key", F.lit(depth).alias("matched"), F.expr(f"left(key, {depth})").alias("node"),
            F.lit(False).alias("edited"))
        if reached is not None:
            frontier = frontier.unionByName(reached.where("not ended").drop("ended"))
        # The next three letters of the word; the second one is next once a letter is left out.
        nearest = frontier.selectExpr("*", f"substring(concat(key, '{END}{END}{END}'), matched + 1, 3) as abc").selectExpr(
            "*", "left(abc, 1) as a", "substring(abc, 2, 1) as b", "right(abc, 1) as c").repartition(tasks, "reversed", "node")
        level = edges.where(F.col("depth") == depth).select("reversed", "node", "letter", "then")
        moved = nearest.join(level, ["reversed", "node"]).where(f"edited or a != '{END}'").selectExpr(
            "*", "letter = a and (not edited or instr(then, b) > 0) as follows",
            "not edited and letter > a and instr(then, b) > 0 as replaces",
            "not edited and letter = b and a != b and instr(then, c) > 0 as leaves_out")
        # A state moves on by one letter, or by two if it leaves one out.
        steps = F.explode(F.array(F.when(F.expr("follows or replaces"), 1), F.when(F.col("leaves_out"), 2)))
        reached = write_snapshot(
            moved.where("follows or replaces or leaves_out").select("*", steps.alias("step")).where("step is not null")
            .select("reversed", "key", (F.col("matched") + F.col("step")).alias("matched"),
                    F.expr(f"if(letter = '{END}', node, concat(node, letter))").alias("node"),
                    F.expr("edited or not follows or step = 2").alias("edited"), (F.col("letter") == END).alias("ended")),
            f"{folder}/frontier/depth={depth}")

    def forward(name: str) -> Column:
        return F.when(F.col("reversed"), F.reverse(name)).otherwise(F.col(name))

    found = _near_long_words(words)
    if reached is not None:
        ended = words.sparkSession.read.parquet(f"{folder}/frontier").where("ended")
        found = found.unionByName(ended.select(forward("key").alias("word"), forward("node").alias("near")))
    return found.selectExpr("stack(2, word, near, near, word) as (word, near)").distinct()


def spelling_variants(docs: DataFrame, text_col: str = "text", letters: int = 6, least: int = 5,
                      times: int = 5) -> DataFrame:
    """Every frequent word, with the more frequent word that it is a variant of.

    Words are runs of at least ``letters`` letters (see ``count_words``) that
    occur at least ``least`` times in all texts.  Two words are near if one
    inserted, deleted or replaced letter parts them.  Returns ``word``; ``form``,
    its most frequent near word (the first in code-point order, if several are)
    if that occurs at least ``times`` as often, else null; ``root``, the word
    that following forms leads to, or the word itself; ``n``; ``n_near``, its
    number of near words; and ``form_n``, the form's number.  A null or empty
    text has no words.  Repeated rows count each for itself; other columns are
    ignored.
    """
    folder = run_dir(docs.sparkSession, "spelling_variants")
    words = write_snapshot(count_words(docs, text_col, letters).where(F.col("n") >= least), f"{folder}/words")
    counted = near_words(words, letters).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(
        F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    grouped = words.join(best, "word", "left")
    is_form = -F.col("best.less") >= times * F.col("n")
    grouped = write_snapshot(
        grouped.select("word", F.when(is_form, F.col("best.near")).alias("form"), "n",
                       F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                       F.when(is_form, -F.col("best.less")).alias("form_n")), f"{folder}/forms")

    # Each round doubles how many forms are followed; counts grow along the way, so a few rounds reach the end.
    most, steps = words.agg(F.max("n")).first()[0] or 0, 0
    while times > 1 and most >= least:
        most, steps = most // times, steps + 1
    roots = grouped.where("form is not null").select("word", F.col("form").alias("root"))
    for k in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = write_snapshot(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                               f"{folder}/roots_{k}")
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

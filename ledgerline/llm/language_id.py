"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound
into one vector: the first letter's vector rotated by two places, the second's
by one, and the third's, multiplied place by place.  A document is the bundle
(sum) of its trigram vectors, a language prototype the bundle of its documents,
and a document belongs to the prototype with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import give_back

DIMENSIONS = 1024
#: Documents of each language that its prototype is made of, about.
PER_LANGUAGE = 5000
UNDETERMINED = "und"

_SYMBOLS = 4096
_CHARS = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each code point, 0 for all but letters, and the symbols' vectors."""
    symbol = np.zeros(0x110000, np.int64)
    letters = [c for c in range(0x110000) if chr(c).isalpha()]
    symbol[letters] = np.array(letters) % (_SYMBOLS - 1) + 1
    signs = np.random.Generator(np.random.PCG64(7)).integers(0, 2, (_SYMBOLS, DIMENSIONS), dtype=np.int8)
    return symbol, signs * np.int8(2) - np.int8(1)


def _trigram_vectors(codes: np.ndarray) -> np.ndarray:
    _, vectors = _letters()
    first, second, third = (vectors[codes // _SYMBOLS**k % _SYMBOLS] for k in (2, 1, 0))
    return (np.roll(first, 2, axis=1) * np.roll(second, 1, axis=1) * third).astype(np.float32)


def profiles(texts: list[str]) -> np.ndarray:
    """One unit vector per text; zeros for a text without letters."""
    symbol, _ = _letters()
    keys = []
    for k, text in enumerate(texts):
        marks = symbol[np.frombuffer(f" {text} ".lower().encode("utf-32-le", "replace"), np.uint32)]
        marks = marks[np.concatenate(([True], (marks[1:] != 0) | (marks[:-1] != 0)))]
        if marks.any():
            keys.append((marks[:-2] * _SYMBOLS + marks[1:-1]) * _SYMBOLS + marks[2:] + (k << 36))
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if keys:
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        codes, column = np.unique(keys & ((1 << 36) - 1), return_inverse=True)
        for start in range(0, len(codes), 4096):
            some = (column >= start) & (column < start + 4096)
            table = np.zeros((len(texts), min(4096, len(codes) - start)), np.float32)
            table[keys[some] >> 36, column[some] - start] = counts[some]
            out += table @ _trigram_vectors(codes[start : start + 4096])
        out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    return out


def _groups(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Texts of about a million characters together, with the place of the first."""
    first, held, size = 0, [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size > _CHARS or len(held) == 1000:
            yield first, held
            first, held, size = first + len(held), [], 0
    if held:
        yield first, held


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for first, texts in _groups(batch.column(1).to_pylist()):
            found = profiles(texts)
            own = langs[first : first + len(texts)]
            for lang in set(own):
                total[lang] = total.get(lang, 0) + found[own == lang].sum(axis=0, dtype=np.float64)
    yield pa.record_batch([pa.array(list(total), pa.string()), pa.array([v.tolist() for v in total.values()],
                                                                       pa.list_(pa.float64()))], ["lang", "sums"])


def language_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                        per_language: int = PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Unit prototypes of the languages in ``lang_col``.

    Made of about ``per_language`` documents of each language, chosen by a hash
    of the text; rows without a language or text are left out.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    known = known.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.lit(1.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, per_language / n))).otherwise(share)
    some = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    rows = (
        some.mapInArrow(_sums, "lang string, sums array<double>")
        .select("lang", F.posexplode("sums").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
        .toPandas()
    )
    found = {}
    for lang, part in rows.groupby("lang"):
        vector = np.zeros(DIMENSIONS)
        vector[part["at"]] = part["value"]
        if vector.any():
            found[lang] = vector / np.linalg.norm(vector)
    return found


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 at least) to every row.

    The whole text counts.  A null text, one without letters, or any text when
    there are no prototypes, is ``und`` with score 0.  Ties go to the language
    that sorts first.  Columns named ``lang_pred`` or ``score`` are replaced.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(-1, DIMENSIONS)

    @F.pandas_udf("lang_pred string, score double")
    def judge(texts):
        import pandas as pd

        labels, scores = [], []
        for _, some in _groups(texts.tolist()):
            found = profiles(some)
            cosines = found @ matrix.T if names else np.zeros((len(some), 1))
            best = cosines.argmax(axis=1)
            sure = found.any(axis=1) & bool(names)
            labels += [names[k] if s else UNDETERMINED for k, s in zip(best, sure, strict=True)]
            scores.append(np.where(sure, np.clip(cosines.max(axis=1), 0, 1), 0))
        give_back()
        return pd.DataFrame({"lang_pred": labels, "score": np.concatenate(scores) if scores else []})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    # Spark would judge every text again for each filter on the result if it took this for a pure function.
    judged = docs.select(*kept, judge.asNondeterministic()(F.col(text_col)).alias("_judged"))
    return judged.select(*kept, "_judged.lang_pred", "_judged.score")


def hash_fold(id_col: str, folds: int) -> Column:
    """A document's fold by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds

"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent letter n-grams. A text
gets a list of its own, and the language whose profile has the n-grams in the
most similar order: the least sum of places that they are out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# N-grams in a profile.
PLACES = 400
# Letters are numbered 1-63, a to z first; 0 stands for everything between words.
SYMBOLS = 64
GRAMS = SYMBOLS + SYMBOLS ** 2 + SYMBOLS ** 3
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of each code point."""
    letters = np.array([chr(c).isalpha() for c in range(0x110000)])
    symbols = np.where(letters, 27 + np.arange(0x110000) % (SYMBOLS - 27), 0).astype(np.int32)
    symbols[97:123] = np.arange(1, 27)
    return symbols


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three symbols in a whole text, and their
    counts. An n-gram may touch the edge of a word but not cross it."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    s = np.concatenate([[0], _symbols()[points], [0]])
    s = s[(s > 0) | np.concatenate([[True], s[:-1] > 0])]
    two = s[:-1] * SYMBOLS + s[1:]
    three = two[:-1] * SYMBOLS + s[2:]
    found = np.concatenate([s[s > 0], SYMBOLS + two, SYMBOLS + SYMBOLS ** 2 + three[s[1:-1] > 0]])
    return np.unique(found, return_counts=True) if (s > 0).any() else (found[:0], found[:0])


def _first(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, ties by number."""
    return found[np.lexsort((found, -counts))[:PLACES]]


def language_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """Profiles from all of ``docs`` (text, lang); rows without a language are
    left out. A profile has at most PLACES n-grams, so the result is small."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
                found, counts = grams(text.as_py())
                if lang not in totals:
                    totals[lang] = np.zeros(GRAMS, dtype=np.int64)
                totals[lang][found] += counts
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(total[found])],
                                             names=["lang", "gram", "n"])

    totals = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
              .mapInArrow(count, "lang STRING, gram BIGINT, n BIGINT").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "gram")))
    rows = totals.groupBy("lang").agg(F.slice(ordered, 1, PLACES)["gram"].alias("grams")).collect()
    return {r["lang"]: r["grams"] for r in sorted(rows)}


def identify(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Per row of ``docs`` (doc_id, text; other columns are ignored): ``doc_id``,
    ``lang_pred`` and ``score``, the share of places that agree (0 to 1).

    A text without a letter, a null one, or any text without profiles is
    ``und`` with score 0. Equal distances go to the first language by name.
    """
    languages = sorted(profiles)
    places = np.full((len(languages), GRAMS), PLACES, dtype=np.int16)
    for row, lang in zip(places, languages, strict=True):
        row[profiles[lang]] = np.arange(len(profiles[lang]))
    known = np.flatnonzero((places < PLACES).any(axis=0))
    places = places[:, known]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = np.full(GRAMS, len(known), dtype=np.int64)
        column[known] = np.arange(len(known))
        table = np.concatenate([places, np.full((len(languages), 1), PLACES, dtype=np.int16)], axis=1).astype(np.int32)
        for batch in batches:
            best, score = [], []
            for text in batch.column("text"):
                own = _first(*grams(text.as_py()))
                if not len(own) or not languages:
                    best.append(UNDETERMINED)
                    score.append(0.0)
                    continue
                away = np.minimum(np.abs(table[:, column[own]] - np.arange(len(own))), PLACES).sum(axis=1)
                away = np.where((table[:, column[own]] == PLACES).all(axis=1), PLACES * len(own), away)
                best.append(languages[int(away.argmin())])
                score.append(1 - float(away.min()) / (PLACES * len(own)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best, pa.string()), pa.array(score, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id BIGINT, lang_pred STRING, score DOUBLE")

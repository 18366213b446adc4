"""Quality rules: texts whose make-up is unlike their language's are rejected.

A text is described by two histograms, of character classes and of its language's
common words. These are the words that most of the language's texts have, so no
language needs a list of its own. Each language's reference is the sum over all its
texts that pass the plain rules and are nearly free of symbols. The Jensen-Shannon
distance to the reference decides, and only for texts long enough for it to mean
something.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelab.llm.tables import written
from ratelab.llm.words import Texts, Words, mix, runs, sums_per_text, text_slices, words_of

# Common words of each language.
COMMON = 24
SYMBOLS = "#*$%&|<>"
CHAR_CLASSES = ("lower", "upper", "digit", "space", "stop", "symbol", "other")

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
# Texts are compared by character classes from this many characters on, and by
# common words from this many words on.
GUARD_CHARS = 100
GUARD_WORDS = 50
# Largest Jensen-Shannon distances (0: equal, 1: nothing in common) of good texts:
# a fixed part, and one for chance that shrinks with the root of the length.
CHAR_DISTANCE = (0.12, 2.2)
WORD_DISTANCE = (0.15, 2.2)

_FEATURES = ("doc_id BIGINT, lang STRING, n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
             "n_repeat_words BIGINT, chars ARRAY<BIGINT>, words ARRAY<BIGINT>")


def _char_class() -> np.ndarray:
    """The class of each byte; the later bytes of a character have none."""
    kinds = np.full(256, 6, dtype=np.int64)
    kinds[97:123], kinds[65:91], kinds[48:58] = 0, 1, 2
    kinds[[9, 10, 11, 12, 13, 32]] = 3
    kinds[[ord(c) for c in ".,;:!?'\"()-"]] = 4
    kinds[[ord(c) for c in SYMBOLS]] = 5
    kinds[0x80:0xC0] = 7
    kinds[0xC0:] = 0  # letters beyond ASCII, for the most part
    return kinds


_CLASS = _char_class()


def _repeated(words: Words) -> np.ndarray:
    """For each word, whether it lies in a WINDOW of words that its text has twice."""
    value, first = runs(words, WINDOW)
    value = mix(value + mix(words.text[first].astype(np.uint64)))
    order = np.argsort(value)
    same = value[order[1:]] == value[order[:-1]]
    twice = np.zeros(len(value), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words.hash) + 1, dtype=np.int64)
    np.add.at(edges, first[twice], 1)
    np.add.at(edges, first[twice] + WINDOW, -1)
    return np.cumsum(edges[:-1]) > 0


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _histogram(texts: Texts) -> np.ndarray:
    of = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    return np.bincount(of * 8 + _CLASS[texts.data], minlength=8 * len(texts)).reshape(-1, 8)


def _keys(word: np.ndarray, group: np.ndarray) -> np.ndarray:
    """One hash for each word and its text's number or language."""
    return mix(word ^ mix(group.astype(np.uint64)))


def common_words(docs: DataFrame) -> dict[str, np.ndarray]:
    """Per language the hashes of the COMMON words that most of its texts have.

    Texts under MIN_WORDS words or with many symbols don't count, nor do those of
    unknown language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            of = langs.indices.to_numpy()
            for texts in text_slices(batch.column("text")):
                words = words_of(texts)
                plain = (words.per_text >= MIN_WORDS) & (100 * _histogram(texts)[:, 5] <= np.diff(texts.offsets))
                word, text = (x[plain[words.text]] for x in (words.hash, words.text))
                once = np.unique(_keys(word, text), return_index=True)[1]
                word, lang = word[once], of[texts.first + text[once]]
                _, at, n = np.unique(_keys(word, lang), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[at])), pa.array(word[at].view(np.int64)), pa.array(n)],
                                                 names=["lang", "word", "n"])

    counts = (docs.where("lang IS NOT NULL").select("text", "lang").mapInArrow(count, "lang STRING, word BIGINT, n BIGINT")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    found: dict[str, list[int]] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= COMMON).orderBy("lang", "place").collect():
        found.setdefault(row["lang"], []).append(row["word"])
    return {lang: np.array(words, dtype=np.int64).view(np.uint64) for lang, words in found.items()}


def text_features(docs: DataFrame, common: dict[str, np.ndarray]) -> DataFrame:
    """Word, symbol and repetition counts and both histograms per text.

    ``lang`` is a language of ``common``: the text's own or, if that isn't there, the
    one of which it has most common words.
    """
    names = [*common, None]
    of_lang = np.repeat(np.arange(len(common)), [len(w) for w in common.values()])
    listed = np.concatenate([*common.values(), np.zeros(0, dtype=np.uint64)])
    place = np.concatenate([*(np.arange(len(w)) for w in common.values()), np.zeros(0, dtype=np.int64)])
    order = np.argsort(_keys(listed, of_lang))

    def nearest(words: Words, text: int) -> int:
        own = words.hash[np.searchsorted(words.text, text):np.searchsorted(words.text, text, side="right")]
        return int(np.argmax([np.isin(own, w).sum() for w in common.values()])) if common else -1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = np.append(_keys(listed, of_lang)[order], np.uint64(0))
        slot = np.append(place[order], COMMON)
        number = {name: i for i, name in enumerate(common)}
        for batch in batches:
            langs = np.array([number.get(lang, -1) for lang in batch.column("lang").to_pylist()], dtype=np.int64)
            for texts in text_slices(batch.column("text")):
                words, folded = words_of(texts, fold_case=False), words_of(texts)
                n = len(texts)
                chars = np.concatenate([[0], np.cumsum(_CLASS[texts.data] != 7)])
                classes = _histogram(texts)
                lang = langs[texts.first:texts.first + n]
                for text in np.flatnonzero(lang < 0):
                    lang[text] = nearest(folded, text)
                key = _keys(folded.hash, lang[words.text])
                at = np.searchsorted(ranked[:-1], key)
                at = np.where(ranked[at] == key, slot[at], COMMON)
                histogram = np.bincount(words.text * (COMMON + 1) + at, minlength=n * (COMMON + 1)).reshape(n, -1)
                part = batch.slice(texts.first, n)
                columns = [words.per_text, sums_per_text(words, chars[words.end] - chars[words.start]), classes[:, 5],
                           [_repeated_lines(t.as_py()) for t in part.column("text")], sums_per_text(words, _repeated(words))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([names[i] for i in lang], pa.string()), *(pa.array(np.asarray(c).astype(np.int64)) for c in columns),
                     pa.array(classes[:, :7].tolist(), pa.list_(pa.int64())), pa.array(histogram.tolist(), pa.list_(pa.int64()))],
                    names=[x.split()[0] for x in _FEATURES.split(", ")])

    return docs.select("doc_id", "text", "lang").mapInArrow(features, _FEATURES)


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of counts to its reference."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / np.maximum(reference.sum(axis=1, keepdims=True), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=1) for x in (p, q)]
    return np.sqrt(np.clip(sum(parts) / 2, 0, 1))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge every text of ``docs`` (doc_id, text, lang; other columns are ignored).

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under MIN_WORDS words, or
    too many of them in repeated windows), ``char_distance``, ``word_distance``
    and ``kept``. A null text has no words and fails. Texts of unknown language
    are compared with the one whose common words they have. The only text of a language
    is its own reference and passes. Repeated rows are judged alike.
    """
    failed = F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")
    found = written(text_features(docs, common_words(docs)).withColumn("base_failed", failed), "text-features")
    sums = [F.sum(F.col(name)[i]).alias(f"{name}{i}") for name, n in (("chars", 7), ("words", COMMON + 1)) for i in range(n)]
    # One row per language.
    rows = found.where("NOT base_failed AND lang IS NOT NULL AND 100 * n_symbols <= word_chars").groupBy("lang").agg(*sums).collect()
    references = {r["lang"]: np.array(r[1:], dtype=np.float64) for r in rows}

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            chars, words = (np.array(batch.column(name).to_pylist(), dtype=np.float64) for name in ("chars", "words"))
            # Without a good text in its language, a text has nothing to differ from.
            reference = np.stack([references.get(lang, own) for lang, own in zip(batch.column("lang").to_pylist(), np.hstack([chars, words]), strict=True)])
            far = distance(chars, reference[:, :7]), distance(words, reference[:, 7:])
            odd = np.zeros(len(batch), dtype=bool)
            for counts, gap, guard, (fixed, chance) in ((chars, far[0], GUARD_CHARS, CHAR_DISTANCE),
                                                        (words, far[1], GUARD_WORDS, WORD_DISTANCE)):
                size = np.maximum(counts.sum(axis=1), 1)
                odd |= (size >= guard) & (gap > fixed + chance / np.sqrt(size))
            plain = [name for name in batch.schema.names if name not in ("lang", "chars", "words")]
            kept = ~odd & ~batch.column("base_failed").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in plain), *map(pa.array, (*far, kept))],
                                             names=[*plain, "char_distance", "word_distance", "kept"])

    return found.mapInArrow(distances, "doc_id BIGINT, n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
                                       "n_repeat_words BIGINT, base_failed BOOLEAN, char_distance DOUBLE, word_distance DOUBLE, kept BOOLEAN")

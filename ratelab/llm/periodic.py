"""Passages that repeat themselves: maximal runs of a periodic stretch of words.

A run is a stretch of words in which every word equals the one a fixed number of
words (its period) before it, as far as that goes. Generated and badly extracted
texts are full of them: "buy now buy now buy now". Each run is cut back to its
first period.

Runs are found while words are appended. The stream is divided into blocks of
1, 2, 4, ... words. Each completed block is a catcher: the latest words are
compared with the block of their length that lies two or three blocks back, and a
match shows a repetition at that distance. Every square (a stretch followed by
itself) holds a block that is caught this way, so each word costs a few
comparisons per block length. Squares of one period that overlap are one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelab.llm.words import mix, text_slices, words_of

RUNS_TYPE = "ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>"
_RUN_ARROW = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]
_ORDER = np.uint64(0x9E3779B97F4A7C15)


class SquareCatcher:
    """Finds the runs of a growing stream of hashed words.

    Only periods up to ``longest`` are looked for. Comparisons are of 64-bit
    hashes. The stream costs about 8 bytes per word and block length.
    """

    def __init__(self, longest: int):
        self.longest = max(longest, 1)
        # windows[k][i]: hash of the 2**k words from i on.
        self.windows = [np.zeros(0, dtype=np.uint64)]
        while 2 << len(self.windows) <= self.longest:
            self.windows.append(np.zeros(0, dtype=np.uint64))
        # Repetitions: words first..last-1 equal those ``period`` words later.
        self.period = self.first = self.last = np.zeros(0, dtype=np.int64)

    def append(self, words: np.ndarray) -> None:
        """Take in more words; what they repeat or continue is then known."""
        before = len(self.windows[0])
        size = before + len(words)
        self.windows[0] = np.concatenate([self.windows[0], words])
        complete = [before]
        for k in range(1, len(self.windows)):
            half, shorter, have = 1 << k - 1, self.windows[k - 1], len(self.windows[k])
            complete.append(have)
            more = shorter[have:max(len(shorter) - half, have)]
            self.windows[k] = np.concatenate([self.windows[k], mix(more * _ORDER + shorter[have + half:][:len(more)])])
        going_on = self.last + self.period == before
        self.last[going_on] = self._forward(self.last[going_on], self.period[going_on])
        found = [(self.period, self.first, self.last)]
        for k, windows in enumerate(self.windows):
            block = 1 << k
            new = np.arange(complete[k], len(windows))
            for back in (1, 2, 3) if k == 0 else (2, 3):
                caught = (new // block - back) * block
                i, b = new[caught >= 0], caught[caught >= 0]
                same = windows[i] == windows[b]
                i, b = i[same], b[same]
                # A block whose forerunner matched too belongs to a known repetition.
                known = b >= block
                known[known] = windows[i[known] - block] == windows[b[known] - block]
                i, b = i[~known], b[~known]
                period = i - b
                near = period <= self.longest
                b, period = b[near], period[near]
                found.append((period, self._backward(b, period, k), self._forward(b + block, period)))
        period, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
        # Too short for a square, and cannot grow any more.
        keep = (last - first >= period) | (last + period == size)
        self.period, self.first, self.last = period[keep], first[keep], last[keep]

    def _forward(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """How far the words from ``at`` on equal those a period later."""
        at = at.copy()
        for k in reversed(range(len(self.windows))):
            windows, active = self.windows[k], np.arange(len(at))
            while len(active):
                active = active[at[active] + period[active] < len(windows)]
                active = active[windows[at[active]] == windows[at[active] + period[active]]]
                at[active] += 1 << k
        return at

    def _backward(self, at: np.ndarray, period: np.ndarray, level: int) -> np.ndarray:
        """Where the repetition around ``at`` begins, less than 2**level words before."""
        at = at.copy()
        for k in reversed(range(level)):
            step = 1 << k
            active = np.flatnonzero(at >= step)
            active = active[self.windows[k][at[active] - step] == self.windows[k][at[active] - step + period[active]]]
            at[active] -= step
        return at

    def runs(self, exponent: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, length, period) of all runs so far that hold their period at
        least ``exponent`` (2 or more) times and have ``least`` words."""
        length = self.last - self.first + self.period
        keep = length >= np.maximum(exponent * self.period, least)
        start, length, period = self.first[keep], length[keep], self.period[keep]
        order = np.lexsort((period, length, start))
        start, length, period = start[order], length[order], period[order]
        # The same stretch also has multiples of its period.
        smallest = np.ones(len(start), dtype=bool)
        smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
        start, length, period = start[smallest], length[smallest], period[smallest]
        order = np.lexsort((period, start))
        return start[order], length[order], period[order]


def periodic_runs(docs: DataFrame, exponent: int = 4, least: int = 6) -> DataFrame:
    """Find and cut back periodic stretches in each row of ``docs`` (doc_id, text;
    other columns are ignored).

    Returns ``doc_id``, ``runs`` (start, length and period in words, by start,
    then period) of at least ``exponent`` periods and ``least`` words, and
    ``collapsed``: the text's words without those that follow a run's first
    period, joined by single spaces. Words are cut at white space and compared
    exactly. Null and empty texts have no runs and an empty result. Each row
    stands alone, so repeated rows and ids don't matter.
    """
    if exponent < 2:
        raise ValueError("a run holds its period at least twice")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = words_of(texts, fold_case=False)
                # A mark of its own after each text keeps runs within texts.
                begins = np.cumsum(words.per_text + 1) - words.per_text - 1
                stream = mix(np.arange(len(words.hash) + len(texts), dtype=np.uint64) + _ORDER)
                stream[np.arange(len(words.hash)) + words.text] = words.hash
                catcher = SquareCatcher(int(words.per_text.max()) // exponent)
                catcher.append(stream)
                start, length, period = catcher.runs(exponent, least)
                depth = np.zeros(len(stream) + 1, dtype=np.int64)
                np.add.at(depth, start + period, 1)
                np.add.at(depth, start + length, -1)
                kept = np.cumsum(depth) == 0
                text = np.searchsorted(begins, start, side="right") - 1
                per_text = np.bincount(text, minlength=len(texts))
                collapsed = []
                for t, (a, b) in enumerate(zip(texts.offsets, texts.offsets[1:], strict=False)):
                    own = texts.data[a:b].tobytes().split()
                    if per_text[t]:
                        own = [own[k] for k in np.flatnonzero(kept[begins[t]:begins[t] + len(own)])]
                    collapsed.append(b" ".join(own))
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - begins[text], length, period)], fields=[pa.field(*x) for x in _RUN_ARROW])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(texts.first, len(texts)),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32), runs),
                    pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(found, f"doc_id BIGINT, runs {RUNS_TYPE}, collapsed STRING")


def run_report(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs``: the number of runs, the longest one (of equal
    ones the first, then that of the smallest period) and its exponent in
    thousandths, null without runs, and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))

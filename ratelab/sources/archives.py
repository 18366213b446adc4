"""Zip archives of rating exports.

Unzipping is the one step Spark has no built-in for. Each archive is a row
(name, bytes); ``mapInPandas`` opens it with Python's ``zipfile`` on the
executor and emits one row per text line of the wanted members, so archives
are read in parallel and everything after the unzip (parsing, joins) is
ordinary Spark SQL.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATINGS_MEMBER = "export/ratings.dat"
MOVIES_MEMBER = "export/movies.dat"
LINE_SCHEMA = "archive_name string, member string, line_no bigint, line string"
MEMBER_SCHEMA = "archive_name string, member string, size bigint"
# Archives per task: each one is held in memory while it is read.
ARCHIVES_PER_TASK = 4
# Lines of a member that are unpacked at a time.
LINES_PER_BATCH = 50_000

# The readers below run in executor Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _text_lines(member: IO[bytes]) -> Iterator[str]:
    """UTF-8 text split at newlines; a final newline adds no empty line."""
    for line in io.TextIOWrapper(member, encoding="utf-8", errors="replace", newline="\n"):
        yield line.removesuffix("\n")


def _member_lines(members: tuple[str, ...], portion: int):
    def rows(name: str, member: str, first: int, lines: list) -> pd.DataFrame:
        return pd.DataFrame({"archive_name": name, "member": member, "line_no": pd.Series(range(first, first + len(lines)), dtype="int64"),
                             "line": pd.Series(lines, dtype="object")})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["archive_name"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for member in set(members).intersection(zf.namelist()):
                        yield rows(name, member, 0, [None])
                        with zf.open(member) as data:
                            lines, first = _text_lines(data), 1
                            while part := list(islice(lines, portion)):
                                yield rows(name, member, first, part)
                                first += len(part)
    return run


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for name, content in zip(batch["archive_name"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                rows.extend((name, info.filename, info.file_size) for info in zf.infolist())
        yield pd.DataFrame(rows, columns=["archive_name", "member", "size"]).astype({"size": "int64"})


def _spread(archives: DataFrame, n_archives: int | None) -> DataFrame:
    n = archives.count() if n_archives is None else n_archives
    return archives.repartition(max(1, -(-n // ARCHIVES_PER_TASK)), "archive_name")


def archive_contents(archives: DataFrame, members: tuple[str, ...] = (RATINGS_MEMBER, MOVIES_MEMBER),
                     n_archives: int | None = None, portion: int = LINES_PER_BATCH) -> DataFrame:
    """One row per text line of the named members of every archive, and one with
    ``line_no`` 0 and no line for each member that is there. Members are unpacked
    ``portion`` lines at a time, so their size doesn't matter."""
    return _spread(archives, n_archives).mapInPandas(_member_lines(members, portion), LINE_SCHEMA)


def archive_lines(archives: DataFrame, members: tuple[str, ...] = (RATINGS_MEMBER, MOVIES_MEMBER),
                  n_archives: int | None = None) -> DataFrame:
    """One row per text line of the named members of every archive."""
    return archive_contents(archives, members, n_archives).where(F.col("line_no") > 0)


def archive_members(archives: DataFrame, n_archives: int | None = None) -> DataFrame:
    """One row per member of every archive (from the zip directory)."""
    return _spread(archives, n_archives).mapInPandas(_members, MEMBER_SCHEMA)


def archives_without(archives: DataFrame, members: DataFrame, member: str = MOVIES_MEMBER) -> DataFrame:
    """Names of archives that lack ``member``."""
    have = members.where(F.col("member") == member).select("archive_name").distinct()
    return archives.select("archive_name").join(have, "archive_name", "left_anti")

"""Sequential additive effect models with shrinkage.

A model is a global mean ``mu`` plus up to five effects fitted once, in the
order movie, user, genres, review year, release year. Effect ``k`` of level
``g`` is

    sum over training rows in g of (rating - mu - earlier effects) / (n_g + lam_k)

so each effect is fitted on what the earlier ones leave, and ``lam_k = 0``
gives a plain mean. A prediction is ``mu`` plus the row's effects; it is not
clipped, and it is null when one of the row's levels was never seen in
training. Null levels (a title with no year, a movie missing from the catalog)
form one level of their own.

Many penalty settings are fitted together. Settings are tuples of penalties
over a prefix of the effect order; settings sharing a prefix share the
residual, so the whole family needs one grouped aggregate per effect depth.
An effect table stores, per level, its row count and the residual sum of each
distinct parent prefix; the effect value for any child penalty ``lam`` is then
``sum / (n + lam)``, computed where it is used. This keeps rows narrow through
the shuffles: a fact row carries two numbers per joined table, not one per
penalty.

Only the movie and user keys have as many levels as there are rows to group.
From the genres effect on, every key is a catalog or calendar attribute with
few levels, so the training rows are joined to the movie and user tables
once and reduced to a cell table: per level of each of these keys, the row
count and the residual sum of each (movie, user) penalty prefix. A later
effect is a level's sum minus the effects fitted before it, which follow from
the number of rows of each (genres, review_year, release_year) combination.
So the user table, which may not fit a broadcast, meets the training rows once
instead of once per later effect. Combinations are many more than levels, and
only their counts are kept: a sum per penalty for each would be nearly as many
numbers as there are rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelab.operators.joins import fits_broadcast
from ratelab.session import compiled_code_limit, enough_tasks, shared_dir

EFFECT_ORDER = ("movie", "user", "genres", "review_year", "release_year")
EFFECT_KEYS = {"movie": "movie_id", "user": "user_id", "genres": "genres",
               "review_year": "review_year", "release_year": "release_year"}

Penalties = tuple[float, ...]
# Most penalty settings scored in one aggregate, to keep generated code small.
SCORE_CHUNK = 24
# First effect depth fitted from the cell table: genres, then the two years.
CELL_FROM = 3


def _norm(penalties: Sequence[float]) -> Penalties:
    return tuple(float(x) for x in penalties)


class PenaltyTree:
    """Penalty settings organised by shared prefix."""

    def __init__(self, settings: Sequence[Sequence[float]], order: Sequence[str] = EFFECT_ORDER):
        self.order = tuple(order)
        self.settings = [_norm(s) for s in settings]
        if any(len(s) > len(self.order) for s in self.settings):
            raise ValueError("more penalties than effects")
        prefixes = {s[:k] for s in self.settings for k in range(len(s) + 1)}
        self.ids = {pref: i for i, pref in enumerate(sorted(prefixes, key=lambda t: (len(t), t)))}
        self.depth = max((len(s) for s in self.settings), default=0)

    def parents_at(self, depth: int) -> list[Penalties]:
        """Distinct prefixes of length depth-1 that have a child at ``depth``."""
        return sorted({s[:depth - 1] for s in self.settings if len(s) >= depth})


def _sum_col(depth: int, parent_id: int) -> str:
    return f"_s{depth}_{parent_id}"


@dataclass
class FittedEffects:
    """``mu`` and one effect table per depth for a family of settings."""

    tree: PenaltyTree
    mu: float
    n_rows: int
    tables: list[DataFrame] = field(default_factory=list)
    table_rows: list[int] = field(default_factory=list)
    cell_from: int | None = None

    # -- expressions ---------------------------------------------------------
    def value(self, prefix: Penalties) -> Column:
        """The effect value of the last effect in ``prefix`` for a joined row."""
        d = len(prefix)
        parent = self.tree.ids[prefix[:-1]]
        return F.col(_sum_col(d, parent)) / (F.col(f"_n{d}") + F.lit(prefix[-1]))

    def prediction(self, setting: Sequence[float]) -> Column:
        """``mu`` plus the row's effects for one setting."""
        s = _norm(setting)
        expr = F.lit(self.mu)
        for k in range(1, len(s) + 1):
            expr = expr + self.value(s[:k])
        return expr

    def residual(self, prefix: Penalties, rating: str = "rating") -> Column:
        return F.col(rating) - self.prediction(prefix)

    def _broadcastable(self, d: int) -> bool:
        table = self.tables[d - 1]
        return fits_broadcast(self.table_rows[d - 1], 64 + 8 * len(table.columns))

    def _join_depth(self, facts: DataFrame, d: int, how: str = "left") -> DataFrame:
        key = EFFECT_KEYS[self.tree.order[d - 1]]
        table = self.tables[d - 1]
        side = F.broadcast(table) if self._broadcastable(d) else table
        return facts.join(side, F.col(key).eqNullSafe(F.col(f"_k{d}")), how).drop(f"_k{d}")

    # -- joins ---------------------------------------------------------------
    def attach(self, facts: DataFrame, depth: int | None = None, how: str = "left",
               start: int = 1) -> DataFrame:
        """Join the effect tables ``start``..``depth`` to fact rows (null-safe keys)."""
        depth = len(self.tables) if depth is None else depth
        out = facts
        # Tables that need a shuffle come first, while the rows are narrow.
        for d in sorted(range(start, depth + 1), key=self._broadcastable):
            out = self._join_depth(out, d, how)
        return out

    # -- outputs -------------------------------------------------------------
    def effect_table(self, setting: Sequence[float], depth: int) -> DataFrame:
        """(level, n, value) of one effect for one setting."""
        s = _norm(setting)[:depth]
        key = EFFECT_KEYS[self.tree.order[depth - 1]]
        return self.tables[depth - 1].select(
            F.col(f"_k{depth}").alias(key), F.col(f"_n{depth}").alias("n"),
            self.value(s).alias("value"))

    def long_tables(self, setting: Sequence[float], spark) -> DataFrame:
        """All effects of one setting as (effect, level, n, value) rows, plus mu."""
        s = _norm(setting)
        parts = [spark.createDataFrame([("mu", None, self.n_rows, self.mu)],
                                       "effect string, level string, n bigint, value double")]
        for d in range(1, len(s) + 1):
            name = self.tree.order[d - 1]
            parts.append(self.tables[d - 1].select(
                F.lit(name).alias("effect"), F.col(f"_k{d}").cast("string").alias("level"),
                F.col(f"_n{d}").cast("long").alias("n"), self.value(s[:d]).alias("value")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def predict(self, facts: DataFrame, setting: Sequence[float], pred: str = "pred") -> DataFrame:
        """Fact rows with the setting's prediction; null for unseen levels."""
        s = _norm(setting)
        joined = self.attach(facts, len(s))
        extra = [c for c in joined.columns if c not in facts.columns]
        return joined.withColumn(pred, self.prediction(s)).drop(*extra)

    def score(self, facts: DataFrame, settings: Sequence[Sequence[float]],
              rating: str = "rating") -> list[dict]:
        """RMSE and missing-prediction count of each setting on ``facts``.

        RMSE is null when any prediction is null, as one unknown level makes
        the whole error unknown. Settings are scored in chunks of one global
        aggregate each, so nothing but a few sums leaves a task.
        """
        settings = [_norm(s) for s in settings]
        ordered = sorted(set(settings), key=lambda t: (len(t), t))
        frame = self.attach(facts, max((len(s) for s in ordered), default=0))
        by_setting = {}
        for start in range(0, len(ordered), SCORE_CHUNK):
            chunk = ordered[start:start + SCORE_CHUNK]
            # Errors are columns first, so that each is computed, and its code compiled, once.
            errors = frame.select(*((F.col(rating) - self.prediction(s)).alias(f"_e{i}") for i, s in enumerate(chunk)))
            aggs = [F.count(F.lit(1)).alias("_n")]
            for i in range(len(chunk)):
                aggs.append(F.sum(F.col(f"_e{i}") * F.col(f"_e{i}")).alias(f"_sse{i}"))
                aggs.append(F.count(f"_e{i}").alias(f"_np{i}"))
            with compiled_code_limit(facts.sparkSession), enough_tasks(facts.sparkSession, self.n_rows):
                row = errors.agg(*aggs).first()
            n = int(row["_n"])
            for i, s in enumerate(chunk):
                n_pred = int(row[f"_np{i}"])
                sse = row[f"_sse{i}"]
                rmse = (sse / n) ** 0.5 if (n > 0 and n_pred == n) else None
                by_setting[s] = {"setting": s, "n": n, "n_missing": n - n_pred, "rmse": rmse}
        results = [by_setting[s] for s in settings]
        return results


Store = Callable[[DataFrame, str], DataFrame]


def _cell_col(base_id: int) -> str:
    return f"_c{base_id}"


def _later_keys(tree: PenaltyTree, start: int) -> list[str]:
    return [EFFECT_KEYS[tree.order[d - 1]] for d in range(start, tree.depth + 1)]


def _cells(fitted: FittedEffects, train: DataFrame, start: int, rating: str) -> DataFrame:
    """Training rows added up per level of each key of depths ``start`` on.

    Per level: the row count and, for each penalty prefix of length ``start - 1``
    that later effects build on, the sum of its residual. ``_keys`` is the grouping
    id, whose bits are 0 for the level's key and 1 for the others.
    """
    tree = fitted.tree
    keys, bases = _later_keys(tree, start), {_cell_col(tree.ids[b]): b for b in tree.parents_at(start)}
    rows = fitted.attach(train, start - 1).select(*keys, *(fitted.residual(b, rating).alias(c) for c, b in bases.items()))
    return rows.groupingSets([[k] for k in keys], *keys).agg(
        F.grouping_id().alias("_keys"), F.count(F.lit(1)).alias("_cn"), *(F.sum(c).alias(c) for c in bases))


def _later_table(fitted: FittedEffects, cells: DataFrame, counts: DataFrame, d: int, start: int) -> DataFrame:
    """The effect table of depth ``d``: a level's residual sum is that of its cell,
    minus the effects of depths ``start`` to ``d - 1`` of its rows."""
    tree = fitted.tree
    key, parents = EFFECT_KEYS[tree.order[d - 1]], tree.parents_at(d)
    own = cells.where(F.col("_keys") == 2 ** (tree.depth - start + 1) - 1 - 2 ** (tree.depth - d)).withColumnsRenamed({key: f"_k{d}", "_cn": f"_n{d}"})
    base = {p: F.col(_cell_col(tree.ids[p[:start - 1]])) for p in parents}
    if d == start:
        return own.select(f"_k{d}", f"_n{d}", *(base[p].alias(_sum_col(d, tree.ids[p])) for p in parents))
    earlier = {p: reduce(Column.__add__, (fitted.value(p[:k]) for k in range(start, d))) for p in parents}
    taken = fitted.attach(counts, d - 1, start=start).groupBy(F.col(key).alias("_level")).agg(
        *(F.sum(F.col("_cn") * e).alias(f"_e{tree.ids[p]}") for p, e in earlier.items()))
    return own.join(taken, F.col(f"_k{d}").eqNullSafe(F.col("_level"))).select(
        f"_k{d}", f"_n{d}", *((base[p] - F.col(f"_e{tree.ids[p]}")).alias(_sum_col(d, tree.ids[p])) for p in parents))


def fit(train: DataFrame, settings: Sequence[Sequence[float]], store: Store,
        order: Sequence[str] = EFFECT_ORDER, rating: str = "rating",
        cell_from: int | None = CELL_FROM) -> FittedEffects:
    """Fit ``mu`` and the effect tables for every setting in one family.

    ``store(df, name)`` writes a table and returns it read back; each effect
    table is stored so the plan of the next depth starts from written data.
    Effects from depth ``cell_from`` on are fitted from the written cell
    table of their keys (``None``: every effect straight from the rows).
    Rows with a null rating must be removed by the caller.
    """
    tree = PenaltyTree(settings, order)
    stats = train.agg(F.avg(rating).alias("mu"), F.count(F.lit(1)).alias("n")).first()
    fitted = FittedEffects(tree, float(stats["mu"]) if stats["mu"] is not None else float("nan"),
                           int(stats["n"]))
    use_cells = cell_from is not None and 1 < cell_from <= tree.depth
    fitted.cell_from = cell_from if use_cells else None
    cells = None
    for d in range(1, tree.depth + 1):
        key = EFFECT_KEYS[tree.order[d - 1]]
        if use_cells and d >= cell_from:
            if cells is None:
                with compiled_code_limit(train.sparkSession), enough_tasks(train.sparkSession, fitted.n_rows):
                    cells = store(_cells(fitted, train, cell_from, rating), "cells")
                    counts = store(train.groupBy(*_later_keys(tree, cell_from)).agg(F.count(F.lit(1)).alias("_cn")), "cell_counts")
            table = _later_table(fitted, cells, counts, d, cell_from)
        else:
            facts = fitted.attach(train, d - 1)
            aggs = [F.count(F.lit(1)).alias(f"_n{d}")]
            for parent in tree.parents_at(d):
                aggs.append(F.sum(fitted.residual(parent, rating)).alias(_sum_col(d, tree.ids[parent])))
            table = facts.groupBy(F.col(key).alias(f"_k{d}")).agg(*aggs)
        with compiled_code_limit(train.sparkSession), enough_tasks(train.sparkSession, fitted.n_rows):
            table = store(table, f"depth{d}")
        fitted.tables.append(table)
        fitted.table_rows.append(table.count())
    return fitted


def best_setting(results: list[dict], key: Callable[[dict], float]) -> dict | None:
    """Lowest RMSE rounded to 12 places; ties go to the smallest key; nulls skipped."""
    scored = [r for r in results if r["rmse"] is not None]
    if not scored:
        return None
    return min(scored, key=lambda r: (round(r["rmse"], 12), key(r)))

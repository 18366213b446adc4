"""The rating study: subsets, fitted models and tuning results for one input.

A ``RatingStudy`` is bound to a rating log and a catalog. Each derived table
(the two labelled splits, the model-ready subsets, the effect tables, the
tuning curve) is written once under the study's folder in the shared work
area and read back by every later step, so reports that share a subset do
not recompute it and a rerun after a stop resumes from the finished tables.
The folder name is derived from the inputs' paths, sizes and modification
times, so changed inputs never reuse stale tables.
"""

from __future__ import annotations

import hashlib
import os
import threading
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.operators import effects as E
from ratelab.operators import enrich as EN
from ratelab.operators import splits as S
from ratelab.session import work_root
from ratelab.sources import store
from ratelab.sources.tables import clustered, read_movies, read_rating_log, table_path, usable_ratings

# Changing how a stored table is computed must change this tag.
LAYOUT_VERSION = "5"

HOLDOUT_P, HOLDOUT_SEED = 0.1, 1
TUNING_P, TUNING_SEED = 0.2, 755
LAMBDA_GRID = [i / 2 for i in range(21)]  # 0, 0.5, ..., 10

UNTUNED_METHODS = ("mean", "movie", "movie_user")
TUNED_METHODS = ("reg_movie_user", "partly_reg", "fully_reg")


def method_setting(method: str, lam: float) -> tuple[float, ...]:
    """Penalties over (movie, user, genres, review_year, release_year)."""
    if method == "mean":
        return ()
    if method == "movie":
        return (0.0,)
    if method == "movie_user":
        return (0.0, 0.0)
    if method == "reg_movie_user":
        return (lam, lam)
    if method == "partly_reg":
        return (lam, lam, 0.0, 0.0, 0.0)
    if method == "fully_reg":
        return (lam, lam, lam, lam, lam)
    raise ValueError(f"unknown method {method}")


ABLATION_EFFECTS = ("genres", "review_year", "release_year")


def ablation_setting(effect: str, lam: float) -> tuple[float, ...]:
    """Method 5's penalties with one more effect shrunk by ``lam``."""
    pens = [lam, lam, 0.0, 0.0, 0.0]
    pens[2 + ABLATION_EFFECTS.index(effect)] = lam
    return tuple(pens)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A name for the present files under ``paths``: it changes when a file is
    added, removed or replaced. Spark lists the files; none is opened."""
    h = hashlib.sha1(LAYOUT_VERSION.encode())
    for p in paths:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
                 .agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())
        h.update(f"{p}|{files[0]}|{files[1]}".encode())
    return h.hexdigest()[:16]


class RatingStudy:
    """Derived tables of the study for one rating log and catalog."""

    def __init__(self, spark: SparkSession, rating_log_path: str, movies_path: str,
                 workdir: str | None = None):
        self.spark = spark
        self.rating_log_path = rating_log_path
        self.movies_path = movies_path
        self.fingerprint = input_fingerprint(spark, [rating_log_path, movies_path])
        if workdir is None:
            workdir = os.path.join(work_root(spark), "study", self.fingerprint)
        self.workdir = workdir
        self._lock = threading.RLock()

    # -- inputs --------------------------------------------------------------
    def rating_log(self) -> DataFrame:
        return read_rating_log(self.spark, self.rating_log_path)

    def movies(self) -> DataFrame:
        return read_movies(self.spark, self.movies_path)

    @cached_property
    def movie_rows(self) -> int:
        return self.movies().count()

    def usable(self) -> DataFrame:
        """Rows with a known rating and time; the input of the first split.

        They are written once with each user's rows together. Every table
        written after it keeps that order, so sums per user leave a task as one
        row per user instead of nearly one per rating. It also spreads a log of
        few files over the cores.
        """
        return self._table("usable", lambda: clustered(usable_ratings(self.rating_log()), "user_id"))

    def path(self, *parts: str) -> str:
        return os.path.join(self.workdir, *parts)

    def _table(self, name: str, build) -> DataFrame:
        with self._lock:
            return store.table(self.spark, self.path(name), build)

    # -- splits --------------------------------------------------------------
    def _split(self, name: str, source: Callable[[], DataFrame], p: float, seed: int) -> DataFrame:
        path = self.path(name)
        bands_path = self.path(name + "_bands")
        with self._lock:
            if not (store.is_written(self.spark, path) and store.is_written(self.spark, bands_path)):
                held, bands = S.stratified_hold(source(), p, seed)
                store.write_table(held, path)
                rows = [(b.band, b.lower, b.upper, b.n, b.n_held) for b in bands]
                store.write_table(self.spark.createDataFrame(
                    rows, "band int, lower double, upper double, n bigint, n_held bigint").coalesce(1), bands_path)
        # The rows are written once; the few unseen keys are looked up as they are read.
        return S.mark_unseen(self.spark.read.parquet(path), lambda keys, flag: self._table(f"{name}_{flag}", lambda: keys))

    def holdout_labelled(self) -> DataFrame:
        """Every usable row with band, held and unseen flags for the first split."""
        return self._split("holdout", self.usable, HOLDOUT_P, HOLDOUT_SEED)

    def holdout(self) -> DataFrame:
        """Usable rows labelled 'dev' or 'validation'; cold held rows go to dev."""
        lab = self.holdout_labelled()
        return lab.select(*S.SPLIT_COLUMNS, F.when(F.col("held") & ~S.is_cold(), "validation")
                          .otherwise("dev").alias("subset"))

    def dev(self) -> DataFrame:
        return self.holdout().where(F.col("subset") == "dev").select(*S.SPLIT_COLUMNS)

    def validation(self) -> DataFrame:
        return self.holdout().where(F.col("subset") == "validation").select(*S.SPLIT_COLUMNS)

    def tuning_labelled(self) -> DataFrame:
        return self._split("tuning", self.dev, TUNING_P, TUNING_SEED)

    def tuning(self) -> DataFrame:
        """Dev rows labelled 'train' or 'test'; cold held rows are dropped."""
        lab = self.tuning_labelled()
        return (lab.where(~S.is_cold())
                .select(*S.SPLIT_COLUMNS, F.when(F.col("held"), "test").otherwise("train").alias("subset")))

    def train(self) -> DataFrame:
        return self.tuning().where(F.col("subset") == "train").select(*S.SPLIT_COLUMNS)

    def test(self) -> DataFrame:
        return self.tuning().where(F.col("subset") == "test").select(*S.SPLIT_COLUMNS)

    def bands(self, stage: str) -> DataFrame:
        """Band edges and sizes of 'holdout' or 'tuning'."""
        if stage == "holdout":
            self.holdout_labelled()
        else:
            self.tuning_labelled()
        return self.spark.read.parquet(self.path(stage + "_bands"))

    # -- model-ready subsets ---------------------------------------------------
    def model_rows(self, subset: str) -> DataFrame:
        """A subset with the keys of all five effects, written once."""
        source = {"usable": self.usable, "dev": self.dev, "validation": self.validation,
                  "train": self.train, "test": self.test}[subset]
        return self._table(f"model_{subset}",
                           lambda: EN.model_columns(source(), self.movies(), self.movie_rows))

    def enriched(self, subset: str) -> DataFrame:
        source = {"dev": self.dev, "validation": self.validation,
                  "train": self.train, "test": self.test}[subset]
        return EN.enrich(source(), self.movies(), self.movie_rows)

    # -- models ----------------------------------------------------------------
    def fit(self, name: str, rows: DataFrame, settings) -> E.FittedEffects:
        base = self.path("fits", name)

        def keep(df: DataFrame, table_name: str) -> DataFrame:
            with self._lock:
                return store.table(self.spark, os.path.join(base, table_name), lambda: df)

        return E.fit(rows, settings, keep)

    @cached_property
    def tuning_fit(self) -> E.FittedEffects:
        """One fit for Methods 1-6 at every penalty of the grid."""
        settings = [method_setting(m, 0.0) for m in UNTUNED_METHODS]
        settings += [method_setting(m, lam) for m in TUNED_METHODS for lam in LAMBDA_GRID]
        return self.fit("tuning", self.model_rows("train"), settings)

    def curve(self) -> DataFrame:
        """Test RMSE of every method and penalty (written once)."""
        labels = [(m, None) for m in UNTUNED_METHODS] + [(m, lam) for m in TUNED_METHODS for lam in LAMBDA_GRID]
        return self._scores("curve", labels, lambda: self.tuning_fit)

    def untuned_scores(self) -> DataFrame:
        """Test RMSE of Methods 1 to 3. They have no penalty to tune, so unless the
        whole curve is there already, only their own effects are fitted."""
        if store.is_written(self.spark, self.path("curve")):
            return self.curve()
        settings = [method_setting(m, 0.0) for m in UNTUNED_METHODS]
        return self._scores("untuned_scores", [(m, None) for m in UNTUNED_METHODS],
                            lambda: self.fit("untuned", self.model_rows("train"), settings))

    def _scores(self, name: str, labels: list[tuple[str, float | None]], fit: Callable[[], E.FittedEffects]) -> DataFrame:
        path = self.path(name)
        with self._lock:
            if store.is_written(self.spark, path):
                return self.spark.read.parquet(path)
            fitted = fit()
            settings = [method_setting(m, lam or 0.0) for m, lam in labels]
            scores = fitted.score(self.model_rows("test"), settings)
            rows = [(m, lam, s["rmse"], s["n_missing"], s["n"], fitted.mu)
                    for (m, lam), s in zip(labels, scores)]
            df = self.spark.createDataFrame(
                rows, "method string, lam double, rmse double, n_missing bigint, n_test bigint, mu double")
            return store.write_table(df.coalesce(1), path)

    @cached_property
    def curve_rows(self) -> list:
        return self.curve().collect()

    @cached_property
    def best(self) -> dict[str, dict]:
        """Best penalty per tuned method: smallest RMSE at 12 places, then smallest lam."""
        out = {}
        for m in TUNED_METHODS:
            rows = [{"lam": r["lam"], "rmse": r["rmse"]} for r in self.curve_rows if r["method"] == m]
            out[m] = E.best_setting(rows, key=lambda r: r["lam"]) or {"lam": None, "rmse": None}
        return out

    def best_lam(self, method: str) -> float | None:
        return self.best[method]["lam"]

    @cached_property
    def ablation_fit(self) -> E.FittedEffects | None:
        lam = self.best_lam("partly_reg")
        if lam is None:
            return None
        settings = [ablation_setting(e, lam) for e in ABLATION_EFFECTS]
        return self.fit(f"ablation_{lam}", self.model_rows("train"), settings)

    def final_lam(self) -> float | None:
        return self.best_lam("fully_reg")

    @cached_property
    def final_fit(self) -> E.FittedEffects | None:
        """Method 6 refitted on all dev rows at its tuned penalty."""
        lam = self.final_lam()
        if lam is None:
            return None
        return self.fit(f"final_{lam}", self.model_rows("dev"), [method_setting("fully_reg", lam)])


_studies: dict[tuple[str, str, str], RatingStudy] = {}
_studies_lock = threading.Lock()


def study_for(spark: SparkSession, data_dir: str) -> RatingStudy:
    """The study over ``rating_log`` and ``movies`` in ``data_dir``, shared per
    session until one of their files changes."""
    rl, mv = table_path(data_dir, "rating_log"), table_path(data_dir, "movies")
    key = (spark.sparkContext.applicationId, work_root(spark), rl, mv)
    with _studies_lock:
        held = _studies.get(key)
        if held is None or held.fingerprint != input_fingerprint(spark, [rl, mv]):
            held = _studies[key] = RatingStudy(spark, rl, mv)
        return held

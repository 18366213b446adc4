"""Model jobs: the six effect models, penalty tuning, ablations and the final model.

All fits share one ``FittedEffects`` family per training set (see
``ratelab.operators.effects``): Methods 1 to 6 at every penalty of the grid
are one set of five grouped aggregates on the training rows, and the test
RMSE of all 66 settings comes from three passes over the test rows joined to
the effect tables. Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.functions import columns as C
from ratelab.operators import enrich as EN
from ratelab.operators.effects import EFFECT_KEYS
from ratelab.operators.joins import lookup
from ratelab.plans.ingest import parse_rating_lines
from ratelab.plans.prepare import STUDY_CTES
from ratelab.plans.study import (ABLATION_EFFECTS, LAMBDA_GRID, TUNED_METHODS, ablation_setting,
                                 method_setting, study_for)
from ratelab.sources import store

# --- reference SQL (DuckDB) --------------------------------------------------
#
# The model queries stated directly: every penalty setting is a row of a
# settings relation (sid, k effects, penalties l1..l5), the training rows are
# repeated once per setting, and each effect is a grouped mean over what the
# earlier effects leave. This is the brute-force form of the shared fit.

MODEL_LEVELS = ("movie_id", "user_id", "genres", "review_year", "release_year")


def model_rows_cte(name: str, src: str) -> str:
    """Rows of ``src`` with the five effect keys, as a CTE called ``name``."""
    return (f"{name} AS (SELECT r.user_id, r.movie_id, r.rating, r.ts, c.genres, c.release_year, "
            f"CAST(year(make_timestamp(r.ts * 1000000)) AS INTEGER) AS review_year "
            f"FROM {src} r LEFT JOIN catalog c USING (movie_id))")


def fit_ctes(name: str, rows: str, settings: str) -> list[str]:
    """``{name}_mu`` and ``{name}_f1..f5`` (sid, level, n, b) for every setting."""
    out = [f"{name}_mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM {rows})",
           f"{name}_x0 AS (SELECT s.sid, s.k, s.l1, s.l2, s.l3, s.l4, s.l5, r.*, "
           f"(SELECT mu FROM {name}_mu) AS pred0 FROM {settings} s, {rows} r)"]
    for d, key in enumerate(MODEL_LEVELS, start=1):
        out.append(f"{name}_f{d} AS (SELECT sid, {key} AS level, count(*) AS n, "
                   f"sum(rating - pred{d - 1}) / (count(*) + any_value(l{d})) AS b "
                   f"FROM {name}_x{d - 1} WHERE k >= {d} GROUP BY sid, {key})")
        out.append(f"{name}_x{d} AS (SELECT x.*, x.pred{d - 1} + coalesce(f.b, 0) AS pred{d} "
                   f"FROM {name}_x{d - 1} x LEFT JOIN {name}_f{d} f "
                   f"ON f.sid = x.sid AND f.level IS NOT DISTINCT FROM x.{key})")
    return out


def _score_ctes(name: str, fit: str, rows: str, settings: str) -> list[str]:
    """``{name}_p`` (per row and setting: pred, null for an unseen level) and
    ``{name}_rmse`` (per setting: n, n_missing, rmse)."""
    joins = " ".join(f"LEFT JOIN {fit}_f{d} f{d} ON f{d}.sid = x.sid AND f{d}.level IS NOT DISTINCT FROM x.{key}"
                     for d, key in enumerate(MODEL_LEVELS, start=1))
    pred = " + ".join(["(SELECT mu FROM " + fit + "_mu)"]
                      + [f"CASE WHEN x.k >= {d} THEN f{d}.b ELSE 0 END" for d in range(1, 6)])
    return [f"{name}_x AS (SELECT s.sid, s.k, r.* FROM {settings} s, {rows} r)",
            f"{name}_p AS (SELECT x.sid, x.user_id, x.movie_id, x.ts, x.rating, {pred} AS pred "
            f"FROM {name}_x x {joins})",
            f"{name}_rmse AS (SELECT sid, count(*) AS n, count(*) - count(pred) AS n_missing, "
            f"CASE WHEN count(*) > 0 AND count(pred) = count(*) "
            f"THEN sqrt(sum((rating - pred) * (rating - pred)) / count(*)) END AS rmse "
            f"FROM {name}_p GROUP BY sid)"]


# Methods 1-3, then Methods 4-6 at each of the 21 penalties 0, 0.5, ..., 10.
_TUNING_SETTINGS = """tune_s AS (
  SELECT 1 AS sid, 'mean' AS method, CAST(NULL AS DOUBLE) AS lam, 0 AS k,
         0.0::DOUBLE AS l1, 0.0::DOUBLE AS l2, 0.0::DOUBLE AS l3, 0.0::DOUBLE AS l4, 0.0::DOUBLE AS l5
  UNION ALL SELECT 2, 'movie', NULL, 1, 0, 0, 0, 0, 0
  UNION ALL SELECT 3, 'movie_user', NULL, 2, 0, 0, 0, 0, 0
  UNION ALL SELECT 100 + i, 'reg_movie_user', i / 2, 2, i / 2, i / 2, 0, 0, 0 FROM range(21) g(i)
  UNION ALL SELECT 200 + i, 'partly_reg', i / 2, 5, i / 2, i / 2, 0, 0, 0 FROM range(21) g(i)
  UNION ALL SELECT 300 + i, 'fully_reg', i / 2, 5, i / 2, i / 2, i / 2, i / 2, i / 2 FROM range(21) g(i))"""

_BEST = """best AS (
  SELECT m.method, b.lam, b.rmse
  FROM (VALUES ('reg_movie_user'), ('partly_reg'), ('fully_reg')) m(method)
  LEFT JOIN (SELECT method, lam, rmse,
                    row_number() OVER (PARTITION BY method ORDER BY round(rmse, 12), lam) AS rn
             FROM curve WHERE rmse IS NOT NULL) b ON b.method = m.method AND b.rn = 1)"""

# Penalty settings that depend on the tuned penalties: Method 6 at its best
# penalty (0 when untuned) on train, Method 5 with one more shrunk effect, and
# the final refit on dev.
_DERIVED_SETTINGS = """fx_s AS (
  SELECT 1 AS sid, 5 AS k, lam AS l1, lam AS l2, lam AS l3, lam AS l4, lam AS l5
  FROM (SELECT coalesce(lam, 0.0::DOUBLE) AS lam FROM best WHERE method = 'fully_reg')),
px_s AS (
  SELECT 1 AS sid, 5 AS k, lam AS l1, lam AS l2, 0.0::DOUBLE AS l3, 0.0::DOUBLE AS l4, 0.0::DOUBLE AS l5
  FROM (SELECT coalesce(lam, 0.0::DOUBLE) AS lam FROM best WHERE method = 'partly_reg')),
abl_s AS (
  SELECT j AS sid, e AS effect, b.lam, 5 AS k, b.lam AS l1, b.lam AS l2,
         CASE WHEN j = 1 THEN b.lam ELSE 0.0::DOUBLE END AS l3, CASE WHEN j = 2 THEN b.lam ELSE 0.0::DOUBLE END AS l4,
         CASE WHEN j = 3 THEN b.lam ELSE 0.0::DOUBLE END AS l5
  FROM best b, (VALUES (1, 'genres'), (2, 'review_year'), (3, 'release_year')) v(j, e)
  WHERE b.method = 'partly_reg' AND b.lam IS NOT NULL),
final_s AS (
  SELECT 1 AS sid, 5 AS k, lam AS l1, lam AS l2, lam AS l3, lam AS l4, lam AS l5
  FROM best WHERE method = 'fully_reg' AND lam IS NOT NULL)"""


def model_sql(*parts: str) -> str:
    ctes = [model_rows_cte("train_m", "train"), model_rows_cte("test_m", "test"),
            model_rows_cte("dev_m", "dev"), model_rows_cte("val_m", "validation"), _TUNING_SETTINGS]
    ctes += fit_ctes("tf", "train_m", "tune_s") + _score_ctes("ts", "tf", "test_m", "tune_s")
    ctes += ["curve AS (SELECT s.method, s.lam, r.rmse, r.n_missing, r.n AS n_test "
             "FROM tune_s s JOIN ts_rmse r USING (sid))", _BEST, _DERIVED_SETTINGS]
    return STUDY_CTES + ",\n" + ",\n".join(ctes + list(parts))


def _long_tables(fit: str) -> str:
    names = ("movie", "user", "genres", "review_year", "release_year")
    parts = [f"SELECT 'mu' AS effect, CAST(NULL AS VARCHAR) AS level, n, mu AS value FROM {fit}_mu"]
    parts += [f"SELECT '{e}', CAST(level AS VARCHAR), n, b FROM {fit}_f{d}"
              for d, e in enumerate(names, start=1)]
    return "\nUNION ALL ".join(parts)


_BOARD = """board AS (
  SELECT 1 AS step, 'mean' AS method UNION ALL SELECT 2, 'movie' UNION ALL SELECT 3, 'movie_user'
  UNION ALL SELECT 4, 'reg_movie_user' UNION ALL SELECT 5, 'partly_reg' UNION ALL SELECT 6, 'fully_reg')"""

VALIDATION_CTES = fit_ctes("vf", "dev_m", "final_s") + _score_ctes("vs", "vf", "val_m", "final_s")

LAMBDA_SWEEP_SQL = model_sql() + """
SELECT method, lam, rmse, n_missing FROM curve WHERE method IN ('reg_movie_user', 'partly_reg', 'fully_reg')"""

BEST_LAMBDA_SQL = model_sql() + "\nSELECT method, lam, rmse FROM best"

MODEL_MEAN_BASELINE_SQL = model_sql() + """
SELECT (SELECT mu FROM tf_mu) AS mu, n_test, n_missing, rmse FROM curve WHERE method = 'mean'"""

MODEL_MOVIE_EFFECT_SQL = model_sql() + "\nSELECT n_test, n_missing, rmse FROM curve WHERE method = 'movie'"

MODEL_MOVIE_USER_SQL = model_sql() + "\nSELECT n_test, n_missing, rmse FROM curve WHERE method = 'movie_user'"

MODEL_REG_MOVIE_USER_SQL = model_sql() + "\nSELECT lam, rmse FROM best WHERE method = 'reg_movie_user'"

MODEL_PARTLY_REG_SQL = model_sql() + "\nSELECT lam, rmse FROM best WHERE method = 'partly_reg'"

MODEL_FULLY_REG_SQL = model_sql() + "\nSELECT lam, rmse FROM best WHERE method = 'fully_reg'"

MOVIE_EFFECT_TABLE_SQL = model_sql() + """
SELECT movie_id, count(*) AS n, avg(rating - (SELECT mu FROM tf_mu)) AS effect FROM train_m GROUP BY movie_id"""

FIT_EFFECTS_SQL = model_sql(*fit_ctes("ff", "train_m", "fx_s")) + "\n" + _long_tables("ff")

PREDICT_TEST_RATINGS_SQL = model_sql(*fit_ctes("ff", "train_m", "fx_s"),
                                      *_score_ctes("fs", "ff", "test_m", "fx_s")) + """
SELECT user_id, movie_id, ts, rating, pred FROM fs_p"""


def _shrinkage_sql(key: str, depth: int) -> str:
    return model_sql(*fit_ctes("pf", "train_m", "px_s")) + f"""
SELECT {key}, count(*) AS n, sum(rating - pred{depth - 1}) / count(*) AS original,
       sum(rating - pred{depth - 1}) / (count(*) + (SELECT l1 FROM px_s)) AS regularized
FROM pf_x{depth - 1} GROUP BY {key}"""


SHRINKAGE_TABLE_GENRES_SQL = _shrinkage_sql("genres", 3)
SHRINKAGE_TABLE_REVIEW_YEAR_SQL = _shrinkage_sql("review_year", 4)
SHRINKAGE_TABLE_RELEASE_YEAR_SQL = _shrinkage_sql("release_year", 5)

REGULARIZATION_ABLATION_SQL = model_sql(*fit_ctes("af", "train_m", "abl_s"),
                                         *_score_ctes("as_", "af", "test_m", "abl_s")) + """,
labels AS (SELECT * FROM (VALUES
  ('genres', 'Genres average effect', 'Regularized Genres effect'),
  ('review_year', 'Review Year average effect', 'Regularized Review Year effect'),
  ('release_year', 'Release Year average effect', 'Regularized Release Year effect')) t(effect, average, shrunk))
SELECT l.effect, l.average AS method, b.lam, b.rmse FROM labels l, best b WHERE b.method = 'partly_reg'
UNION ALL
SELECT l.effect, l.shrunk, a.lam, r.rmse
FROM labels l LEFT JOIN abl_s a USING (effect) LEFT JOIN as__rmse r ON r.sid = a.sid"""

FINAL_EFFECTS_SQL = model_sql(*fit_ctes("vf", "dev_m", "final_s")) + "\n" + _long_tables("vf")

PREDICT_VALIDATION_RATINGS_SQL = model_sql(*VALIDATION_CTES) + """
SELECT user_id, movie_id, ts, rating, pred FROM vs_p"""

FINAL_MODEL_VALIDATION_SQL = model_sql(*VALIDATION_CTES) + """
SELECT b.lam, (SELECT count(*) FROM val_m) AS n_validation, r.n_missing, r.rmse
FROM best b LEFT JOIN vs_rmse r ON true WHERE b.method = 'fully_reg'"""

USER_EFFECT_TABLE_SQL = model_sql(*fit_ctes("vf", "dev_m", "final_s")) + """
SELECT level AS user_id, n, b AS effect FROM vf_f2"""

# Deciles of users (and of movies) by their number of development ratings,
# cut at the exact 10%, ..., 90% quantiles of those counts (linear interpolation).
_DECILE_PROBS = "[0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]"

VALIDATION_ERROR_BY_BAND_SQL = model_sql(*VALIDATION_CTES) + f""",
ucut AS (SELECT unnest(quantile_cont(n, {_DECILE_PROBS})) AS c FROM vf_f2),
udec AS (SELECT u.level AS user_id, 1 + count(ucut.c) AS decile FROM vf_f2 u LEFT JOIN ucut ON ucut.c < u.n
         GROUP BY u.level),
mcut AS (SELECT unnest(quantile_cont(n, {_DECILE_PROBS})) AS c FROM vf_f1),
mdec AS (SELECT m.level AS movie_id, 1 + count(mcut.c) AS decile FROM vf_f1 m LEFT JOIN mcut ON mcut.c < m.n
         GROUP BY m.level),
p AS (SELECT p.rating, p.pred, u.decile AS user_decile, m.decile AS movie_decile
      FROM vs_p p LEFT JOIN udec u USING (user_id) LEFT JOIN mdec m USING (movie_id)),
g AS (SELECT 'rating' AS dimension, rating AS level, rating, pred FROM p
      UNION ALL SELECT 'user_activity', CAST(user_decile AS DOUBLE), rating, pred FROM p
      UNION ALL SELECT 'movie_activity', CAST(movie_decile AS DOUBLE), rating, pred FROM p)
SELECT dimension, level, count(*) AS n, count(*) - count(pred) AS n_missing,
       CASE WHEN count(pred) = count(*) THEN sqrt(sum((rating - pred) * (rating - pred)) / count(*)) END AS rmse,
       avg(rating - pred) AS mean_error
FROM g GROUP BY dimension, level"""

MODEL_LEADERBOARD_SQL = model_sql(*VALIDATION_CTES, _BOARD) + """,
labels AS (SELECT * FROM (VALUES
  (1, 'Just the average'), (2, 'Movie Effect Model'), (3, 'Movie + User Effects Model'),
  (4, 'Regularized Movie + User Effect Model'),
  (5, '(Regularized Movie + User) + Genres + Review Year + Movie Release Year Effect Model'),
  (6, 'Regularized Movie + User + Genres + Review Year + Movie Release Year Effect Model'),
  (7, 'Final model: Regularized Movie + User + Genres + Review Year + Movie Release Year Effect Model'))
  t(step, label))
SELECT CAST(o.step AS INTEGER) AS step, l.label AS method, 'test set' AS test_on,
       CASE WHEN o.step >= 4 THEN 'lambda' END AS parameter, b.lam AS value,
       coalesce(b.rmse, c.rmse) AS rmse
FROM board o JOIN labels l USING (step)
LEFT JOIN curve c ON c.method = o.method AND o.step <= 3
LEFT JOIN best b ON b.method = o.method
UNION ALL
SELECT 7, (SELECT label FROM labels WHERE step = 7), 'validation set', 'lambda', b.lam, r.rmse
FROM best b LEFT JOIN vs_rmse r ON true WHERE b.method = 'fully_reg'"""


LEADERBOARD_LABELS = {
    1: "Just the average",
    2: "Movie Effect Model",
    3: "Movie + User Effects Model",
    4: "Regularized Movie + User Effect Model",
    5: "(Regularized Movie + User) + Genres + Review Year + Movie Release Year Effect Model",
    6: "Regularized Movie + User + Genres + Review Year + Movie Release Year Effect Model",
    7: "Final model: Regularized Movie + User + Genres + Review Year + Movie Release Year Effect Model",
}
ABLATION_LABELS = {
    "genres": ("Genres average effect", "Regularized Genres effect"),
    "review_year": ("Review Year average effect", "Regularized Review Year effect"),
    "release_year": ("Release Year average effect", "Regularized Release Year effect"),
}
PREDICTION_COLUMNS = ["user_id", "movie_id", "ts", "rating", "pred"]


def _untuned_row(spark, data_dir, method: str):
    return study_for(spark, data_dir).untuned_scores().where(F.col("method") == method).first()


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of Methods 4, 5 and 6 at each of the 21 penalties."""
    curve = study_for(spark, data_dir).curve()
    return curve.where(F.col("method").isin(*TUNED_METHODS)).select("method", "lam", "rmse", "n_missing")


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best penalty per tuned method (smallest RMSE at 12 places, then smaller lam)."""
    best = study_for(spark, data_dir).best
    rows = [(m, best[m]["lam"], best[m]["rmse"]) for m in TUNED_METHODS]
    return spark.createDataFrame(rows, "method string, lam double, rmse double")


def model_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method 1: the training mean for every test rating."""
    r = _untuned_row(spark, data_dir, "mean")
    return spark.createDataFrame([(r["mu"], r["n_test"], r["n_missing"], r["rmse"])],
                                 "mu double, n_test bigint, n_missing bigint, rmse double")


def _untuned(spark, data_dir, method: str) -> DataFrame:
    r = _untuned_row(spark, data_dir, method)
    return spark.createDataFrame([(r["n_test"], r["n_missing"], r["rmse"])],
                                 "n_test bigint, n_missing bigint, rmse double")


def model_movie_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method 2: mean plus an unshrunk movie effect."""
    return _untuned(spark, data_dir, "movie")


def model_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method 3: mean plus unshrunk movie and then user effects."""
    return _untuned(spark, data_dir, "movie_user")


def _tuned(spark, data_dir, method: str) -> DataFrame:
    b = study_for(spark, data_dir).best[method]
    return spark.createDataFrame([(b["lam"], b["rmse"])], "lam double, rmse double")


def model_reg_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method 4: shrunk movie and user effects at the tuned penalty."""
    return _tuned(spark, data_dir, "reg_movie_user")


def model_partly_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method 5: shrunk movie and user, unshrunk genres and years, tuned."""
    return _tuned(spark, data_dir, "partly_reg")


def model_fully_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method 6: all five effects shrunk by one tuned penalty."""
    return _tuned(spark, data_dir, "fully_reg")


def fit_effects(spark: SparkSession, data_dir: str, penalties: tuple[float, ...] | None = None) -> DataFrame:
    """Mu and the five effect tables fitted on the training set.

    Default penalties: Method 6's tuned value for all five effects. Each effect
    is written as a table of its own (see ``write_effects``).
    """
    st = study_for(spark, data_dir)
    if penalties is None:
        lam = st.final_lam()
        penalties = method_setting("fully_reg", lam if lam is not None else 0.0)
        fitted = st.tuning_fit
    else:
        fitted = st.fit("custom_" + "_".join(str(p) for p in penalties), st.model_rows("train"), [penalties])
    written = write_effects(fitted.long_tables(penalties, spark), effects_path(st, penalties))
    return written.select("effect", "level", "n", "value")


def effects_path(st, penalties: tuple[float, ...]) -> str:
    """Folder of the training set's effect tables at these penalties."""
    return st.path("effects", "_".join(str(float(p)) for p in penalties))


def write_effects(effects: DataFrame, path: str) -> DataFrame:
    """Write (effect, level, n, value) as one table per effect, each in its own folder
    ``effect=<name>`` under ``path``, and return them together."""
    if not store.is_written(effects.sparkSession, path):
        effects.write.mode("overwrite").partitionBy("effect").parquet(path)
    return effects.sparkSession.read.schema(effects.schema).parquet(path)


def predict_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-effect predictions for every test row (null for unseen levels)."""
    st = study_for(spark, data_dir)
    lam = st.final_lam() or 0.0
    return st.tuning_fit.predict(st.model_rows("test"), method_setting("fully_reg", lam)) \
        .select(*PREDICTION_COLUMNS)


def movie_effect_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method 2's movie effect and training count per movie."""
    st = study_for(spark, data_dir)
    return st.tuning_fit.effect_table((0.0,), 1).select("movie_id", "n", F.col("value").alias("effect"))


def _shrinkage(spark, data_dir, depth: int, parent: tuple[float, ...], key: str) -> DataFrame:
    st = study_for(spark, data_dir)
    lam = st.best_lam("partly_reg")
    fitted = st.tuning_fit
    lam = 0.0 if lam is None else lam
    parent = tuple(lam if p is None else p for p in parent)
    table = fitted.tables[depth - 1]
    s = F.col(f"_s{depth}_{fitted.tree.ids[parent]}")
    n = F.col(f"_n{depth}")
    return table.select(F.col(f"_k{depth}").alias(key), n.cast("long").alias("n"),
                        (s / n).alias("original"), (s / (n + F.lit(lam))).alias("regularized"))


def shrinkage_table_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre string: unshrunk and shrunk effect at Method 5's penalty."""
    return _shrinkage(spark, data_dir, 3, (None, None), "genres")


def genre_member_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per single genre: training ratings and their mean residual after the
    movie and user effects, at Method 5's penalty.

    A rating counts once for each different genre of its movie; an unknown
    movie's genre is null. Residuals are summed per combination first, so only
    as many rows as there are combinations are split into genres.
    """
    sums = shrinkage_table_genres(spark, data_dir).select("genres", "n", (F.col("original") * F.col("n")).alias("total"))
    parts = F.coalesce(F.array_distinct(F.split("genres", "[|]", -1)), F.array(F.lit(None).cast("string")))
    return (sums.select(F.explode(parts).alias("genre"), "n", "total").groupBy("genre")
            .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_residual")))


def shrinkage_table_review_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review year: unshrunk and shrunk effect at Method 5's penalty."""
    return _shrinkage(spark, data_dir, 4, (None, None, 0.0), "review_year")


def shrinkage_table_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: unshrunk and shrunk effect at Method 5's penalty."""
    return _shrinkage(spark, data_dir, 5, (None, None, 0.0, 0.0), "release_year")


def ablation_scores(st) -> list[dict]:
    """Method 5 at its penalty with one more effect shrunk, scored on test."""
    fitted = st.ablation_fit
    lam = st.best_lam("partly_reg")
    if fitted is None:
        return [{"effect": e, "lam": None, "rmse": None} for e in ABLATION_EFFECTS]
    scores = fitted.score(st.model_rows("test"), [ablation_setting(e, lam) for e in ABLATION_EFFECTS])
    return [{"effect": e, "lam": lam, "rmse": s["rmse"]} for e, s in zip(ABLATION_EFFECTS, scores)]


def regularization_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method 5's RMSE against shrinking genres, review year or release year too."""
    st = study_for(spark, data_dir)
    base = st.best["partly_reg"]
    rows = []
    for a in ablation_scores(st):
        average, regularized = ABLATION_LABELS[a["effect"]]
        rows.append((a["effect"], average, base["lam"], base["rmse"]))
        rows.append((a["effect"], regularized, a["lam"], a["rmse"]))
    return spark.createDataFrame(rows, "effect string, method string, lam double, rmse double")


def final_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method 6 refitted on all dev rows at its tuned penalty: ``mu`` and every
    effect's levels with row count and value. Saved as one table, which is all
    that ``score_with_model`` needs."""
    st = study_for(spark, data_dir)
    lam = st.final_lam()
    if lam is None:
        return spark.createDataFrame([], "effect string, level string, n bigint, value double")
    return store.table(spark, st.path("final_model"),
                       lambda: st.final_fit.long_tables(method_setting("fully_reg", lam), spark))


def score_with_model(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``rows`` with ``pred`` by a saved model (effect, level, n, value).

    ``rows`` need the key columns of the five effects. ``pred`` is null if the
    model lacks one of a row's levels.
    """
    mu = model.where("effect = 'mu'").first()
    pred = F.lit(mu["value"] if mu else None).cast("double")
    columns = rows.columns
    for name, key in EFFECT_KEYS.items():
        side = model.where(F.col("effect") == name).select(F.col("level").alias(f"_{name}"), F.col("value").alias(f"_{name}_value"))
        rows = lookup(rows, side, F.col(key).cast("string").eqNullSafe(F.col(f"_{name}")))
        pred = pred + F.col(f"_{name}_value")
    return rows.select(*columns, pred.alias("pred"))


def score_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the saved final model for newly delivered rating lines.
    The ratings it was trained on aren't read again."""
    st = study_for(spark, data_dir)
    rows = parse_rating_lines(spark, data_dir)
    keyed = (EN.attach_movies(rows, EN.with_release_year(st.movies()), ["genres", "release_year"], st.movie_rows)
             .withColumn("review_year", C.review_year("ts")))
    return score_with_model(keyed, final_effects(spark, data_dir)).select(*rows.columns, "pred")


def predict_validation_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model's prediction for every validation row."""
    st = study_for(spark, data_dir)
    lam = st.final_lam()
    rows = st.model_rows("validation")
    if lam is None:
        return rows.withColumn("pred", F.lit(None).cast("double")).select(*PREDICTION_COLUMNS)
    return st.final_fit.predict(rows, method_setting("fully_reg", lam)).select(*PREDICTION_COLUMNS)


def user_effect_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: the final model's shrunk user effect and development rating count.

    Heavy raters keep nearly their raw mean residual; one-off raters are
    pulled towards zero by the penalty.
    """
    st = study_for(spark, data_dir)
    lam = st.final_lam()
    if lam is None:
        return spark.createDataFrame([], "user_id bigint, n bigint, effect double")
    return st.final_fit.effect_table(method_setting("fully_reg", lam), 2).select(
        "user_id", F.col("n").cast("long").alias("n"), F.col("value").alias("effect"))


DECILE_PROBS = [i / 10 for i in range(1, 10)]


def _activity_decile(counts: DataFrame, count: Column) -> Column:
    """Decile 1-10 of ``count`` among the ``n`` column of ``counts``, cut at the
    exact 10%, ..., 90% quantiles of those counts (above k cuts: decile k + 1).

    Spark's exact ``percentile`` keeps one counter per distinct count, so the
    cuts come from a partial aggregate and only nine numbers reach the driver.
    """
    cuts = counts.agg(F.percentile(F.col("n"), DECILE_PROBS).alias("q")).first()["q"] or []
    decile = F.lit(1)
    for c in cuts:
        decile = decile + F.when(count > F.lit(float(c)), 1).otherwise(0)
    return F.when(count.isNotNull(), decile.cast("double"))


def validation_error_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of the final model per star value and per activity decile.

    ``dimension`` 'rating' groups validation rows by their true star value;
    'user_activity' by the decile of the user's development rating count
    among all development users, and 'movie_activity' likewise by the
    movie's (see ``_activity_decile``). Per group: rows, missing predictions,
    RMSE (null when any prediction is missing) and the mean of rating - pred
    over predicted rows. The counts are the final model's own: the join that
    brings each row its movie and user effects brings their counts too, so
    the deciles need no further join.
    """
    schema = "dimension string, level double, n bigint, n_missing bigint, rmse double, mean_error double"
    st = study_for(spark, data_dir)
    lam = st.final_lam()
    if lam is None:
        return spark.createDataFrame([], schema)
    setting = method_setting("fully_reg", lam)
    fitted = st.final_fit
    user_decile = _activity_decile(fitted.effect_table(setting, 2), F.col("_n2"))
    movie_decile = _activity_decile(fitted.effect_table(setting, 1), F.col("_n1"))
    rows = fitted.attach(st.model_rows("validation"), len(setting)).select(
        "rating", fitted.prediction(setting).alias("pred"),
        user_decile.alias("_user_decile"), movie_decile.alias("_movie_decile"))
    err = F.col("rating") - F.col("pred")
    grouped = rows.select(
        F.explode(F.array(
            F.struct(F.lit("rating").alias("dimension"), F.col("rating").alias("level")),
            F.struct(F.lit("user_activity").alias("dimension"), F.col("_user_decile").alias("level")),
            F.struct(F.lit("movie_activity").alias("dimension"), F.col("_movie_decile").alias("level")),
        )).alias("_g"),
        "rating", "pred")
    out = grouped.groupBy(F.col("_g.dimension").alias("dimension"), F.col("_g.level").alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.count(err).alias("_np"), F.sum(err * err).alias("_sse"),
        F.avg(err).alias("mean_error"))
    return out.select(
        "dimension", "level", "n", (F.col("n") - F.col("_np")).alias("n_missing"),
        F.when(F.col("_np") == F.col("n"), F.sqrt(F.col("_sse") / F.col("n"))).alias("rmse"),
        "mean_error")


def final_score(st) -> dict:
    lam = st.final_lam()
    rows = st.model_rows("validation")
    if lam is None:
        return {"lam": None, "n": rows.count(), "n_missing": None, "rmse": None}
    s = st.final_fit.score(rows, [method_setting("fully_reg", lam)])[0]
    return {"lam": lam, "n": s["n"], "n_missing": s["n_missing"], "rmse": s["rmse"]}


def final_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the final model on the validation set, scored once."""
    s = final_score(study_for(spark, data_dir))
    return spark.createDataFrame([(s["lam"], s["n"], s["n_missing"], s["rmse"])],
                                 "lam double, n_validation bigint, n_missing bigint, rmse double")


def leaderboard(st) -> DataFrame:
    """Seven rows: Methods 1-6 on the test set, then the final model on validation."""
    spark = st.spark
    rows = []
    for step, method in enumerate(("mean", "movie", "movie_user"), start=1):
        r = next(x for x in st.curve_rows if x["method"] == method)
        rows.append((step, LEADERBOARD_LABELS[step], "test set", None, None, r["rmse"]))
    for step, method in zip((4, 5, 6), TUNED_METHODS):
        b = st.best[method]
        rows.append((step, LEADERBOARD_LABELS[step], "test set", "lambda", b["lam"], b["rmse"]))
    f = final_score(st)
    rows.append((7, LEADERBOARD_LABELS[7], "validation set", "lambda", f["lam"], f["rmse"]))
    return spark.createDataFrame(
        rows, "step int, method string, test_on string, parameter string, value double, rmse double")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end study: subsets, tuning curve and final tables written; seven RMSE rows."""
    from ratelab.plans.prepare import write_subsets

    st = study_for(spark, data_dir)
    write_subsets(st, st.path("subsets"))
    st.curve()
    out = leaderboard(st)
    return store.table(spark, os.path.join(st.path("leaderboard")), lambda: out.coalesce(1))

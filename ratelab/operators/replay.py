"""Replay of the past: models fitted on all earlier years, scored on each next one.

The effects are those of ``ratelab.operators.effects``, fitted for all years
together: an effect table has one column per year, computed from the rows before
it. The rows are thus grouped by movie and by user once, not once per year, and
then reduced to cells of the genres and both years. Cells give the later effects
as well as the errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelab.operators.joins import lookup, settled
from ratelab.session import compiled_code_limit

# Years handled together, which bounds the columns of a table.
YEARS = 20

BACKTEST_SCHEMA = ("review_year int, n_train bigint, n bigint, n_new_user bigint, n_new_movie bigint, "
                   "rmse_mean double, rmse double, rmse_new_user double")


def yearly_errors(rows: DataFrame, lam: float, at_once: int = YEARS) -> DataFrame:
    """Per calendar year but the first: the errors of a model fitted on the years before.

    ``rows`` have a rating and the keys of all five effects; ``lam`` shrinks each
    effect. A level without earlier rows adds nothing to a prediction. ``rmse_mean``
    is the error of the plain mean, ``rmse_new_user`` that for users without
    earlier rows.
    """
    spark = rows.sparkSession
    earlier, n, total = {}, 0, 0.0
    for year in rows.groupBy("review_year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")).orderBy("review_year").collect():
        if n:
            earlier[year["review_year"]] = (n, total / n)
        n, total = n + year["n"], total + year["total"]
    years, found = list(earlier), spark.createDataFrame([], BACKTEST_SCHEMA)
    for i in range(0, len(years), at_once):
        part = years[i:i + at_once]
        with compiled_code_limit(spark):
            errors = _errors(rows, {y: earlier[y][1] for y in part}, lam)
        sizes = spark.createDataFrame([(y, earlier[y][0]) for y in part], "review_year int, n_train bigint")
        found = found.unionByName(errors.join(F.broadcast(sizes), "review_year"))
    return found


def _errors(rows: DataFrame, means: dict[int, float], lam: float) -> DataFrame:
    """Errors for the years of ``means``, which holds the mean rating before each."""
    year = F.col("review_year")

    def before(y: int, value: Column) -> Column:
        return F.sum(F.when(year < y, value))

    def effects(facts: DataFrame, key: str, count: Column, rest) -> DataFrame:
        """A column per year for the effect of ``key``: what is left of the earlier
        ``facts``, shrunk. It is null for a level that has none."""
        return settled(facts.groupBy(F.col(key).alias("_level")).agg(
            *((before(y, rest(y)) / (before(y, count) + F.lit(lam))).alias(f"{key}_{y}") for y in means)))

    def with_effect(target: DataFrame, key: str, table: DataFrame) -> DataFrame:
        return lookup(target, table, F.col(key).eqNullSafe(F.col("_level")), row_bytes=32 + 8 * len(means)).drop("_level")

    def own(key: str) -> Column:
        """The effect of ``key`` in the model for the row's own year."""
        return F.coalesce(*(F.when(year == y, F.col(f"{key}_{y}")) for y in means))

    def squares(n: str, s: str, q: str, shift: Column) -> Column:
        """Sum of (error - shift)^2 from the number, sum and sum of squares of errors."""
        return F.sum(F.col(q) - 2 * shift * F.col(s) + F.col(n) * shift * shift)

    one = F.lit(1)
    movies = effects(rows, "movie_id", one, lambda y: F.col("rating") - means[y])
    users = effects(with_effect(rows, "movie_id", movies), "user_id", one, lambda y: F.col("rating") - means[y] - F.col(f"movie_id_{y}"))
    # Users first: there are too many for a broadcast, and the rows are still narrow.
    rows = with_effect(with_effect(rows, "user_id", users), "movie_id", movies)

    plain = F.col("rating") - F.coalesce(*(F.when(year == y, F.lit(mean)) for y, mean in means.items()))
    error = plain - F.coalesce(own("movie_id"), F.lit(0.0)) - F.coalesce(own("user_id"), F.lit(0.0))
    new_user, new_movie = own("user_id").isNull(), own("movie_id").isNull()
    cells = settled(rows.groupBy("genres", "review_year", "release_year").agg(
        F.count(one).alias("n"), F.count_if(new_user).alias("n_new_user"), F.count_if(new_movie).alias("n_new_movie"),
        F.sum(plain * plain).alias("plain"), F.sum(error).alias("s"), F.sum(error * error).alias("q"),
        F.coalesce(F.sum(F.when(new_user, error)), F.lit(0.0)).alias("s_new"),
        F.coalesce(F.sum(F.when(new_user, error * error)), F.lit(0.0)).alias("q_new"),
        *(before(y, F.col("rating") - means[y] - F.col(f"movie_id_{y}") - F.col(f"user_id_{y}")).alias(f"rest_{y}") for y in means)))

    fitted: list[str] = []
    for key in ("genres", "review_year", "release_year"):
        def rest(y: int) -> Column:
            return F.col(f"rest_{y}") - F.col("n") * sum((F.col(f"{k}_{y}") for k in fitted), F.lit(0.0))
        cells = with_effect(cells, key, effects(cells, key, F.col("n"), rest))
        fitted.append(key)

    # The scored year itself has no effect yet.
    later = F.coalesce(own("genres"), F.lit(0.0)) + F.coalesce(own("release_year"), F.lit(0.0))
    sums = cells.where(year.isin(list(means))).groupBy("review_year").agg(
        *(F.sum(c).alias(c) for c in ("n", "n_new_user", "n_new_movie", "plain")),
        squares("n", "s", "q", later).alias("sse"), squares("n_new_user", "s_new", "q_new", later).alias("sse_new"))

    def rmse(sse: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.sqrt(F.greatest(F.col(sse), F.lit(0.0)) / F.col(n)))

    return settled(sums.select("review_year", "n", "n_new_user", "n_new_movie", rmse("plain", "n").alias("rmse_mean"),
                               rmse("sse", "n").alias("rmse"), rmse("sse_new", "n_new_user").alias("rmse_new_user")))

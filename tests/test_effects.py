import pytest

from ratelab.operators import effects as E
from ratelab.session import enough_tasks
from ratelab.sources import store

ROWS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, genres string, review_year int, release_year int"
ITEMS = {1: ("A|B", 1995), 2: ("A|B", 2000), 3: ("C", 1995)}
TRAIN = [(1, 1, 5.0, 1000000000), (1, 2, 4.0, 1000000000), (1, 3, 3.0, 1100000000),
         (2, 1, 4.0, 1100000000), (2, 3, 2.0, 1000000000), (3, 1, 4.5, 1100000000),
         (3, 2, 3.0, 1100000000), (4, 3, 2.5, 1000000000)]
TEST = [(2, 2, 3.5, 1100000000), (3, 3, 3.0, 1000000000), (4, 1, 4.0, 1100000000)]


def rows(spark, data):
    out = []
    for u, m, r, ts in data:
        year = 2001 if ts == 1000000000 else 2004
        out.append((u, m, r, ts, ITEMS[m][0], year, ITEMS[m][1]))
    return spark.createDataFrame(out, ROWS_SCHEMA)


@pytest.fixture()
def keep(tmp_dir):
    counter = iter(range(10_000))
    return lambda df, name: store.write_table(df, f"{tmp_dir}/{next(counter)}_{name}")


def preds(fitted, spark, setting):
    out = fitted.predict(rows(spark, TEST), setting).orderBy("user_id").collect()
    return [r["pred"] for r in out]


def test_hand_sized_example(spark, keep):
    settings = [(), (0.0,), (0.0, 0.0), (1.0, 1.0), (1.0, 1.0, 0.0, 0.0, 0.0), (1.0,) * 5]
    fitted = E.fit(rows(spark, TRAIN), settings, keep)
    assert fitted.mu == pytest.approx(3.5)
    expected = {
        (): ([3.5, 3.5, 3.5], 0.408248),
        (0.0,): ([3.5, 2.5, 4.5], 0.408248),
        (0.0, 0.0): ([3.0, 2.25, 4.5], 0.595119),
        (1.0, 1.0): ([3.166667, 2.666667, 4.125], 0.281571),
        (1.0, 1.0, 0.0, 0.0, 0.0): ([2.970139, 2.577083, 4.25625], 0.418440),
        (1.0,) * 5: ([3.061111, 2.585714, 4.227381], 0.372361),
    }
    scores = {r["setting"]: r for r in fitted.score(rows(spark, TEST), settings)}
    for setting, (want_preds, want_rmse) in expected.items():
        assert preds(fitted, spark, setting) == pytest.approx(want_preds, abs=1e-6)
        assert scores[setting]["rmse"] == pytest.approx(want_rmse, abs=1e-6)
        assert scores[setting]["n_missing"] == 0
    tables = {(r.effect, r.level): r.value for r in fitted.long_tables((1.0,) * 5, spark).collect()}
    assert tables[("movie", "1")] == pytest.approx(0.75)
    assert tables[("user", "2")] == pytest.approx(-0.333333, abs=1e-6)
    assert tables[("genres", "C")] == pytest.approx(-0.166667, abs=1e-6)
    assert tables[("review_year", "2004")] == pytest.approx(-0.041667, abs=1e-6)
    assert tables[("release_year", "2000")] == pytest.approx(-0.147222, abs=1e-6)
    assert tables[("mu", None)] == pytest.approx(3.5)


def test_shared_sweep_equals_separate_fits(spark, keep):
    grid = [0.0, 0.5, 2.0]
    together = [(lam, lam, 0.0, 0.0, 0.0) for lam in grid] + [(lam,) * 5 for lam in grid]
    fitted = E.fit(rows(spark, TRAIN), together, keep)
    joint = {r["setting"]: r["rmse"] for r in fitted.score(rows(spark, TEST), together)}
    for setting in together:
        alone = E.fit(rows(spark, TRAIN), [setting], keep).score(rows(spark, TEST), [setting])[0]
        assert joint[setting] == pytest.approx(alone["rmse"], abs=1e-12)
    # at lam = 0, Methods 5 and 6 coincide
    assert joint[(0.0, 0.0, 0.0, 0.0, 0.0)] == joint[(0.0,) * 5]


def test_shrunk_is_unshrunk_times_share(spark, keep):
    lam = 3.0
    fitted = E.fit(rows(spark, TRAIN), [(lam,), (0.0,)], keep)
    shr = {r.movie_id: (r.n, r.value) for r in fitted.effect_table((lam,), 1).collect()}
    raw = {r.movie_id: r.value for r in fitted.effect_table((0.0,), 1).collect()}
    for m, (n, value) in shr.items():
        assert value == pytest.approx(raw[m] * n / (n + lam))


def test_unseen_level_gives_null_prediction_and_rmse(spark, keep):
    fitted = E.fit(rows(spark, TRAIN), [(0.0,) * 5], keep)
    # a review year never seen in training
    odd = spark.createDataFrame([(1, 1, 4.0, 1500000000, "A|B", 2017, 1995),
                                 (2, 2, 3.0, 1000000000, "A|B", 2001, 2000)], ROWS_SCHEMA)
    out = fitted.predict(odd, (0.0,) * 5).orderBy("user_id").collect()
    assert out[0]["pred"] is None and out[1]["pred"] is not None
    score = fitted.score(odd, [(0.0,) * 5])[0]
    assert score["rmse"] is None and score["n_missing"] == 1


def test_null_levels_form_their_own_level(spark, keep):
    data = [(1, 1, 4.0, 1, None, 2001, None), (2, 1, 2.0, 1, None, 2001, None),
            (3, 2, 5.0, 1, "X", 2001, 1999)]
    train = spark.createDataFrame(data, ROWS_SCHEMA)
    fitted = E.fit(train, [(0.0,) * 5], keep)
    test = spark.createDataFrame([(1, 1, 4.0, 1, None, 2001, None)], ROWS_SCHEMA)
    assert fitted.predict(test, (0.0,) * 5).first()["pred"] is not None


def test_best_setting_ties_and_nulls():
    rows_ = [{"lam": 2.0, "rmse": 0.5}, {"lam": 1.0, "rmse": 0.5 + 1e-15}, {"lam": 0.0, "rmse": None}]
    assert E.best_setting(rows_, key=lambda r: r["lam"])["lam"] == 1.0
    assert E.best_setting([{"lam": 0.0, "rmse": None}], key=lambda r: r["lam"]) is None



def test_cell_fit_equals_row_fit(spark, keep):
    # Genres, review-year and release-year effects fitted from the cell table
    # must equal the same effects fitted row by row, null levels included.
    data = TRAIN + [(5, 3, 1.5, 1100000000), (5, 1, 5.0, 1000000000)]
    train = rows(spark, data).unionByName(spark.createDataFrame(
        [(6, 4, 3.5, 1000000000, None, 2001, None), (6, 1, 4.0, 1000000000, "A|B", 2001, 1995)],
        ROWS_SCHEMA))
    settings = [(0.0, 0.0), (1.0, 1.0, 0.0, 0.0, 0.0), (1.0,) * 5, (0.5, 2.0, 3.0, 0.0, 1.5),
                (2.0, 2.0, 2.0)]
    by_cells = E.fit(train, settings, keep)
    by_rows = E.fit(train, settings, keep, cell_from=None)
    for setting in settings:
        a = {(r.effect, r.level): (r.n, r.value) for r in by_cells.long_tables(setting, spark).collect()}
        b = {(r.effect, r.level): (r.n, r.value) for r in by_rows.long_tables(setting, spark).collect()}
        assert a.keys() == b.keys()
        for k in a:
            assert a[k][0] == b[k][0]
            assert a[k][1] == pytest.approx(b[k][1], abs=1e-12)


def test_cell_scores_equal_row_scores(spark, keep):
    # Scoring from cells must give the row-by-row RMSE and missing counts,
    # including test rows with an unseen user, genres string or review year.
    settings = [(), (0.0,), (0.0, 0.0), (1.0, 1.0), (1.0, 1.0, 0.0, 0.0, 0.0), (1.0,) * 5,
                (0.5, 2.0, 3.0), (2.0, 0.0, 1.0, 4.0)]
    by_cells = E.fit(rows(spark, TRAIN), settings, keep)
    by_rows = E.fit(rows(spark, TRAIN), settings, keep, cell_from=None)
    assert by_cells.cell_from == E.CELL_FROM and by_rows.cell_from is None
    seen = rows(spark, TEST)
    unseen = spark.createDataFrame([(9, 1, 4.0, 1000000000, "A|B", 2001, 1995),
                                    (1, 1, 4.0, 1000000000, "Z", 2001, 1995),
                                    (2, 3, 1.0, 1000000000, "C", 2017, 1995)], ROWS_SCHEMA)
    for facts in (seen, seen.unionByName(unseen)):
        a = by_cells.score(facts, settings)
        b = by_rows.score(facts, settings)
        for x, y in zip(a, b):
            assert (x["n"], x["n_missing"]) == (y["n"], y["n_missing"])
            assert (x["rmse"] is None) == (y["rmse"] is None)
            if x["rmse"] is not None:
                assert x["rmse"] == pytest.approx(y["rmse"], abs=1e-12)


def test_model_sums_are_kept_per_level_not_per_combination(spark, keep):
    # Combinations of genres and years are nearly as many as movies and years together.
    kept = {}
    E.fit(rows(spark, TRAIN), [(1.0,) * 5], lambda df, name: kept.setdefault(name, keep(df, name)))
    # Two genre strings, two review years and two release years.
    assert kept["cells"].count() == 6
    assert [c for c in kept["cell_counts"].columns if c.startswith("_")] == ["_cn"]


def test_large_tables_are_joined_first(spark, keep, monkeypatch):
    fitted = E.fit(rows(spark, TRAIN), [(1.0,) * 5], keep)
    want = preds(fitted, spark, (1.0,) * 5)
    monkeypatch.setattr(E.FittedEffects, "_broadcastable", lambda self, d: d != 2)
    columns = fitted.attach(rows(spark, TEST)).columns
    assert columns.index("_n2") < columns.index("_n1") < columns.index("_n3")
    assert preds(fitted, spark, (1.0,) * 5) == pytest.approx(want)


def test_tasks_of_a_fit_follow_its_rows(spark, keep, monkeypatch):
    key, seen = "spark.sql.shuffle.partitions", set()
    before = spark.conf.get(key)
    monkeypatch.setattr(E, "enough_tasks", lambda session, n: enough_tasks(session, n, task_rows=1))

    def noted(df, name):
        seen.add(spark.conf.get(key))
        return keep(df, name)

    E.fit(rows(spark, TRAIN), [(1.0,) * 5], noted)
    assert seen == {str(len(TRAIN) + 1)} and spark.conf.get(key) == before

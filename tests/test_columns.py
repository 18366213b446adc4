import datetime as dt

from ratelab.functions import columns as C


def test_review_week_rounds_to_nearest_sunday(spark):
    rows = [(999993600,), (1000295999,), (1000296000,), (0,), (None,)]
    df = spark.createDataFrame(rows, "ts bigint").select("ts", C.review_week("ts").alias("w"))
    got = {r["ts"]: r["w"] for r in df.collect()}
    assert got[999993600] == dt.date(2001, 9, 9)    # Sunday 00:00 stays
    assert got[1000295999] == dt.date(2001, 9, 9)   # Wednesday 11:59:59 rounds down
    assert got[1000296000] == dt.date(2001, 9, 16)  # Wednesday 12:00 rounds up
    assert got[0] == dt.date(1970, 1, 4)            # Thursday 1970-01-01 rounds up
    assert got[None] is None


def test_review_year_is_utc(spark):
    df = spark.createDataFrame([(978307199,), (978307200,)], "ts bigint")
    got = [r[0] for r in df.select(C.review_year("ts")).orderBy("ts").collect()]
    assert got == [2000, 2001]


def test_release_year_takes_first_four_digit_group(spark):
    titles = ["2010: A Voyage (1984)", "Remake (1950) (2003)", "No year", "Short (99)",
              "Alpha (1995)", None, " Spaced (2001)  "]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r[0] for r in df.select(C.release_year("title")).collect()]
    assert got == [1984, 1950, None, None, 1995, None, 2001]


def test_star_scale_and_whole(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (5.0,), (5.5,), (3.0,), (None,)], "r double")
    got = df.select(C.is_star("r").alias("s"), C.is_whole("r").alias("w")).collect()
    assert [r["s"] for r in got] == [False, True, True, False, True, None]
    assert [r["w"] for r in got] == [True, False, True, False, True, None]


def test_null_safe_count_distinct(spark):
    df = spark.createDataFrame([("A",), ("A",), (None,)], "g string")
    assert df.agg(C.null_safe_count_distinct("g")).first()[0] == 2


def test_order_key_is_lower_hex_md5(spark):
    import hashlib

    df = spark.createDataFrame([(7, 9, 1000)], "user_id bigint, movie_id bigint, ts bigint")
    got = df.select(C.order_key(1, "user_id", "movie_id", "ts")).first()[0]
    assert got == hashlib.md5(b"1:7:9:1000").hexdigest()

import io
import zipfile
from ratelab.sources import archives as A


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_archive_lines_round_trip(spark):
    a = _zip({"export/ratings.dat": "1::2::4::10\n3::4::5::11\n", "export/movies.dat": "2::Two (1990)::A\n",
              "README.txt": "made-up archive for the test\n"})
    b = _zip({"export/ratings.dat": "5::2::3::12"})
    df = spark.createDataFrame([("a.zip", a), ("b.zip", b)], "archive_name string, content binary")
    lines = A.archive_lines(df).collect()
    got = sorted((r.archive_name, r.member, r.line_no, r.line) for r in lines)
    assert got == [("a.zip", "export/movies.dat", 1, "2::Two (1990)::A"),
                   ("a.zip", "export/ratings.dat", 1, "1::2::4::10"),
                   ("a.zip", "export/ratings.dat", 2, "3::4::5::11"),
                   ("b.zip", "export/ratings.dat", 1, "5::2::3::12")]
    missing = A.archives_without(df, A.archive_members(df)).collect()
    assert [r.archive_name for r in missing] == ["b.zip"]


def test_members_larger_than_a_batch(spark):
    # A made-up archive: one member of many lines, one that is empty.
    text = "".join(f"é{i}\r\n\n" for i in range(500)) + "last"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("a", text)
        zf.writestr("b", "")
    df = spark.createDataFrame([("x.zip", packed.getvalue())], "archive_name string, content binary")
    rows = {(r.member, r.line_no): r.line for r in A.archive_contents(df, ("a", "b", "c"), portion=7).collect()}
    assert rows == {("a", 0): None, ("b", 0): None} | {("a", i): line for i, line in enumerate(text.split("\n"), start=1)}


def test_movies_dat_reader(spark, tmp_dir):
    import os

    from ratelab.sources.tables import read_movies_dat, read_ratings_dat

    path = os.path.join(tmp_dir, "movies.dat")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('1::"Quoted", The (1999)::A|B\n2::Only title\nx::Bad::C\n')
    got = sorted(tuple(r) for r in read_movies_dat(spark, path).collect())
    assert got == [(1, '"Quoted", The (1999)', "A|B"), (2, "Only title", "")]
    rpath = os.path.join(tmp_dir, "ratings.dat")
    with open(rpath, "w", encoding="utf-8") as fh:
        fh.write("1::2::4.5::978300760\n3::4::5::978300761\n")
    assert sorted(tuple(r) for r in read_ratings_dat(spark, rpath).collect()) == [
        (1, 2, 4.5, 978300760), (3, 4, 5.0, 978300761)]


def test_spread_only_splits_inputs_with_too_few_pieces(spark):
    from ratelab.sources.tables import spread, too_few_pieces

    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert too_few_pieces(one)
    spread_out = spread(one)
    assert spread_out.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread_out.collect()) == list(range(100))
    many = spark.range(0, 100, 1, cores)
    assert not too_few_pieces(many) and spread(many) is many

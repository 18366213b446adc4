"""Title matching against comparing all pairs. Titles are made up."""

import os
import random

from ratelab.operators.near_titles import match_titles


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_matches_equal_all_pairs(spark):
    rng = random.Random(4)
    titles = ["", "É", "ab", "abc"] + ["".join(rng.choices("abé ", k=rng.randint(0, 9))) for _ in range(60)]
    titles += [" ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(rng.randint(1, 4))) + " (1999)" for _ in range(80)]
    lines = []
    for title in titles * 2:
        letters = list(title)
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(letters))
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "x"])
        lines.append("".join(letters))
    movies = list(enumerate(titles + titles[:5]))
    found = match_titles(spark.createDataFrame(list(enumerate([*lines, None])), "line_no int, title string"),
                         spark.createDataFrame(movies, "movie_id int, title string")).collect()
    assert len(found) == len(lines) + 1
    for r in found:
        near = [(edits(r.title, t), m) for m, t in movies if r.title is not None and edits(r.title, t) <= 2]
        assert (r.n_matches, r.distance, r.movie_id) == (len(near), *(min(near) if near else (None, None))), r

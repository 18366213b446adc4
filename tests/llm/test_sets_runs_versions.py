"""Similar sets, periodic runs and manifest versions against brute force.

All rows are made up for these tests.
"""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelab.llm import manifest, periodic, segment_join
from ratelab.llm.words import mix

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, key STRING, tree STRING, runs INT"
ODD = [None, "", " \n\t ", "x", "Ab ab AB", "no\x1c  space 　 ends  ", "long " * 5000, "x"]


def rows_of(texts):
    return [(i, t, None if i % 9 == 8 else "en", None if i % 7 == 3 else "é" if i % 7 == 4 else f"src{i % 2}", len(t or ""), "k", "t", 1)
            for i, t in enumerate(texts)]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# --- periodic runs ---------------------------------------------------------------

def plain_runs(words, exponent, least):
    """Smallest periods first, so that multiples of a period don't count."""
    found = {}
    for q in range(1, len(words) // exponent + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(least, exponent * q):
                found.setdefault((start, i - start + q), q)
            i += i == start
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_while_words_are_appended():
    rng = random.Random(2)
    for case in range(400):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 60))]
        exponent = 2 + case % 3
        catcher, at = periodic.SquareCatcher(len(words) // exponent), 0
        while at < len(words):
            step = rng.randint(1, 25)
            catcher.append(mix(np.array(words[at:at + step], dtype=np.uint64) + np.uint64(9)))
            at += step
            start, length, period = (x.tolist() for x in catcher.runs(exponent, 6))
            assert list(zip(start, period, length, strict=True)) == plain_runs(words[:at], exponent, 6)


def test_periodic_runs_of_documents(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abc", k=rng.randint(1, 50))) for _ in range(60)] + ODD
    docs = spark.createDataFrame(rows_of(texts) + rows_of(texts)[:3], SCHEMA).repartition(3)
    found = periodic.periodic_runs(docs)
    got = {r["doc_id"]: r for r in found.collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words, 4, 6)
        dropped = {k for start, period, length in runs for k in range(start + period, start + length)}
        assert [(r["start"], r["period"], r["length"]) for r in got[i]["runs"]] == runs
        assert got[i]["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)
    report = {r["doc_id"]: r for r in periodic.run_report(found).collect()}
    long = report[60 + 6]
    assert (long["n_runs"], long["start"], long["length"], long["period"], long["exponent_milli"]) == (1, 0, 5000, 1, 5_000_000)
    assert long["runs_sha256"] == sha("0,5000,1\n") and long["collapsed_sha256"] == sha("long")
    assert report[60]["length"] is None and report[60]["runs_sha256"] == sha("")
    assert periodic.periodic_runs(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        periodic.periodic_runs(docs, exponent=1)


# --- manifest versions -------------------------------------------------------------

def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def plain_manifest(leaves):
    """(subroot per source, root) for {source: leaves in order}."""
    sources = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: plain_root(leaves[s]) for s in sources}
    return subroots, plain_root([subroots[s] for s in sources])


def test_versions_equal_rebuilt_trees(spark):
    texts = [f"Text {i}" for i in range(4200)] + ODD  # one source has more than a block
    rows = [(i, t, lang, "big" if i < 4150 else source, *rest) for i, t, lang, source, *rest in rows_of(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    changed = {0, 15, 16, 4100, 4149, 4150, 4201, 4203}
    copy = F.struct(*(F.upper("text").alias("text") if c == "text" else F.col(c) for c in manifest.FIELDS))
    found = {r["doc_id"]: r for r in manifest.dataset_versions(
        docs.withColumn("received", F.when(F.col("doc_id").isin(changed), copy))).collect()}

    def leaf(row, text):
        values = (row[0], row[3], row[2], row[4], text)
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    leaves, place = {}, {}
    for row in rows:
        own = leaves.setdefault(row[3], [])
        place[row[0]] = (row[3], len(own))
        own.append(leaf(row, row[1]))
    subroots, root = plain_manifest(leaves)
    assert len(found) == len(rows)
    for i, r in found.items():
        source, at = place[i]
        assert (r["leaf"], r["subroot"], r["root"]) == (leaves[source][at], subroots[source], root)
        assert manifest.copied_ancestors(r["leaf"], [(s["before"], s["after"]) for s in r["path"]])[-1] == root
        if i in changed:
            version = {**leaves, source: [*leaves[source][:at], leaf(rows[i], rows[i][1] and rows[i][1].upper()), *leaves[source][at + 1:]]}
            assert r["copied"][-1] == plain_manifest(version)[1]
        assert r["verified"] == (i not in changed or r["copied"][0] == r["leaf"])


def test_versions_of_repeated_and_missing_rows(spark):
    rows = [(1, "a", "en", "s", 1, "k", "t", 1)] * 3 + [(None, None, None, None, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("received", F.lit(None).cast("struct<doc_id:bigint,source:string,lang:string,n_chars:bigint,text:string>"))
    found = manifest.version_report(manifest.dataset_versions(docs)).collect()
    assert len(found) == 5 and all(r["verified"] for r in found) and len({r["root"] for r in found}) == 1
    assert manifest.dataset_versions(docs.limit(0)).isEmpty()


# --- similar sets --------------------------------------------------------------------

def shingle_set(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize(("k", "percent"), [(5, 80), (3, 85)])
def test_similar_documents_equal_all_pairs(spark, k, percent):
    rng = random.Random(6)
    bases = [[f"v{rng.randrange(900)}" for _ in range(rng.choice([3, 6, 20, 60, 300]))] for _ in range(20)]
    texts = list(ODD)
    for _ in range(120):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 1 + len(words) // 60)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
        texts.append(" ".join(words[:int(len(words) * rng.choice([0.8, 0.9, 1, 1]))]))
    # A long template: partners share a little more than all the others do.
    template = [f"w{j}" for j in range(134)]
    texts += [" ".join(template + [f"pair{i}.{j}" for j in range(5)] + [f"own{i}.{k}.{j}" for j in range(9)]) for i in range(40) for k in range(2)]
    sets = [shingle_set(t, k) for t in texts]
    root = list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            both = len(sets[i] & sets[j]) if root[i] != root[j] else 0
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in segment_join.similar_documents(docs, k, percent).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_similar_documents_with_odd_ids(spark):
    rows = [(None, "a b c d e f", *[None] * 6), (3, "a b c d e f", *[None] * 6), (2, "a b c d e f", *[None] * 6), (2, "a b c d e f", *[None] * 6)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = segment_join.similar_documents(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found if r["doc_id"]) == [(2, 2), (2, 2), (3, 2)]
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]
    assert segment_join.similar_documents(docs.limit(0)).isEmpty()

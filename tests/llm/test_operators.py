"""Corpus operators against brute force, exact round trips and held-out texts.

All rows are made up for these tests.
"""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratelab.llm import language, line_dedup, mixing, near_dedup, packing, pii, quality, scoring, token_store, vector_search
from ratelab.llm.tokens import Encoder, default_tokenizer

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, words STRING, node INT"
SYLLABLES = {"en": "th er on an re he in ed nd ha".split(), "fr": "é eau ou ai ent que on è re ti".split()}

COMMON = {"en": "the of and to in a is that it was for on are as with be at by from this or an not have",
          "fr": "de la le et les des en un une du est que pour qui dans sur par au pas plus ne se ce il"}


def prose(rng, lang, words):
    """Invented words of a language's syllables, with its commonest ones."""
    common = COMMON[lang].split()
    return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
                    for _ in range(words))


def texts():
    rng = random.Random(3)
    rows = [prose(rng, ("en", "fr")[i % 2], rng.choice([3, 30, 90, 200])).replace(" the ", "\n", 1) for i in range(60)]
    near = rows[5].split(" ")
    near[len(near) // 2] = "changed"
    return rows + [rows[4], rows[4], " ".join(near), None, "", " \n\t ", "x", "Ab ab AB", "no\x1c  space 　 ends  ", "long " * 4000, "a <|endoftext|> b", "a<|endoftext|>",
                   "mail a.b@c.de, 10.0.0.256 or 10.0.0.1, card 4111 1111 1111 1111 and +1 (555) 010-9999"]


@pytest.fixture(scope="module")
def docs(spark):
    """All kinds of texts, with extra columns whose names clash with inner ones."""
    rows = [(i, t, None if i % 9 == 8 else ("en", "fr")[i % 2], None if i % 10 == 7 else f"src{i % 3}", len(t or ""), "x", 1)
            for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def direct_ids(end):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts()]


def test_remembered_pieces_equal_direct_encoding():
    ours = Encoder(default_tokenizer())
    for text, ids in zip(texts(), direct_ids(0), strict=True):
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == ids[:-1]


@pytest.mark.parametrize("top", [2, 1000, 2**31, 2**59])
def test_packed_words_round_trip(top):
    ids = np.random.default_rng(1).integers(0, top, 999)
    assert (token_store.unpack(token_store.pack(ids)) == ids).all()


def test_token_file_round_trip(spark, docs, empty, tmp_dir):
    token_store.write_token_file(docs, os.path.join(tmp_dir, "ids"), default_tokenizer())
    found, before = by_id(token_store.read_token_file(spark, os.path.join(tmp_dir, "ids"))), 0
    for i, ids in enumerate(direct_ids(0)):
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert (found[i]["start"], found[i]["n_tokens"]) == (before, len(ids))
        before += len(ids)
    token_store.write_token_file(empty, os.path.join(tmp_dir, "none"), default_tokenizer())
    assert token_store.read_token_file(spark, os.path.join(tmp_dir, "none")).isEmpty()


def test_packing_places_every_token_once(docs, empty):
    rows = packing.pack_documents(docs, default_tokenizer(), capacity=128).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    total = 0
    for i, ids in enumerate(direct_ids(2)):
        total += len(ids)
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["length"] for r in own][1:] == [128] * (len(own) - 1)
        assert all(zlib.crc32(np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes()) == r["ids_crc32"] for r in own)
        assert sum(r["length"] for r in own) == len(ids)
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:], strict=False))
        assert sum(places[-1]) <= 128
    assert len(sequences) <= -(-total // 128) + 2
    assert packing.pack_documents(empty, default_tokenizer()).isEmpty()


def shingle_set(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize(("k", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, docs, empty, k, percent):
    crowd = [(1000 + i, " ".join(f"w{j}" if j != i else "odd" for j in range(150))) for i in range(80)]  # copies with one changed word
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(crowd, "doc_id BIGINT, text STRING"))
    sets = {r["doc_id"]: shingle_set(r["text"], k) for r in rows.collect()}
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {x: low if r == high else r for x, r in root.items()}
    found = by_id(near_dedup.near_duplicates(rows, k, percent))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_dedup.near_duplicates(empty, k, percent).isEmpty()


def test_near_duplicates_on_one_template(spark):
    # 200 pairs: partners share 86% of their shingles, all others 80%.
    template = [f"w{j}" for j in range(134)]
    rows = [(2 * i + k, " ".join(template + [f"pair{i}.{j}" for j in range(5)] + [f"own{i}.{k}.{j}" for j in range(11)]))
            for i in range(200) for k in range(2)]
    found = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), 3, 85))
    assert {i: r["component_id"] for i, r in found.items()} == {i: i - i % 2 for i in range(400)}


def one_word_apart(a, b):
    def without(w):
        return {(i, w[:i] + w[i + 1:]) for i in range(len(w))}

    return a == b or bool(without(a) & without(b)) or b in {w for _, w in without(a)} or a in {w for _, w in without(b)}


def test_repeated_lines_equal_all_pairs(spark, docs, empty):
    lines = ["a b c d e f", "a b c d e", "a b X d e f", "a b c d e f g", "q r s t u v", "short one", "short one", "b a c d e f", "  a b c d e\tf "]
    made = [(500 + i, "\n".join(lines[i:] + lines[:i])) for i in range(3)] + [(None, lines[0])]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id BIGINT, text STRING")).withColumn("line", F.lit("clash"))
    seen, want = [], {}
    for r in sorted((r for r in rows.collect() if r["doc_id"] is not None), key=lambda r: r["doc_id"]):
        kept = []
        for line in (r["text"] or "").split("\n"):
            words = tuple(x for x in re.split("[ \t\r]", line) if x)
            near = [s for s in seen if len(s) >= line_dedup.MIN_WORDS] if 1000 >= len(words) >= line_dedup.MIN_WORDS else []
            if not words or words not in seen and not any(one_word_apart(words, s) for s in near):
                kept.append(line)
            if 1000 >= len(words):
                seen.append(words)
        want[r["doc_id"]] = None if r["text"] is None else "\n".join(kept)
    found = by_id(line_dedup.drop_repeated_lines(rows))
    assert found.pop(None)["text"] == lines[0]
    assert {i: r["text"] for i, r in found.items()} == want
    assert line_dedup.drop_repeated_lines(empty).isEmpty()


def test_repeated_lines_of_any_length_and_script(spark):
    # Invented lines: short ones, and ones without spaces.
    first = ["Menu", "read more", "", "春眠不觉晓处处闻啼鸟夜来风雨声", "白日依山尽", "ความรู้คือพลัง"]
    again = ["Menu", "read less", "", "春眠不觉晓处处闻啼鸟夜来风雨多", "白日依山近", "ความรู้คือพลัง", "read more"]
    rows = spark.createDataFrame([(1, "\n".join(first)), (2, "\n".join(again))], "doc_id BIGINT, text STRING")
    found = by_id(line_dedup.drop_repeated_lines(rows))
    assert found[1]["text"] == "\n".join(first)
    assert (found[2]["text"], found[2]["dropped_lines"]) == ("read less\n\n白日依山近", 4)


def test_mixing_meets_budgets(docs, empty):
    rows = mixing.mix_sources(docs, {"src/fr": 3.0}, share=0.5, epochs=2).collect()
    supply = Counter()
    for r in docs.collect():
        supply[r["lang"] or ""] += len((r["text"] or "").split())
    taken = Counter()
    for r in rows:
        taken[r["language"]] += r["taken"]
        assert 0 <= r["taken"] <= r["tokens"] and r["epoch"] < 2
    assert abs(sum(taken.values()) - sum(supply.values()) / 2) <= 12  # a token for each leaf
    assert len({(r["doc_id"], r["epoch"]) for r in rows}) == len(rows)
    assert mixing.mix_sources(empty).isEmpty()


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", "1", 10), ("a", "x", "2", 1000), ("a", "y", "3", 1000), ("b", "z", "4", 1000)],
                                   "domain STRING, language STRING, origin STRING, supply BIGINT")
    found = {r["origin"]: r["budget"] for r in mixing.leaf_budgets(leaves, {}, 800 / 3010, 1).collect()}
    assert found == {"1": 10, "2": 190, "3": 200, "4": 400}


def test_languages_of_held_out_texts(docs, empty):
    profiles = language.language_profiles(docs.where("doc_id % 4 <> 2"))
    found = by_id(language.identify(docs, profiles))
    for r in docs.where("doc_id < 60").collect():
        if len(r["text"].split()) >= 20:
            assert found[r["doc_id"]]["lang_pred"] == ("en", "fr")[r["doc_id"] % 2]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = [i for i, t in enumerate(texts()) if not any(c.isalpha() for c in t or "")]
    assert {found[i]["lang_pred"] for i in nothing} == {"und"}
    assert language.identify(empty, {}).isEmpty() and language.language_profiles(empty) == {}


def test_vector_search_equals_all_products(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(0, 0.2, 8).astype("float32").tolist()) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(40)] + [(700, None), (701, [None] * 8), (702, [float("nan")] * 8), (703, [])]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"])
           for r in vector_search.top_inner_products(vector_search.integer_vectors(vectors), "vec_id % 100 = 0").collect()}
    known = {i: np.floor(np.array(v, dtype=float) * 1024) for i, v in rows[:640]}
    want = {}
    for q in range(0, 640, 100):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:10]
        want |= {(q, k): (i, -s) for k, (s, i) in enumerate(best, 1)}
    assert got == want
    assert vector_search.top_inner_products(vector_search.integer_vectors(vectors.limit(0)), "true").isEmpty()


@pytest.mark.parametrize("known", [1, 64])
def test_scores_count_all_words_and_beat_counts(docs, empty, monkeypatch, known):
    monkeypatch.setattr(scoring, "KNOWN_FACTOR", known)
    found = by_id(scoring.score_texts(docs, "doc_id % 5 <> 0"))
    words = [(t or "").encode().lower().split() + [None] for t in texts()]
    counts = Counter(w for i, x in enumerate(words) if i % 5 for w in x)
    total = sum(counts.values())
    for i, x in enumerate(words):
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in x)
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(x), sum(w in counts for w in x), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert scoring.score_texts(empty, "true").isEmpty()


@pytest.fixture(scope="module")
def paired_words(spark):
    """Made-up texts in which the word before decides the next one. Words after
    "red" and after "blue" share their ending, and so their class."""
    rng = random.Random(8)
    after = {"red": "gamma comma sigma karma".split(), "blue": "drama llama puma coma".split()}
    fill = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in ("st", "nt", "rk")]
    rows = []
    for i in range(80):
        colours = rng.choices(list(after), k=60)
        rows.append((i, " ".join(f"{c} {rng.choice(after[c])} {rng.choice(['of', 'to', *rng.choices(fill, k=2)])}" for c in colours)))
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING")


def test_model_probabilities_sum_to_one(paired_words, monkeypatch):
    """Over all words, and one unseen word per class, after any two classes. Half
    of the words have no vectors."""
    monkeypatch.setattr(scoring, "KNOWN_FACTOR", 5)
    monkeypatch.setattr(scoring, "CLASS_FACTOR", 3)
    counts = scoring.word_counts(paired_words)
    lexicon = scoring.Lexicon(counts)
    model, follows = scoring.train_model(scoring.class_triples(paired_words, lexicon), lexicon.classes)
    shares = scoring.WordShares(lexicon, model, follows, scoring.word_contexts(paired_words, lexicon))
    assert np.abs(shares.vectors).max() > 0.1
    rows = counts.toPandas()
    at, classes = lexicon.find(rows["word"].to_numpy().view(np.uint64), rows["ending"].to_numpy())
    assert 0 < (at < 0).sum() < len(at)
    every = np.arange(lexicon.classes)
    at, classes = np.append(at, np.full(len(every), -1)), np.append(classes, every)
    share = np.append(rows["n"] + scoring.SMOOTHING, np.full(len(every), scoring.SMOOTHING)) / lexicon.class_size[classes]
    for two, one in [(0, 1), (3, 0), (lexicon.end, lexicon.end), (1, lexicon.classes - 1)]:
        two, one = np.full(len(at), two), np.full(len(at), one)
        likely = np.exp(model.log_odds(two, one, classes) + shares.log_change(at, one, classes)) * share
        assert likely.sum() == pytest.approx(1, abs=1e-4)


def test_context_decides_the_word_within_its_class(spark, paired_words, monkeypatch):
    monkeypatch.setattr(scoring, "CLASS_FACTOR", 3)
    asked = spark.createDataFrame([(1000, "red gamma"), (1001, "blue gamma"), (1002, "blue drama"), (1003, "red drama")], paired_words.schema)
    found = {i: r["score"] for i, r in by_id(scoring.score_texts(paired_words.unionByName(asked), "doc_id < 1000")).items()}
    assert found[1000] > found[1001] + 0.3 and found[1002] > found[1003] + 0.3


def test_classes_grow_with_the_vocabulary(spark):
    sizes = [scoring.Lexicon(spark.range(n).selectExpr("id + 1 AS word", "id % 500 + 1 AS ending", "1 + 10000 DIV (id + 1) AS n")).classes for n in (1000, 100000)]
    assert sizes[1] > 2 * sizes[0]


def test_quality_counts_and_verdicts(spark, docs, empty):
    rng = random.Random(5)
    odd = [(900, " ".join(f"{w}***" for w in prose(rng, "en", 150).split())), (901, "one two three four five six seven eight nine\n" * 9)]
    rows = docs.select("doc_id", "text", "lang").union(spark.createDataFrame(odd, "doc_id BIGINT, text STRING").withColumn("lang", F.lit("en")))
    found = by_id(quality.judge_quality(rows))
    for r in rows.collect():
        text, f = r["text"] or "", found[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (f["n_words"], f["word_chars"], f["n_symbols"], f["n_dup_lines"], f["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert f["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        if r["doc_id"] < 60 and len(words) >= 80:
            assert f["kept"]
    assert not found[900]["kept"] and not found[900]["base_failed"] and not found[901]["kept"]
    assert quality.judge_quality(empty).isEmpty()


def test_common_words_of_an_unlisted_language_reject_word_salad(spark):
    # Invented words; the language has no list anywhere.
    rng = random.Random(6)
    made, common = ["".join(rng.choices("aeiouklmnprst", k=rng.randint(4, 9))) for _ in range(3000)], [a + b for a in "klmnpt" for b in "aeio"]

    def text(share):
        return " ".join(rng.choice(common if rng.random() < share else made) for _ in range(400))

    rows = [(i, text(0.4), "xx") for i in range(80)] + [(100, text(0.0), "xx"), (101, text(0.0), None), (102, text(0.4), None)]
    rows += [(103, " ".join("".join(rng.choices("bdfgwz", k=7)) for _ in range(300)), "yy")]  # the only text of its language
    rows += [(200 + i, prose(rng, "en", 300), "en") for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING").repartition(3)
    words = quality.common_words(df)
    wanted = quality.words_of(next(quality.text_slices(pa.array([" ".join(common)])))).hash
    assert set(words["xx"].tolist()) == set(wanted.tolist()) and {len(w) for w in words.values()} == {quality.COMMON}
    kept = {i for i, r in by_id(quality.judge_quality(df)).items() if r["kept"]}
    assert kept == {r[0] for r in rows} - {100, 101}


def test_personal_data_and_disclosing_terms(spark, docs, empty):
    # Made-up addresses; "falconry" stands next to one of them in different lines.
    more = [(800 + i, f"note {x} falconry by kim@example.org {x} end") for i, x in enumerate(["alpha", "beta", "gamma", "delta"])]
    more += [(820 + i, f"see mail ann@example.org in copied lines of {i}") for i in range(4)]  # near copies are no evidence
    more += [(810, "x_" * 5000 + "@"), (811, "a@b.c_d@e.f"), (812, "1 2 3 4 " * 3000)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id BIGINT, text STRING"))
    found = by_id(pii.personal_data(rows).select("doc_id", pii.span_text(F.col("base")).alias("base"), pii.span_text(F.col("spans")).alias("spans")))
    mail = len(texts()) - 1
    assert found[mail]["base"] == "email:5:13,ip:29:37,card:44:63,phone:68:85"
    assert found[811]["base"] == "email:0:5,email:5:11"
    start = more[0][1].index("falconry")
    assert f"term:{start}:{start + 8}" in found[800]["spans"] and "term" not in found[800]["base"]
    assert all(found[i]["spans"] == "" for i in range(60))
    assert all("term" not in found[i]["spans"] for i in found if not 800 <= i < 804)
    clean = pii.personal_data(rows).join(rows, "doc_id").where("doc_id = 800").select(pii.remove_spans(F.col("text"), F.col("spans"))).first()[0]
    assert clean == "[term] alpha [term] by [email] alpha end"
    assert pii.personal_data(empty).isEmpty()


def test_base_spans_equal_plain_matching(spark):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
             "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        doubled = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
                "card": 12 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(8)
    made = ["".join(rng.choices(["a", "é", "@", ".", "-", " ", "+", "(", "\n", "1", "25", "4111 1111 1111 1111", "10.0.0.1", "b@c.de"], k=rng.randint(0, 40)))
            for _ in range(1500)] + ["a@b.cd 10.0.0.1 " * 700]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id BIGINT, text STRING").repartition(4)
    found = {r["doc_id"]: r["base"] for r in pii.pattern_spans(rows).select("doc_id", pii.span_text(F.col("spans")).alias("base")).collect()}
    for i, text in enumerate(made):
        spans = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern) in enumerate(kinds.items())
                       for m in re.finditer(pattern, text, re.ASCII) if valid(kind, m[0]))
        assert found[i] == ",".join(x for *_, x in spans)

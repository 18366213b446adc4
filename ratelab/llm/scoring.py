"""Language-model scores of whole texts, with a log-bilinear neural model.

The model has two levels. The first predicts a word's class from the two classes
before it: each class has an embedding, a context is a weighted sum of two
embeddings, and its product with a class's output vector is that class's log-odds.
The second predicts the word within its class: the embedding of the class before
it, times the word's own vector, raises or lowers the word's share of its class.
Both levels learn by noise-contrastive estimation: to tell the corpus's words from
ones drawn without regard to the context. All probabilities are normalised.

The most frequent words are classes of their own; the others are grouped by
their last two bytes, which carry much of a language's form. The end of a text is
a class too. Words are counted over all training texts. The numbers of classes, of
single words and of words with vectors all grow with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelab.llm.tables import written
from ratelab.llm.words import mix, text_slices, words_of

# Classes: this many times the fourth root of the number of different words.
CLASS_FACTOR = 6
# Words that every task knows, and that have vectors: at most this many times the
# root of the number of different words. The counts of other words are joined.
KNOWN_FACTOR = 64
END_WORD = np.uint64(0)
SIZE = 24
PASSES = 3
TRAINERS = 8
# Triples for each trainer, once there are more than TRAINERS times as many.
TRIPLES = 1 << 22
NOISE = 64
BATCH = 4096
RATE = 0.15
SMOOTHING = 0.1
# Word vectors: noise words for each true one, steps, and the penalty on length.
WORD_NOISE = 8
WORD_STEPS = 30
WORD_PENALTY = 1.0
# Pairs of a word and the class before it that a task holds before it sends them on.
PAIRS = 1 << 23


def _sequence(column: pa.Array) -> Iterator[tuple]:
    """(first text, texts, text of each token, word hash, ending) per slice,
    with an end after each text's words."""
    for texts in text_slices(column):
        words = words_of(texts)
        data = np.concatenate([texts.data, [0]])
        last = data[words.end - 1].astype(np.uint64) | np.uint64(32)
        last = last * np.uint64(256) + (data[np.maximum(words.end - 2, words.start)].astype(np.uint64) | np.uint64(32))
        ends = np.cumsum(words.per_text)
        yield (texts.first, len(texts), np.insert(words.text, ends, np.arange(len(texts))),
               np.insert(words.hash, ends, END_WORD), np.insert(last.astype(np.int64), ends, 0))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts, ends included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, word, ending in _sequence(batch.column("text")):
                found, at, n = np.unique(word, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ending[at]), pa.array(n)],
                                                 names=["word", "ending", "n"])

    return (docs.select("text").mapInArrow(count, "word BIGINT, ending BIGINT, n BIGINT")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


def _level() -> Column:
    """A word's count on a logarithmic scale."""
    return F.floor(F.log2("n") * 16)


class Lexicon:
    """The classes, their sizes, and the counts and classes of the known words."""

    def __init__(self, counts: DataFrame):
        # The least count that few enough words have, from a short table.
        steps = sorted(((r["level"], r["words"]) for r in counts.groupBy(_level().alias("level")).agg(F.count("*").alias("words")).collect()), reverse=True)
        self.distinct = sum(words for _, words in steps)
        self.classes = max(int(CLASS_FACTOR * self.distinct ** 0.25), 8)
        self.end = self.classes // 2  # classes below are single words, those above endings
        held, self.level = 0, float("inf")
        for value, words in steps:
            held += words
            if held > KNOWN_FACTOR * self.distinct ** 0.5:
                break
            self.level = value
        known = counts.where(_level() >= self.level).toPandas().sort_values(["n", "word"], ascending=[False, True])
        single = known[known["word"] != int(END_WORD)]["word"].to_numpy()[:self.end]
        by_ending = F.when(F.col("word").isin([int(w) for w in single]), None).otherwise(F.col("ending"))
        sizes = counts.groupBy(by_ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
        self.total = int(sizes["n"].sum())
        size = np.zeros(self.classes)  # n + smoothing, an unseen word included
        grouped = sizes[sizes["ending"].notna()]
        np.add.at(size, self.ending_class(grouped["ending"].to_numpy(dtype=np.int64)), grouped["n"] + SMOOTHING * grouped["words"])
        order = np.argsort(known["word"].to_numpy())
        self.words = known["word"].to_numpy()[order]
        self.counts = known["n"].to_numpy()[order]
        self.class_of = self.ending_class(known["ending"].to_numpy(dtype=np.int64)[order])
        at = np.searchsorted(self.words, single)
        self.class_of[at] = np.arange(len(single))
        size[:len(single)] = self.counts[at] + SMOOTHING
        self.class_size = size + SMOOTHING

    def ending_class(self, ending: np.ndarray) -> np.ndarray:
        """The class of words with these endings; 0 is the end of a text."""
        kinds = np.uint64(self.classes - self.end - 1)
        return np.where(ending == 0, self.end, self.end + 1 + (mix(ending.astype(np.uint64)) % kinds).astype(np.int64))

    def find(self, word: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the known ones (-1 for others), and its class."""
        if not len(self.words):
            return np.full(len(word), -1), self.ending_class(ending)
        word = word.view(np.int64)
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        known = self.words[at] == word
        return np.where(known, at, -1), np.where(known, self.class_of[at], self.ending_class(ending))


def _before(text: np.ndarray, classes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes two and one places before each token; ends stand before a text."""
    padded = np.concatenate([[end, end], classes])
    one, two = padded[1:-1].copy(), padded[:-2].copy()
    begins = np.flatnonzero(np.diff(text, prepend=-1))
    one[begins] = two[begins] = end
    two[begins[begins + 1 < len(text)] + 1] = end
    return two, one


def class_triples(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(triple, n): how often a class follows two others, over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, text, word, ending in _sequence(batch.column("text")):
                classes = lexicon.find(word, ending)[1]
                two, one = _before(text, classes, lexicon.end)
                found, n = np.unique((two * lexicon.classes + one) * lexicon.classes + classes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["triple", "n"])

    return docs.select("text").mapInArrow(count, "triple BIGINT, n BIGINT").groupBy("triple").agg(F.sum("n").alias("n"))


def word_contexts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(word, before, n): how often a known word that shares its class follows a
    class. A task sends at most one row per word and class for many texts, so no
    word's rows outgrow the others'."""
    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        pair, at = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
        n = np.bincount(at, weights=np.concatenate([n for _, n in held])).astype(np.int64)
        word, before = np.divmod(pair, lexicon.classes)
        table = pa.table({"word": word, "before": before, "n": n})
        yield from table.to_batches(max_chunksize=1 << 17)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for _, _, text, word, ending in _sequence(batch.column("text")):
                at, classes = lexicon.find(word, ending)
                one = _before(text, classes, lexicon.end)[1]
                shares = (at >= 0) & (classes > lexicon.end)
                held.append(np.unique(at[shares] * lexicon.classes + one[shares], return_counts=True))
                if sum(len(p) for p, _ in held) > PAIRS:
                    yield from merged(held)
                    held = []
        if held:
            yield from merged(held)

    return (docs.select("text").mapInArrow(count, "word BIGINT, before BIGINT, n BIGINT")
            .repartition("word").groupBy("word", "before").agg(F.sum("n").alias("n")))


class LogBilinear:
    """Class embeddings ``r``, output vectors ``q``, biases ``b`` and the two
    positions' weights ``c``."""

    def __init__(self, share: np.ndarray, values: list[np.ndarray] | None = None):
        draw = np.random.default_rng(5)
        shape = (len(share), SIZE)
        self.share = share
        self.values = values or [draw.normal(0, 0.3, shape), draw.normal(0, 0.05, shape), np.log(share), np.ones((2, SIZE))]
        self.norms = np.full(len(share) ** 2, np.nan)

    def train(self, triple: np.ndarray, n: np.ndarray, seed: int) -> None:
        """One pass of noise-contrastive estimation by Adagrad over counted triples."""
        r, q, b, c = self.values
        history = [np.full_like(v, 1e-2) for v in self.values]
        draw = np.random.default_rng(seed)
        noise_log = np.log(NOISE * self.share)
        order = draw.permutation(len(triple))
        weight = n / n.mean()
        for start in range(0, len(order), BATCH):
            rows = order[start:start + BATCH]
            context, word = np.divmod(triple[rows], len(r))
            two, one = np.divmod(context, len(r))
            w = weight[rows] / len(rows)
            noise = draw.choice(len(r), NOISE, p=self.share)
            h = c[0] * r[one] + c[1] * r[two]
            true = w * (1 / (1 + np.exp(-((h * q[word]).sum(axis=1) + b[word] - noise_log[word]))) - 1)
            false = w[:, None] / (1 + np.exp(-(h @ q[noise].T + b[noise] - noise_log[noise])))
            dh = true[:, None] * q[word] + false @ q[noise]
            dr, dq, db = np.zeros_like(r), np.zeros_like(q), np.zeros_like(b)
            np.add.at(dq, word, true[:, None] * h)
            np.add.at(dq, noise, false.T @ h)
            np.add.at(db, word, true)
            np.add.at(db, noise, false.sum(axis=0))
            np.add.at(dr, one, dh * c[0])
            np.add.at(dr, two, dh * c[1])
            dc = np.stack([(dh * r[one]).sum(axis=0), (dh * r[two]).sum(axis=0)])
            for value, past, slope in zip(self.values, history, (dr, dq, db, dc), strict=True):
                past += slope ** 2
                value -= RATE * slope / np.sqrt(past)

    def log_odds(self, two: np.ndarray, one: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Normalised log probabilities of classes after two others. A context's
        norm is computed when it is first met."""
        r, q, b, c = self.values
        near, far = ((c[0] * r) @ q.T + b).astype(np.float32), ((c[1] * r) @ q.T).astype(np.float32)
        context = two * len(r) + one
        new = np.flatnonzero(np.bincount(context[np.isnan(self.norms[context])]))
        for part in np.array_split(new, len(new) // BATCH + 1):
            odds = near[part % len(r)] + far[part // len(r)]
            top = odds.max(axis=1, keepdims=True)
            self.norms[part] = top[:, 0] + np.log(np.exp(odds - top).sum(axis=1))
        return near[one, classes] + far[two, classes] - self.norms[context]


def train_model(triples: DataFrame, classes: int) -> tuple[LogBilinear, np.ndarray]:
    """Train on all triples: in each pass some tasks go on from the shared model
    with a share of the triples each, and their models are averaged. Also returns
    how often each class (column) follows each other (row)."""
    one, last = (F.floor(F.col("triple") / F.lit(classes)) % classes).alias("one"), (F.col("triple") % classes).alias("last")
    pairs = triples.groupBy(one, last).agg(F.sum("n").alias("n"), F.count("*").alias("rows")).toPandas()
    follows = np.zeros((classes, classes))
    follows[pairs["one"].to_numpy(dtype=np.int64), pairs["last"].to_numpy(dtype=np.int64)] = pairs["n"]
    share = follows.sum(axis=0) + 1
    model = LogBilinear(share / share.sum())
    shared = triples.repartition(max(TRAINERS, int(pairs["rows"].sum()) // TRIPLES), F.xxhash64("triple"))
    for turn in range(PASSES if len(pairs) else 0):
        def one_share(batches: Iterator[pa.RecordBatch], model: LogBilinear = model, turn: int = turn) -> Iterator[pa.RecordBatch]:
            parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if len(b)]
            if parts:
                triple, n = (np.concatenate(x) for x in zip(*parts, strict=True))
                own = LogBilinear(model.share, [v.copy() for v in model.values])
                own.train(triple, n.astype(np.float64), turn)
                yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([v.ravel() for v in own.values]).tobytes()], pa.binary())], names=["model"])

        found = np.mean([np.frombuffer(row["model"]) for row in shared.mapInArrow(one_share, "model BINARY").collect()], axis=0)
        edges = np.cumsum([v.size for v in model.values])[:-1]
        model = LogBilinear(model.share, [x.reshape(v.shape) for x, v in zip(np.split(found, edges), model.values, strict=True)])
    return model, follows


def fit_vectors(seen: np.ndarray, expected: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Vectors for some words by noise-contrastive estimation. ``seen`` counts each
    word (row) after each class, ``expected`` is what its share of its class alone
    would give, and ``before`` holds the classes' embeddings. The noise enters by
    its expected counts, so nothing is drawn."""
    vectors = np.zeros((len(seen), before.shape[1]))
    noise = WORD_NOISE * expected
    # No step can change a log share by more than about one.
    size = np.abs(before) * np.abs(before).sum(axis=1, keepdims=True)
    for _ in range(WORD_STEPS):
        true = 1 / (1 + WORD_NOISE * np.exp(-np.clip(vectors @ before.T, -20, 20)))
        up, down = seen * (1 - true), noise * true
        vectors += ((up - down) @ before - WORD_PENALTY * vectors) / ((up + down) @ size + WORD_PENALTY)
    return vectors


class WordShares:
    """The second level: how a class before a word changes the word's share of its
    class."""

    def __init__(self, lexicon: Lexicon, model: LogBilinear, follows: np.ndarray, contexts: DataFrame):
        # Embeddings around their mean, turned so that their parts are uncorrelated.
        before = model.values[3][0] * model.values[0]
        before = before - model.share @ before
        before = before @ np.linalg.eigh((before * model.share[:, None]).T @ before)[1]
        share = (lexicon.counts + SMOOTHING) / lexicon.class_size[lexicon.class_of]
        class_of = lexicon.class_of

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [b for b in batches if len(b)]
            if not rows:
                return
            word, after, n = (np.concatenate([b.column(i).to_numpy() for b in rows]) for i in range(3))
            order = np.argsort(word, kind="stable")
            word, after, n = word[order], after[order], n[order]
            words, first = np.unique(word, return_index=True)
            first = np.append(first, len(word))
            for begin in range(0, len(words), 1024):
                some = words[begin:begin + 1024]
                part = slice(first[begin], first[begin + len(some)])
                seen = np.zeros((len(some), len(before)))
                seen[np.searchsorted(some, word[part]), after[part]] = n[part]
                found = fit_vectors(seen, follows.T[class_of[some]] * share[some, None], before)
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([v.tobytes() for v in found.astype(np.float32)], pa.binary())],
                                                 names=["word", "vector"])

        self.before = before.astype(np.float32)
        self.vectors = np.zeros((len(share), SIZE), dtype=np.float32)
        found = contexts.mapInArrow(fit, "word BIGINT, vector BINARY").toPandas()
        if len(found):
            self.vectors[found["word"].to_numpy()] = np.frombuffer(b"".join(found["vector"]), dtype=np.float32).reshape(-1, SIZE)
        # What a class's shares add up to after each class; words without vectors keep theirs.
        sums = np.ones((len(before), len(before)))
        for begin in range(0, len(share), BATCH):
            part = slice(begin, begin + BATCH)
            np.add.at(sums, class_of[part], share[part, None] * np.expm1(self.vectors[part] @ self.before.T))
        self.norms = np.log(sums)
        self.has_vector = np.append(self.vectors.any(axis=1), False)  # the last for words that aren't known

    def log_change(self, at: np.ndarray, one: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The change of words' log shares after the classes ``one``."""
        known = np.flatnonzero(self.has_vector[at])
        change = -self.norms[classes, one]
        change[known] += np.einsum("ij,ij->i", self.vectors[at[known]], self.before[one[known]])
        return change


def score_texts(docs: DataFrame, is_training: str) -> DataFrame:
    """Score all texts of ``docs`` (doc_id, text; other columns are ignored) with
    a model of those rows that meet the SQL condition ``is_training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    training texts have), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word counts alone) and ``score`` (by the model). Null and empty texts
    are just an end. Repeated rows are scored alike.
    """
    training = docs.where(is_training).select("text")
    counts = written(word_counts(training), "word-counts")
    lexicon = Lexicon(counts)
    model, follows = train_model(written(class_triples(training, lexicon), "class-triples"), lexicon.classes)
    shares = WordShares(lexicon, model, follows, word_contexts(training, lexicon))
    base = np.log10(lexicon.total + SMOOTHING * (lexicon.distinct + 1))
    class_log = np.log10(lexicon.class_size)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_log = np.append(np.log10(lexicon.counts + SMOOTHING), 0)
        for batch in batches:
            for first, n, text, word, ending in _sequence(batch.column("text")):
                at, classes = lexicon.find(word, ending)
                two, one = _before(text, classes, lexicon.end)
                tokens = np.bincount(text, minlength=n)
                own = known_log[at]
                likely = (model.log_odds(two, one, classes) + shares.log_change(at, one, classes)) / np.log(10) - class_log[classes]
                rare = np.flatnonzero(at < 0)
                edges = np.searchsorted(text[rare], np.arange(n + 1)).astype(np.int32)
                sums = [np.bincount(text, weights=x, minlength=n) for x in (at >= 0, own, likely)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n), pa.array(tokens), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                     pa.ListArray.from_arrays(pa.array(edges), pa.array(word[rare].view(np.int64)))],
                    names=["doc_id", "n_tokens", "n_known", "own", "likely", "rare"])

    rows = written(docs.select("doc_id", "text").mapInArrow(
        score, "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, own DOUBLE, likely DOUBLE, rare ARRAY<BIGINT>")
        .withColumn("row", F.monotonically_increasing_id()), "frequent-scores")
    rare = (rows.select("row", F.explode("rare").alias("word")).join(counts.where(_level() < lexicon.level), "word", "left")
            .groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_own")))
    own = F.col("own") + F.coalesce("rare_own", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(lexicon.total).cast("bigint").alias("train_tokens"),
        (own - F.col("n_tokens") * float(base)).alias("base_score"), (own + F.col("likely")).alias("score"))

"""Personal data in texts, and terms that would give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Then information theory looks for what reveals them indirectly. Over the whole corpus,
a term tells something about a protected value if it stands in documents with the
value more often than elsewhere. What remains unknown about the value once the term is
known, -log2 P(value | term), is estimated for every value from smoothed counts of
documents. Terms that leave less than one bit disclose the value: they are marked
wherever they stand in a document with it, and removed like the value itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelab.llm.tables import written
from ratelab.operators.joins import lookup

# Kind -> what it looks like. The possessive forms match what the plain ones do,
# in time linear in the text's length. An address may start only where its run of
# characters starts, or where the last match ended.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A text without this has no match of the kind.
_SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# A term discloses a value if it leaves less than this many bits of it unknown.
REMAINING_BITS = 1.0
# Documents with the term and without the value that smoothing adds to those seen: one
# document alone is no evidence.
UNSEEN = 1
MIN_TERM_CHARS = 4
# What ends a word, besides a space.
_ENDS = "\n\t\r.,;:!?()[]\""

# Spans are placed in portions of this many.
_PORTION = 64


def placed(gaps: str, pieces: str) -> Column:
    """(start, end, value) for each of an array of ``pieces``, given how many
    characters lie before each one (``gaps``). Arrays grow only within a portion, so
    the time stays nearly in proportion to their number."""
    lengths = f"zip_with({gaps}, {pieces}, (g, p) -> g + length(p))"
    return F.expr(f"""
        CASE WHEN size({pieces}) > 0 THEN flatten(transform(array({lengths}), sizes ->
            transform(sequence(0, (size({pieces}) - 1) div {_PORTION}), c -> aggregate(
                zip_with(slice({gaps}, c * {_PORTION} + 1, {_PORTION}), slice({pieces}, c * {_PORTION} + 1, {_PORTION}), (g, p) -> struct(g, p)),
                struct(aggregate(slice(sizes, 1, c * {_PORTION}), 0, (n, x) -> n + x) AS at,
                       CAST(array() AS array<struct<start:int,end:int,value:string>>) AS out),
                (s, x) -> struct(s.at + x.g + length(x.p) AS at,
                                 concat(s.out, array(struct(s.at + x.g AS start, s.at + x.g + length(x.p) AS end, x.p AS value))) AS out),
                s -> s.out)))[0]) ELSE array() END""")


def _valid(kind: str) -> str:
    """Condition on ``x.value`` that a match of the kind must meet."""
    digits = "translate(x.value, '+ ().-', '')"
    return {"email": "true", "ip": f"x.value RLIKE r'^{_BYTE}([.]{_BYTE}){{3}}$'",
            "card": f"length({digits}) BETWEEN 12 AND 19 AND luhn_check({digits})",
            "phone": f"length({digits}) BETWEEN 9 AND 15"}[kind]


def pattern_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, copy, spans) per row: a hash of the text, and the valid matches by
    start, then kind. Places count characters; ``end`` is exclusive."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("copy"), text.alias("text"))
    for kind, pattern in PATTERNS.items():
        matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        rows = rows.withColumn(f"found_{kind}", F.when(F.contains("text", F.lit(_SIGNS[kind])), matches).otherwise(F.array().cast("array<string>")))
    for kind, pattern in PATTERNS.items():
        between = F.transform(F.slice(F.split("text", pattern, -1), 1, F.size(f"found_{kind}")), F.length)
        rows = rows.withColumn(f"gaps_{kind}", F.when(F.size(f"found_{kind}") > 0, between))
    found = [F.expr(f"transform(filter(spans_{kind}, x -> {_valid(kind)}), x -> struct(x.start AS start, {rank} AS rank, "
                    f"'{kind}' AS kind, x.end AS end, x.value AS value))") for rank, kind in enumerate(PATTERNS)]
    rows = rows.select("doc_id", "copy", *(placed(f"gaps_{kind}", f"found_{kind}").alias(f"spans_{kind}") for kind in PATTERNS))
    return rows.select("doc_id", "copy", F.array_sort(F.concat(*found)).alias("spans"))


def _words(text: Column | str) -> Column:
    """The text cut at spaces and stops, with empty pieces; places stay the same."""
    return F.split(F.translate(text, _ENDS, " " * len(_ENDS)), " ", -1)


def _entity() -> Column:
    """What a value stands for, however it is written."""
    return F.concat("kind", F.lit(":"), F.when(F.col("kind") == "email", F.lower("value")).otherwise(F.translate("value", " ()-", "")))


def disclosing_terms(docs: DataFrame, values: DataFrame) -> DataFrame:
    """(entity, term) for terms that disclose a protected value.

    ``values`` has (doc_id, copy, entity). P(value | term) is estimated as
    b / (b + documents with the term alone + UNSEEN), where b counts the texts with
    both. Copied text is no evidence of its own: b is no more than the number of
    different neighbours that the term has in those texts.
    """
    # One text leaves a bit or more by itself, whatever its terms.
    shared = values.groupBy("entity").agg(F.countDistinct("copy").alias("texts")).where(f"log2((texts + {UNSEEN}) / texts) < {REMAINING_BITS}")
    holders = written(lookup(values, written(shared.select("entity"), "shared-values"), "entity", how="left_semi").distinct(), "holders")
    texts = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("copy"), F.lower("text").alias("text"))
    own = lookup(texts, holders.select("doc_id", "copy").distinct(), ["doc_id", "copy"], how="left_semi").dropDuplicates(["doc_id", "copy"])
    own = own.select("doc_id", "copy", F.filter(_words("text"), lambda w: w != "").alias("w"))
    terms = own.select("doc_id", "copy", F.explode(F.expr(
        "transform(w, (x, i) -> struct(x AS term, xxhash64(get(w, i - 1), get(w, i + 1)) AS beside))")).alias("t")).select("doc_id", "copy", "t.*")
    terms = terms.where(F.length("term") >= MIN_TERM_CHARS).where(~F.col("term").rlike("[0-9@]"))
    together = (terms.join(holders, ["doc_id", "copy"]).groupBy("entity", "term")
                .agg(F.countDistinct("doc_id", "copy").alias("documents"), F.countDistinct("copy").alias("texts"), F.countDistinct("beside").alias("beside")))
    together = written(together.withColumn("both", F.least("texts", "beside")).where(f"log2((both + {UNSEEN}) / both) < {REMAINING_BITS}"), "terms-with-values")
    # Every word is counted before anything is joined to it.
    counts = docs.select(F.explode(F.array_distinct(_words(F.lower("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    counts = lookup(counts, together.select("term").distinct(), "term", how="left_semi")
    remaining = F.expr(f"log2((both + greatest(n - documents, 0) + {UNSEEN}) / both)")
    return together.join(written(counts, "term-counts"), "term").where(remaining < REMAINING_BITS).select("entity", "term")


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data per row of ``docs`` (doc_id, text; other columns
    are ignored).

    Returns ``doc_id``, ``base`` (pattern matches) and ``spans`` (those and the
    disclosing terms in the same document): arrays of (start, rank, kind, end) by
    start, then kind. Null and empty texts have none. Rows that repeat an id are told
    apart by their texts.
    """
    found = written(pattern_spans(docs), "pattern-spans")
    values = found.select("doc_id", "copy", F.explode("spans").alias("s")).select("doc_id", "copy", "s.*")
    values = values.select("doc_id", "copy", _entity().alias("entity")).distinct()
    disclosing = written(disclosing_terms(docs, values), "disclosing")
    terms = lookup(values, disclosing, "entity", how="inner", row_bytes=96).groupBy("doc_id", "copy").agg(F.collect_set("term").alias("terms"))
    text = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("copy"), "text").withColumn("w", _words("text"))
    near = lookup(text, written(terms, "terms-of-documents"), ["doc_id", "copy"], how="inner", row_bytes=512).dropDuplicates(["doc_id", "copy"])
    near = near.withColumn("g", F.expr("transform(w, (x, i) -> if(i = 0, 0, 1))")).select("doc_id", "copy", "terms", placed("g", "w").alias("w"))
    more = near.select("doc_id", "copy", F.expr(
        f"transform(filter(w, x -> array_contains(terms, lower(x.value))), x -> struct(x.start AS start, {len(PATTERNS)} AS rank, 'term' AS kind, x.end AS end))").alias("more"))
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))
    return (lookup(found.withColumn("base", base), written(more, "term-spans"), ["doc_id", "copy"], row_bytes=512)
            .select("doc_id", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more"))).alias("spans")))


def remove_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping
    spans the first counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(s: Column, x: Column) -> Column:
        out = F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit("["), x["kind"], F.lit("]"))
        return F.when(x["start"] < s["at"], s).otherwise(F.struct(x["end"].alias("at"), out.alias("out")))

    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


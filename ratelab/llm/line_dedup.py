"""Repeated lines across documents, exact or with one word changed.

Deletion-neighbourhood join: a line stands for all variants of it that lack one
word, and for the places where a word may be missing. Two lines share a hashed
variant exactly if one word replaced, added or removed turns one into the other.
All lines of a variant are that close to each other, so each is compared with the
earliest one only, and no pairs are listed.

One change leaves the beginning or the end of a line as it is. Only lines that
share a beginning or an end with another line emit their variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelab.llm.tables import written
from ratelab.operators.joins import fits_broadcast, lookup

# Shorter lines are often alike by chance but for one word; only exact repeats of
# them go. In scripts without spaces each character counts as a word, and a line
# with such characters needs more of them.
MIN_WORDS = 5
MIN_CHARS = 10
# Thai, Lao, Myanmar, Khmer, Japanese and Chinese characters.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, value) for every line."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "value"))


def _words(lines: DataFrame) -> DataFrame:
    """(doc_id, line, words) for those lines with words."""
    value = F.translate("value", "\t\r", "  ")
    spaced = F.when(F.octet_length("value") == F.length("value"), value).otherwise(F.regexp_replace(value, UNSPACED, " $0 "))
    return lines.select("doc_id", "line", F.array_remove(F.split(spaced, " "), "").alias("words")).where(F.size("words") > 0)


def _long_enough() -> Column:
    """Whether a line is also compared with one word changed."""
    return (F.size("words") >= MIN_CHARS) | ((F.size("words") >= MIN_WORDS) & ~F.array_join("words", " ").rlike(UNSPACED))


def _ends(shift: int) -> tuple[Column, Column]:
    """Hashes of a line's first and last 2**k words, the most that fit twice
    into a line that has one word less. ``shift`` 1 gives those that a line of
    one more word has."""
    n = F.expr(f"int(power(2, floor(log2((size(words) + {shift} - 1) / 2))))")
    return (F.xxhash64(F.lit(0), n, F.slice("words", F.lit(1), n)),
            F.xxhash64(F.lit(1), n, F.slice("words", F.size("words") - n + 1, n)))


def _variants(lines: DataFrame) -> DataFrame:
    """(variant, at, doc_id, line) for all lines: word ``at`` left out, or none
    left out but a gap before it. Running sums make this linear in a line's length."""
    place = ["doc_id", "line"]
    words = (lines.repartition(*place).select(*place, F.size("words").alias("n"),
                                              F.posexplode(F.concat("words", F.array(F.lit("")))).alias("at", "word")))
    order = Window.partitionBy(*place).orderBy("at")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Words before the gap count from the start of the line, the others from its end.
    from_start = F.xxhash64("word", "at")
    from_end = F.when(F.col("at") < F.col("n"), F.xxhash64("word", F.col("at") - F.col("n"))).otherwise(F.lit(0))
    rows = (words.withColumn("head", F.coalesce(F.bit_xor(from_start).over(before), F.lit(0)))
            .withColumn("own", from_end).withColumn("up_to", F.bit_xor("own").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("all", F.bit_xor("own").over(Window.partitionBy(*place))))
    tail = F.col("all").bitwiseXOR(F.col("up_to"))
    without = F.when(F.col("at") < F.col("n"), F.xxhash64("at", "head", tail))
    between = F.xxhash64("at", "head", tail.bitwiseXOR(F.col("own")))
    return (rows.select(*place, "at", F.explode(F.array(without, between)).alias("variant"))
            .where("variant IS NOT NULL"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, lines): the numbers (from 0) of each document's lines that an
    earlier line, by doc_id and place, equals or nearly equals."""
    ends = {name: column for shift in (0, 1) for name, column in zip((f"head{shift}", f"tail{shift}"), _ends(shift), strict=True)}
    identity = F.struct(F.xxhash64("words").alias("x"), F.xxhash64(F.lit(7), "words").alias("y"))
    place = F.struct("doc_id", "line")
    rows = written(_words(_lines(docs)).select(identity.alias("id"), place.alias("place"),
                                       *(F.when(_long_enough(), c).alias(name) for name, c in ends.items())), "lines")
    lines = written(rows.groupBy("id").agg(F.min("place").alias("place"), F.count("*").alias("copies"),
                                           *(F.min(name).alias(name) for name in ends)), "distinct-lines")
    # Lines that share a beginning or an end with another line.
    keyed = lines.where("head0 IS NOT NULL").select("id", "place", F.explode(F.array_distinct(F.array(*ends))).alias("end"))
    shared = written(keyed.groupBy("end").count().where("count > 1").select("end"), "shared-ends")
    close = written(lookup(keyed, shared, "end", how="left_semi", row_bytes=16)
                    .select("place.doc_id", "place.line").distinct(), "close-lines")
    # Only these lines are cut into words again.
    close = _words(written(lookup(_lines(docs), close, ["doc_id", "line"], how="inner", row_bytes=48), "close-texts")).where(_long_enough())
    # Most variants have one line only: they are counted by hash alone, and just
    # the shared ones are looked at with their lines.
    variants = written(_variants(close), "variants")
    common = written(variants.groupBy("variant").count().where("count > 1").select("variant"), "common-variants")
    variants = written(lookup(variants, common, "variant", how="left_semi", row_bytes=16)
                       .select("variant", "at", place.alias("place")), "shared-variants")
    earliest = written(variants.groupBy("variant", "at").agg(F.min("place").alias("other")), "variant-firsts")
    pairs = variants.join(earliest, ["variant", "at"]).where("other < place").select("place", "other", "at")
    # The hashes only propose; the words decide.
    words = close.select(place.alias("place"), "words")
    pairs = pairs.join(words, "place").join(words.toDF("other", "others"), "other")
    left_out = "filter({0}, (w, i) -> i <> at)"
    one, two = left_out.format("words"), left_out.format("others")
    changed = (pairs.where(F.expr(f"{one} = {two} OR {one} = others OR words = {two}"))
               .select(F.xxhash64("words").alias("x"), F.xxhash64(F.lit(7), "words").alias("y")).select(F.struct("x", "y").alias("id")))
    changed = written(changed.distinct(), "changed")
    dropped = (lines.where("copies > 1").select("id", F.col("place").alias("kept"))
               .join(changed.withColumn("changed", F.lit(True)), "id", "full"))
    dropped = written(dropped, "repeated")
    return (rows.select("id", "place").join(dropped, "id").where("changed OR place <> kept")
            .groupBy("place.doc_id").agg(F.collect_list("place.line").alias("lines")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without the lines that
    repeat an earlier line of the corpus, up to one changed word.

    Adds ``dropped_lines``. Lines of fewer than MIN_WORDS words go only if they
    repeat one exactly. Lines without words stay, as do null and empty texts. Spaces and tabs do not count in comparisons. "Earlier" goes
    by doc_id, then line; rows that repeat a doc_id are treated as one document,
    and a null doc_id keeps its lines.
    """
    found = written(repeated_lines(docs.select("doc_id", "text").where("doc_id IS NOT NULL"))
                    .withColumnRenamed("lines", "_lines"), "dropped-lines")
    total = found.agg(F.coalesce(F.sum(F.size("_lines") + 4), F.lit(0))).first()[0]
    side = F.broadcast(found) if fits_broadcast(total, 8) else found
    rest = F.expr("array_join(transform(array_except(sequence(0, size(_parts) - 1), _lines), i -> _parts[i]), '\\n')")
    columns = [F.col(c) for c in docs.columns if c not in ("text", "dropped_lines")]
    return (docs.join(side, "doc_id", "left")
            .withColumn("_parts", F.when(F.col("_lines").isNotNull(), F.split("text", "\n")))
            .select(*columns, F.when(F.col("_lines").isNull(), F.col("text")).otherwise(rest).alias("text"),
                    F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")).alias("dropped_lines")))

"""Removal of lines that repeat an earlier line, exactly or up to one word.

Lines are compared as sequences of lower-cased words. Equal lines are found by
hash. Lines within one word edit (a word inserted, removed or replaced) share a
variant: what is left of each after taking away at most one word. Emitting all
variants of all lines would multiply the corpus by the length of its lines, so
an exact filter goes first: of two lines within one edit, either the first or
the last half is the same, and only lines that share a half emit variants.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import documents, stored

# In shorter lines one word can be most of the line: there only a word of up to this share of the characters may differ.
MIN_EDIT_WORDS = 10
MAX_WORD_SHARE = 0.25
# All ASCII characters but digits and lower-case letters.
_SEPARATORS = r"[\x00-/:-`{-\x7F]+"


def _version() -> Column:
    return F.xxhash64("text").alias("version")


def _plain_line(line: Column) -> Column:
    """The lower-cased words of a line with one blank between them."""
    return F.trim(F.regexp_replace(F.lower(line), _SEPARATORS, " "))


def _line_words(line: Column) -> Column:
    return F.split(_plain_line(line), " ")


def _worded_lines(docs: DataFrame) -> DataFrame:
    """Every line with words: its place ``at`` and hashes of stretches of its words.

    ``x`` and ``y`` are hashes of its halves, which together identify it; ``u``
    and ``v`` are the other way to halve an odd number of words.
    """
    lines = docs.select("doc_id", _version(), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    # Hashing stretches of one string is far cheaper than hashing arrays word by word.
    worded = lines.where(F.col("content").rlike(r"[^\x00-/:-@\[-`{-\x7F]")).select(
        "doc_id", "version", "line", _plain_line(F.col("content")).alias("plain"))
    plain, n, half = F.col("plain"), F.col("n"), F.col("half")
    counted = worded.withColumn(
        "n", F.octet_length("plain") - F.octet_length(F.replace("plain", F.lit(" "), F.lit(""))) + 1
    ).withColumn("half", F.floor(n / 2).cast("int"))

    def stretch(side: str, words: Column) -> Column:
        return _stretch_hash(side, words, F.call_function(
            "substring_index", plain, F.lit(" "), words if side == "first" else -words))

    # A line meets partners of its own length and of one word less or more.
    odd = n % 2 == 1
    return counted.select(
        F.struct("doc_id", "version", "line").alias("at"),
        stretch("first", n - half).alias("x"), stretch("last", half).alias("y"),
        F.when(odd, stretch("first", half)).alias("u"), F.when(odd, stretch("last", n - half)).alias("v"))


def _stretch_hash(side: str, words: Column, text: Column) -> Column:
    return F.xxhash64(F.lit(side), words.cast("int"), text)


def repeated_lines(docs: DataFrame, min_edit_words: int = MIN_EDIT_WORDS) -> DataFrame:
    """Places (``doc_id``, ``version``, ``line`` from 0) of lines that repeat an earlier one.

    ``version`` is a hash of the text, which tells texts of one id apart. Earlier
    means a smaller ``doc_id``, or an earlier line of the same document; texts that
    share an id are ordered by version. A line repeats another if their words are equal or one edit apart;
    in lines of fewer than ``min_edit_words`` words, the word that differs must
    be a small part of the line. Lines without words never repeat anything. Rows
    that repeat a whole text under one id share the places found.
    """
    placed = stored(_worded_lines(docs), "lines")
    firsts = stored(placed.groupBy("x", "y").agg(
        F.min("at").alias("first_at"), F.count("*").alias("n"),
        F.max("u").alias("u"), F.max("v").alias("v")), "first-lines")
    again = placed.select("x", "y", "at").join(
        firsts.where("n > 1").select("x", "y", "first_at"), ["x", "y"]).where("at > first_at")
    near = _near_lines(docs, firsts, min_edit_words)
    # All copies of a line that is near an earlier one repeat it as well; they are in ``again``.
    return again.select("at.*").union(near.select("at.*"))


def _near_lines(docs: DataFrame, firsts: DataFrame, min_edit_words: int) -> DataFrame:
    """First places of contents that are one word edit from an earlier content."""
    both = F.when(F.col("u").isNull(), F.array("x", "y")).otherwise(F.array("x", "y", "u", "v"))
    # Half of a single word is nothing, which all such lines share.
    nothing = [_stretch_hash(side, F.lit(0), F.lit("")) for side in ("first", "last")]
    halves = firsts.select(F.col("first_at").alias("at"), F.explode(both).alias("half")).where(
        (F.col("half") != nothing[0]) & (F.col("half") != nothing[1]))
    shared = stored(halves.groupBy("half").count().where("count > 1").select("half"), "shared-halves")
    suspects = halves.join(shared, "half", "left_semi").select("at.*")
    chosen = F.filter(
        F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("content"))),
        lambda x: F.get(F.col("marks"), x["line"]) == "1")
    lines = stored(
        docs.select("doc_id", _version(), "text").join(line_marks(suspects), ["doc_id", "version"])
        .select("doc_id", "version", F.explode(chosen).alias("c"))
        .select(F.struct("doc_id", "version", "c.line").alias("at"), _line_words(F.col("c.content")).alias("words"))
        .dropDuplicates(["at"]), "suspects")
    pairs = _variant_pairs(lines, min_edit_words)
    later, earlier = lines.toDF("at", "late_words"), lines.toDF("first_at", "early_words")
    return pairs.join(later, "at").join(earlier, "first_at").where(
        within_one_edit(F.col("late_words"), F.col("early_words"))).select("at")


def _variant_pairs(lines: DataFrame, min_edit_words: int) -> DataFrame:
    """For each line the earliest line (``first_at``) that shares a variant, if one is earlier.

    A variant is hashed as the exclusive or of its words' hashes at their
    places, so running values before and after the missing word combine. A word
    that is too large a share of a short line is never left out, so all lines
    that share a variant repeat each other.
    """
    whole = Window.partitionBy("at")
    before = whole.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here, moved = F.xxhash64("word", "i"), F.xxhash64("word", F.col("i") - 1)
    words = lines.select(
        "at", F.size("words").alias("n"), F.length(F.array_join("words", " ")).alias("chars"),
        F.posexplode("words").alias("i", "word"))
    may_differ = (F.col("n") >= min_edit_words) | (F.length("word") <= MAX_WORD_SHARE * F.col("chars"))
    left_out = words.select(
        "at", "i", may_differ.alias("may_differ"), (F.col("n") - 1).alias("left"),
        F.bit_xor(here).over(before).bitwiseXOR(here).bitwiseXOR(F.bit_xor(moved).over(whole))
        .bitwiseXOR(F.bit_xor(moved).over(before)).alias("variant"))
    variants = stored(left_out.where("may_differ").drop("may_differ"), "variants")
    whole_lines = words.groupBy("at").agg(F.first("n").alias("left"), F.bit_xor(here).alias("variant"))
    # Lines that lack the same place and agree elsewhere differ in one replaced word.
    groups = stored(
        variants.groupBy("variant", "left", "i").agg(F.min("at").alias("first_at"), F.count("*").alias("n"))
        .where("n > 1").drop("n"), "variant-groups")
    replaced = variants.join(groups, ["variant", "left", "i"]).select("at", "first_at")
    removed = variants.join(
        stored(whole_lines, "whole-lines").withColumnRenamed("at", "short_at"), ["variant", "left"]
    ).select(F.greatest("at", "short_at").alias("at"), F.least("at", "short_at").alias("first_at"))
    return replaced.union(removed).where("first_at < at").groupBy("at").agg(F.min("first_at").alias("first_at"))


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether word arrays differ by at most one inserted, removed or replaced word."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    at = F.array_position(same, F.lit(False)).cast("int")

    def after(words: Column, other: Column) -> Column:
        # The longer side skips its word at the first difference; equal sides both do.
        return F.slice(words, at + F.when(F.size(words) >= F.size(other), 1).otherwise(0), F.size(words) + 1)

    return (at == 0) | ((F.abs(F.size(a) - F.size(b)) <= 1) & (after(a, b) == after(b, a)))


def line_marks(places: DataFrame) -> DataFrame:
    """``marks`` for each text: an array with "1" at the given lines, "0" before and between them."""
    found = places.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("line")).alias("chosen"))
    gaps = F.transform("chosen", lambda line, k: F.concat(
        F.repeat(F.lit("0"), line - F.coalesce(F.get(F.col("chosen"), k - 1), F.lit(-1)) - 1), F.lit("1")))
    return found.select("doc_id", "version", F.split(F.array_join(gaps, ""), "").alias("marks"))


def without_repeated_lines(docs: DataFrame, min_edit_words: int = MIN_EDIT_WORDS) -> DataFrame:
    """The documents without the lines that :func:`repeated_lines` finds.

    Every row stays, with all its columns. A text whose lines all occurred
    before becomes empty; NULL and empty texts, blank lines and documents
    without an id are left as they are.
    """
    marks = line_marks(repeated_lines(docs, min_edit_words))
    rows = docs.select(F.struct(*docs.columns).alias("row_"), "doc_id", _version())
    joined = rows.join(marks, ["doc_id", "version"], "left").select("row_.*", F.col("marks").alias(_unused(docs, "marks")))
    marked = F.col(_unused(docs, "marks"))
    kept = F.array_join(F.filter(
        F.split("text", "\n"), lambda x, i: F.coalesce(F.get(marked, i), F.lit("0")) == "0"), "\n")
    changed = joined.withColumn("text", F.when(marked.isNull(), F.col("text")).otherwise(kept))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.coalesce(
            F.when(marked.isNotNull(), F.length("text")), F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def _unused(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores as it takes to differ from all columns."""
    while name in docs.columns:
        name += "_"
    return name


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """All documents, each line kept only where it or a near copy occurs first."""
    return without_repeated_lines(documents(spark, location))

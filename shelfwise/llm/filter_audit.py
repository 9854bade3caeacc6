"""How document filters interact: what each removes in every order of applying them.

Each document is reduced to a mask with one bit for every filter that it fails,
and documents of one part and mask are counted together. A part thus has at most
32 cells, however many documents it holds. Each cell is folded over the constant
array of all orders into one weighted struct for every step of every order, and
the structs of a part's cells are added element by element. Everything runs as
DataFrame functions; texts are read once and never shuffled.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import documents, stored

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
# Filters by letter, in the order of their bits in a mask.
FILTERS = "ABCDE"
REPEATED_TEXT = 1 << FILTERS.index("E")
_BLANKS = r"[\x20\x09-\x0D]+"
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(docs: DataFrame, part: str = "source") -> DataFrame:
    """``doc_id``, ``part``, ``text_id`` and the ``mask`` of failed text filters of every row.

    A fails a text of under 200 words, B one where fewer than half of the words
    are distinct, C one with over 2% capitals A-Z, D one with a character of
    ``#$%&*|``. Words are separated by blanks only and compared exactly. NULL
    counts as the empty text, which fails A alone; a NULL part becomes "".
    ``text_id`` is the SHA-256 digest of the text.
    """
    rows = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", _BLANKS), "")
    counted = rows.withColumn("words", words).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text_id"),
        F.size("words").cast("long").alias("n_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.length("text").alias("n_chars"),
        F.col("text").rlike("[#$%&*|]").alias("has_symbol"))
    failures = [
        F.col("n_words") < MIN_WORDS,
        100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        100 * F.col("n_capitals") > MAX_CAPITAL_PERCENT * F.col("n_chars"),
        F.col("has_symbol"),
    ]
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)), F.lit(0))
    return counted.select("doc_id", "part", "text_id", mask.alias("mask"))


def with_repeated_texts(failures: DataFrame) -> DataFrame:
    """Add the bit of filter E to rows whose text a smaller ``doc_id`` has as well.

    The first id of each text is found with partial sums, and joined by text and
    id together, so that a text with any number of copies is spread over all
    tasks. Rows without an id neither repeat others nor are repeated.
    """
    firsts = failures.groupBy("text_id").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    again = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return failures.join(firsts, ["text_id", "doc_id"], "left").select(
        "doc_id", "part", F.col("mask").bitwiseOR(F.when(again, REPEATED_TEXT).otherwise(0)).alias("mask"))


def _cell_steps(cell: Column, orders: Column) -> Column:
    """One struct of counts for each step of each order, for the documents of one mask."""
    mask = cell["mask"]

    def step(order: Column, bit: Column, place: Column) -> Column:
        before = F.aggregate(F.slice(order, 1, place), F.lit(0), lambda bits, b: bits.bitwiseOR(b))
        fails, gone = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(before) != 0
        removed = fails & ~gone

        def count(condition: Column, n: Column) -> Column:
            return F.when(condition, n).otherwise(F.lit(0).cast("long"))

        n = cell["n"]
        return F.struct(
            count(~fails & ~gone, n).alias("kept"), count(removed, n).alias("removed"),
            count(fails & gone, n).alias("redundant"), count(mask == bit, n).alias("unique_fails"),
            count(removed, cell["good"]).alias("good_lost"), count(removed, cell["toxic"]).alias("toxic_lost"))

    return F.flatten(F.transform(orders, lambda order: F.transform(order, lambda bit, i: step(order, bit, i))))


def filter_interactions(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Counts for every step of every order of the filters, from rows of ``part``, ``mask``, ``good``, ``toxic``.

    Returns one row for each part, ``filter_order`` and ``step`` (from 1), with
    the filter at that step. ``kept`` documents are left after it, ``removed`` go
    there, ``redundant`` ones fail it but had gone before, ``unique_fails`` fail
    no other filter; ``good_lost`` and ``toxic_lost`` are those removed with these
    labels. ``shapley`` sums what the filter removes over all orders. An empty
    table has no parts and so no rows.
    """
    cells = masks.groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("good"),
        F.sum(F.col("toxic").cast("long")).alias("toxic"))
    names = ["".join(order) for order in permutations(filters)]
    orders = F.lit([[1 << filters.index(letter) for letter in name] for name in names])
    none = F.array_repeat(F.struct(*(F.lit(0).cast("long").alias(c) for c in _COUNTS)), len(names) * len(filters))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    summed = parts.select("part", F.aggregate("cells", none, lambda total, cell: F.zip_with(
        total, _cell_steps(cell, orders), lambda a, b: F.struct(*((a[c] + b[c]).alias(c) for c in _COUNTS)))).alias("steps"))
    steps = summed.select("part", F.posexplode("steps").alias("at", "counts"))
    order = F.element_at(F.lit(names), F.floor(F.col("at") / len(filters)).cast("int") + 1)
    place = (F.col("at") % len(filters) + 1).cast("int")
    rows = steps.select(
        "part", order.alias("filter_order"), place.alias("step"), F.substring(order, place, F.lit(1)).alias("filter"), "counts.*")
    shares = rows.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return rows.join(shares, ["part", "filter"]).select(
        "part", "filter_order", "step", "filter", *_COUNTS, "shapley")


def with_labels(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``good`` (quality 1) and ``toxic`` (toxic 1); false without a label.

    Repeated labels of an id count once, as true if any of them is.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return masks.join(known, "doc_id", "left").select(
        "part", "mask", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))


def document_filter_interactions(spark: SparkSession, location: str) -> DataFrame:
    """What five filters remove from each source of the documents, in all 120 orders."""
    failures = stored(text_failures(documents(spark, location)), "text-failures")
    labels = spark.read.parquet(f"{location}/labels.parquet")
    return filter_interactions(with_labels(with_repeated_texts(failures), labels))

"""Quality rules for documents, with a verdict on the host they come from.

Documents are measured by simple text statistics. Clear failures (hardly any words,
mostly repeated phrases, symbols instead of words) drop a document by itself. The
share of failing documents of each host is shrunk towards the typical host with a
beta prior fitted to all hosts, so that a host with few documents is not judged by
them alone. The host's shares decide the rest:

* Documents of hosts that mostly fail are dropped with the host.
* Repeated lines and broken-up words also occur in good texts, such as poems and
  tables. They drop a document only where its host makes a habit of them.

Everything runs as DataFrame functions within each row but the host totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import documents, stored

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_SYMBOLS_PER_WORD = 0.1
MAX_REPEATED_LINES = 0.3
MIN_WORD_CHARS = 2
# Shrunk share of failing documents from which on a host is dropped, and from which on a doubtful trait is its habit.
MAX_HOST_FAILURES = 0.5
MAX_HOST_HABIT = 0.2
_BLANKS = r"[\x20\x09-\x0D]+"


def _repeated_window_words(words: Column) -> dict[str, Column]:
    """Steps that count the words covered by three-word windows found twice or more.

    Windows are sorted by hash, which brings equal ones together; the places of
    those with an equal neighbour, sorted again, tell how many words they cover.
    """
    window = F.transform(
        F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))
    sorted_windows = F.col("windows_")
    repeated = F.filter(sorted_windows, lambda w, k: F.coalesce(
        (w["h"] == F.get(sorted_windows, k - 1)["h"]) | (w["h"] == F.get(sorted_windows, k + 1)["h"]),
        w["h"] == F.get(sorted_windows, k + 1)["h"], w["h"] == F.get(sorted_windows, k - 1)["h"], F.lit(False)))
    places = F.col("places_")
    covered = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
    return {
        "windows_": F.sort_array(window),
        "places_": F.sort_array(F.transform(repeated, lambda w: w["i"])),
        "n_repeat_words": F.aggregate(covered, F.lit(0).cast("long"), lambda n, x: n + x),
    }


def text_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and text statistics of every row.

    ``n_words`` counts runs of non-blank characters, ``word_chars`` their code
    points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` lines with a word,
    ``n_dup_lines`` those that equal an earlier line, ``n_repeat_words`` words inside three-word
    windows that occur at least twice. All are 0 for a NULL or empty text.
    """
    rows = docs.select("doc_id", F.col(host).alias("host"), F.coalesce("text", F.lit("")).alias("text_"))
    words = F.col("words_")
    lines = F.col("lines_")
    measured = rows.withColumn("words_", F.filter(F.split("text_", _BLANKS), lambda w: w != ""))
    measured = measured.withColumn("lines_", F.transform(
        F.filter(F.split("text_", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x)))
    for name, step in _repeated_window_words(words).items():
        measured = measured.withColumn(name, step)
    return measured.select(
        "doc_id", "host",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count("text_", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )


def host_failure_rates(judged: DataFrame, rules: list[str]) -> DataFrame:
    """Shrunk share of failing documents for each ``host`` and rule, a boolean column that is true for a failure.

    Returns ``host``, its documents ``n`` and ``<rule>_rate`` for each rule. The beta
    prior of a rule has the mean and variance of the hosts' own shares, each
    weighted by its documents. Hosts that all fail alike leave no variance; the
    prior then weighs as much as 100 documents.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("n"), *(F.sum(F.col(rule).cast("long")).alias(rule) for rule in rules))
    priors, shrunk = [], []
    for rule in rules:
        mean = F.sum(rule) / F.sum("n")
        variance = F.sum(F.col(rule) * F.col(rule) / F.col("n")) / F.sum("n") - mean * mean
        weight = F.least(F.lit(100.0), F.greatest(F.lit(1.0), F.coalesce(
            F.try_divide(mean * (1 - mean), F.greatest(variance, F.lit(0.0))) - 1, F.lit(100.0))))
        priors.append(F.struct(mean.alias("mean"), weight.alias("weight")).alias(rule))
        prior = F.col("prior_")[rule]
        shrunk.append(((F.col(rule) + prior["mean"] * prior["weight"]) / (F.col("n") + prior["weight"])).alias(f"{rule}_rate"))
    prior_row = hosts.agg(F.struct(*priors).alias("prior_"))
    return hosts.withColumn("prior_", prior_row.scalar()).select("host", "n", *shrunk)


def judge_documents(measures: DataFrame) -> DataFrame:
    """Stored ``measures`` with ``base_failed``, ``failed``, the host's rates and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    windows. ``failed``: that, or more than one symbol for ten words. A document is
    kept if it passes, its host's rate of failures is at most one half, and it has
    no doubtful trait (``repeated_lines``, ``broken_words``) that over a fifth of the
    host's documents have. Documents without a host are judged by themselves alone.
    """
    words = F.col("n_words")
    judged = (
        measures
        .withColumn("base_failed", (words < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * words))
        .withColumn("failed", F.col("base_failed") | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * words))
        .withColumn("repeated_lines", F.col("n_dup_lines") > MAX_REPEATED_LINES * F.col("n_lines"))
        .withColumn("broken_words", F.col("word_chars") < MIN_WORD_CHARS * words))
    habits = ["repeated_lines", "broken_words"]
    rates = host_failure_rates(judged.where("host is not null"), ["failed", *habits])
    host_failed = F.col("failed_rate") > MAX_HOST_FAILURES
    for trait in habits:
        host_failed = host_failed | F.col(trait) & (F.col(f"{trait}_rate") > MAX_HOST_HABIT)
    return judged.join(rates.drop("n"), "host", "left").withColumn(
        "kept", ~F.col("failed") & ~F.coalesce(host_failed, F.lit(False)))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Text measures of every document and whether it and its host pass the rules."""
    judged = judge_documents(stored(text_measures(documents(spark, location)), "measures"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host", F.col("failed_rate").alias("failure_rate"))

"""License notices in documents.

Fixed phrases are found where their words stand consecutively. Notices are
found by an exact set-similarity join of sentences with notice templates: a
sentence matches if it contains at least 80% of a template's distinct words.
Most words of short notices are common to all licenses, so a match gives the
license's label only if the sentence also names the license; all others are
reported as similar. Template words are ordered by how many documents of the
corpus contain them, rarest first. A match must then share one of the template's first words
(prefix filter), have enough template words at all (length filter), and have
enough of them left after the shared one (positional filter); what passes is
counted exactly. Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import documents, stored

CONTAINMENT = 0.8

# Phrases and the labels they stand for.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Usual notices by label: the standard texts' own sentences and short references to them.
TEMPLATES = {
    "agpl-3.0": (
        "you can redistribute it and or modify it under the terms of the gnu affero general public license as published "
        "by the free software foundation either version 3 of the license or at your option any later version",
    ),
    "apache-2.0": (
        "licensed under the apache license version 2",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with "
        "the license",
    ),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",),
    "cc-by": ("creative commons attribution",),
    "cc-by-nc": ("licensed under cc by nc", "creative commons attribution noncommercial"),
    "cc-by-nc-nd": ("creative commons attribution noncommercial noderivatives", "creative commons attribution noncommercial noderivs"),
    "cc-by-nc-sa": ("creative commons attribution noncommercial sharealike",),
    "cc-by-nd": ("creative commons attribution noderivatives", "creative commons attribution noderivs"),
    "cc-by-sa": (
        "this work is licensed under a creative commons attribution sharealike license",
        "creative commons attribution sharealike", "creative commons attribution share alike",
    ),
    "cc0": ("to the extent possible under law the author has waived all copyright and related rights",),
    "gpl-2.0": (
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
        "free software foundation either version 2 of the license or at your option any later version",
    ),
    "gpl-3.0": (
        "this work is licensed under the gnu general public license version 3",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
        "free software foundation either version 3 of the license or at your option any later version",
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "lgpl": (
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published "
        "by the free software foundation either version 3 of the license or at your option any later version",
    ),
    "mit": (
        "released under the mit license", "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions",
    ),
    "mpl-2.0": ("this source code form is subject to the terms of the mozilla public license",),
}

# What names each license: patterns in which a blank stands for any gap, each with a word that is in all its matches.
NAMES = {
    "agpl-3.0": {"affero": "gnu affero general public license"},
    "apache-2.0": {"apache": "apache(?: [a-z]+){0,4} 2|version 2(?: 0)? of the apache"},
    "bsd": {"redistribution": "redistribution"},
    "cc-by": {"attribution": "creative commons attribution(?! (?:share|non|no ?deriv))"},
    "cc-by-nc": {
        "cc": "cc by nc", "attribution": "creative commons attribution non ?commercial(?! (?:share|no ?deriv))"},
    "cc-by-nc-nd": {"attribution": "creative commons attribution non ?commercial no ?deriv[a-z]*"},
    "cc-by-nc-sa": {"attribution": "creative commons attribution non ?commercial share ?alike"},
    "cc-by-nd": {"attribution": "creative commons attribution no ?deriv[a-z]*"},
    "cc-by-sa": {"attribution": "creative commons attribution share ?alike"},
    "cc0": {"waive": "waive[ds]? all copyright"},
    "gpl-2.0": {"gnu": "gnu general public license(?: [a-z]+){0,12} 2"},
    "gpl-3.0": {"gnu": "gnu general public license(?: [a-z]+){0,12}(?: 2 or(?: version)?)? 3"
                "|version 3(?: 0)? of the gnu general public license"},
    "isc": {"hereby": "with or without fee is hereby granted"},
    "lgpl": {"lesser": "gnu lesser general public license", "library": "gnu library general public license"},
    "mit": {"mit": "mit", "hereby": "permission is hereby granted free of charge"},
    "mpl-2.0": {"mozilla": "mozilla public license"},
}

# ASCII digits and letters and all other scripts make up words.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentences run on over line ends, as notices are often wrapped, but not over blank lines.
_SENTENCE_END = r"[.!?]\s|\n\s*\n"


def _phrase(phrase: str) -> str:
    """Pattern of a phrase's consecutive words, in ASCII letters of either case."""
    return f"(?<!{_WORD})(?i:{_GAP.join(phrase.split())})(?!{_WORD})"


def _names(sentence: Column, label: str) -> Column:
    """Whether a lower-cased sentence names the license; true for labels without a name."""
    found = F.lit(label not in NAMES)
    for word, pattern in NAMES.get(label, {}).items():
        spaced = pattern.replace("license", "licen[cs]e").replace(" ?", f"(?:{_GAP})?").replace(" ", _GAP)
        found = found | sentence.contains(word) & sentence.rlike(f"(?<!{_WORD})(?:{spaced})(?!{_WORD})")
    return found


def _words(text: Column) -> Column:
    return F.split(F.lower(text), _GAP)


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{_WORD}+")).cast("long")


def _joined(labels: Column) -> Column:
    return F.array_join(F.sort_array(labels), ",")


def ordered_vocabulary(docs: DataFrame, templates: dict[str, tuple[str, ...]]) -> list[str]:
    """The templates' words, those in the fewest documents first."""
    words = sorted({w for notices in templates.values() for t in notices for w in t.split()})
    found = docs.select(F.explode(F.array_intersect(F.array(*map(F.lit, words)), _words(F.col("text")))).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}  # a row for each template word
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def _template_rows(spark: SparkSession, templates: dict[str, tuple[str, ...]], order: list[str]) -> DataFrame:
    """Prefix words of each template with their places."""
    rows = []
    for label, text in ((label, text) for label, notices in templates.items() for text in notices):
        words = sorted(set(text.split()), key=order.index)
        needed = math.ceil(CONTAINMENT * len(words) - 1e-9)
        rows += [(word, label, place, needed, words) for place, word in enumerate(words[: len(words) - needed + 1])]
    return spark.createDataFrame(rows, "word string, label string, place int, needed int, template array<string>")


def license_notices(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """License phrases and notices of every row.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (word numbers of the first and last place, NULL without one),
    ``base_labels`` and ``labels`` (with those of notices; sorted, distinct,
    comma-joined), ``score``: 1 with a phrase, else the largest containment
    among matching notices, else 0, and ``similar_labels``: the labels of all
    matching notices, whether the text names the license or not. NULL and empty
    texts have no words.
    """
    order = ordered_vocabulary(docs, templates)
    joined_templates = _template_rows(docs.sparkSession, templates, order)
    least = min(r for (r,) in joined_templates.select("needed").distinct().collect())
    text, any_phrase = F.col("text_"), "(?:" + "|".join(map(_phrase, PHRASES)) + ")"
    vocabulary = F.array(*map(F.lit, order))
    # Every match shares one of these words, so sentences without any are left out at once.
    prefix = sorted(r[0] for r in joined_templates.select("word").distinct().collect())
    near = F.filter(
        F.transform(
            F.filter(F.split(F.col("low_"), _SENTENCE_END), lambda s: reduce(or_, map(s.contains, prefix))),
            lambda s: F.struct(s.alias("text"), F.array_intersect(vocabulary, F.split(s, _GAP)).alias("words"))),
        lambda s: (F.size(s["words"]) >= least) & F.arrays_overlap(s["words"], F.array(*map(F.lit, prefix))))
    sentences = F.transform(near, lambda s: F.struct(s["words"].alias("words"), F.array_compact(F.array(*(
        F.when(_names(s["text"], label), F.lit(label)) for label in templates))).alias("names")))
    hits = F.col("n_base") > 0
    low = F.col("low_")
    # Plain substring tests spare most texts the patterns.
    maybe_phrase = reduce(or_, (reduce(and_, map(low.contains, p.split())) for p in PHRASES))
    # A text without enough of a template's words has no such sentence either.
    enough = F.array(*(
        F.struct(F.lit(r["needed"]).alias("needed"), F.array(*map(F.lit, r["template"])).alias("words"))
        for r in joined_templates.select("needed", "template").distinct().collect()))
    maybe_notice = F.exists(enough, lambda t: F.size(F.array_intersect(t["words"], F.col("known_"))) >= t["needed"])
    scanned = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text_"))
        .withColumn("low_", F.lower(text))
        .withColumn("known_", F.array_intersect(vocabulary, F.split(low, _GAP)))
        .withColumn("n_base", F.when(maybe_phrase, F.regexp_count(text, F.lit(any_phrase))).otherwise(0).cast("long"))
        .select(
            "row", "doc_id", _word_count(text).alias("n_words"), "n_base",
            F.when(hits, _word_count(F.regexp_extract(text, f"(?s)^(.*?){any_phrase}", 1))).alias("first_word"),
            F.when(hits, _word_count(F.regexp_extract(text, f"(?s)^(.*){any_phrase}", 1))).alias("last_word"),
            F.when(hits, F.array_distinct(F.array_compact(F.array(*(
                F.when(text.rlike(_phrase(p)), F.lit(label)) for p, label in PHRASES.items())))))
            .otherwise(F.array().cast("array<string>")).alias("base"),
            F.when(maybe_notice, sentences).alias("sentences")),
        "license-scan")
    blocks = scanned.select("row", F.explode(F.array_distinct("sentences")).alias("s")).select("row", "s.*")
    size, template_size = F.size("words"), F.size("template")
    pairs = blocks.select("row", "words", "names", F.posexplode("words").alias("at", "word")).join(
        joined_templates, "word")
    enough_left = F.least(template_size - F.col("place"), size - F.col("at")) >= F.col("needed")
    shared = F.size(F.array_intersect("words", "template"))
    matches = (
        pairs.where((size >= F.col("needed")) & enough_left).where(shared >= F.col("needed"))
        .groupBy("row").agg(
            F.collect_set(F.when(F.array_contains("names", F.col("label")), F.col("label"))).alias("found"),
            F.collect_set("label").alias("similar"), F.max(shared / template_size).alias("containment")))
    none = F.array().cast("array<string>")
    labels = F.array_union("base", F.coalesce("found", none))
    return scanned.join(matches, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        _joined(F.col("base")).alias("base_labels"), _joined(labels).alias("labels"),
        F.when(hits, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
        _joined(F.coalesce("similar", none)).alias("similar_labels"))


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_notices(documents(spark, location))
